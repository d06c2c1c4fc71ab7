"""Build training datasets from the specimens table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hyphae.functions.values import poisonous_label
from hyphae.learning.saved_model import FeatureList
from hyphae.operators.columns import cast_to_double
from hyphae.schema import FEATURES
from hyphae.sources.tables import read_table


def labelled_specimens(
    spark: SparkSession, data_dir: str, inputs: Sequence[str]
) -> DataFrame:
    """Read the specimens table and apply `select_labelled`."""
    return select_labelled(read_table(spark, data_dir, "specimens"), inputs)


def select_labelled(specimens_df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Select `id`, a binary `label` (1 for poisonous) and the `inputs` columns."""
    label = poisonous_label("class_label").alias("label")
    return cast_to_double(specimens_df.select("id", label, *inputs), inputs)


def load_encoded_specimens(
    spark: SparkSession, data_dir: str, features: FeatureList
) -> DataFrame:
    """Load labelled specimens with features encoded as the saved models expect."""
    return features.encode(labelled_specimens(spark, data_dir, FEATURES)).drop(
        *FEATURES
    )
