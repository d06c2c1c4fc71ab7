"""Load tree ensembles stored as a feature table and a node table, and score rows with them.

Trees are compiled to SQL expressions, so scoring is a projection with no shuffle and no Python
worker. Nothing is fitted and no rows are dropped: each prediction depends only on its own row.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, exp, expr

from hyphae.functions.names import storable_name
from hyphae.functions.sql_text import double_literal, quoted, string_literal
from hyphae.functions.values import FALSE_WORDS, TRUE_WORDS
from hyphae.schema import TABLE_SCHEMAS
from hyphae.session import get_int_setting
from hyphae.sources import files
from hyphae.sources.tables import table_path

MAX_MODEL_ROWS_SETTING = "spark.hyphae.maxModelRows"
DEFAULT_MAX_MODEL_ROWS = 100_000


def collect_model(df: DataFrame) -> list[Row]:
    """Collect a model table, enforcing a row limit because it is inlined in the query plan."""
    limit = get_int_setting(
        df.sparkSession, MAX_MODEL_ROWS_SETTING, DEFAULT_MAX_MODEL_ROWS
    )
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"the model has more than {limit} rows; raise {MAX_MODEL_ROWS_SETTING}"
        )
    return rows


def _read(spark: SparkSession, name: str, data_dir: str, path: str | None) -> list[Row]:
    path = files.require_path(spark, str(path or table_path(data_dir, name)))
    return collect_model(spark.read.schema(TABLE_SCHEMAS[name]).parquet(path))


@dataclass(frozen=True)
class FeatureList:
    """A model's ordered features, each a numeric, boolean or dummy encoding of a source column."""

    features: Sequence[Row]

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, path: str | None = None
    ) -> "FeatureList":
        """Load the feature list from `path`, defaulting to the `model_features` input table."""
        features = _read(spark, "model_features", data_dir, path)
        if not features:
            raise ValueError("the feature list is empty")
        return cls(sorted(features, key=lambda feature: feature.feature_no))

    @property
    def names(self) -> list[str]:
        return [feature.feature_name for feature in self.features]

    @property
    def slots(self) -> dict[str, str]:
        """The internal column name for each feature, as feature names may differ only in case."""
        return {name: f"_input{i}" for i, name in enumerate(self.names)}

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `slots` columns to raw rows, treating missing source columns as null."""
        available_columns = set(df.columns)

        def feature_sql(feature: Row) -> str:
            name = feature.source_column
            fill = double_literal(feature.fill_value)
            source = quoted(name) if name in available_columns else "string(NULL)"
            if feature.feature_kind == "dummy":
                return f"double({source} <=> {string_literal(feature.category)})"
            if feature.feature_kind == "flag":
                text = f"lower(string({source}))"
                return f"if({text} IN {TRUE_WORDS}, 1D, if({text} IN {FALSE_WORDS}, 0D, {fill}))"
            return f"coalesce(try_cast({source} AS double), {fill})"

        return self._with_slots(df, feature_sql)

    def align_columns(self, df: DataFrame) -> DataFrame:
        """Add the `slots` columns from numeric or boolean feature columns, defaulting to 0.

        Columns are matched by feature name or by the sanitised name used in feature tables.
        """
        available_columns = set(df.columns)

        def feature_sql(feature: Row) -> str:
            names = (feature.feature_name, storable_name(feature.feature_name))
            source = next(
                (quoted(name) for name in names if name in available_columns), "NULL"
            )
            boolean_sql = f"double(try_cast({source} AS boolean))"
            return f"coalesce(try_cast({source} AS double), {boolean_sql}, 0D)"

        return self._with_slots(df, feature_sql)

    def align_map(self, df: DataFrame, map_col: str) -> DataFrame:
        """Add the `slots` columns from a numeric map keyed by feature name, defaulting to 0."""
        return self._with_slots(
            df,
            lambda feature: f"coalesce({map_col}[{string_literal(feature.feature_name)}], 0D)",
        )

    def _with_slots(
        self, df: DataFrame, feature_sql: Callable[[Row], str]
    ) -> DataFrame:
        pairs = zip(self.features, self.slots.values())
        return df.selectExpr(
            "*", *(f"{feature_sql(feature)} AS {slot}" for feature, slot in pairs)
        )


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Sum as a balanced tree, so hundreds of terms don't overflow Spark's recursive rules."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


@dataclass(frozen=True)
class SavedModels:
    """The ensembles for all model stages (e.g. production, staging) and their shared features."""

    inputs: FeatureList
    nodes: Sequence[Row]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        model_path: str | None = None,
        features_path: str | None = None,
    ) -> "SavedModels":
        """Load the models from the given paths, defaulting to the input tables."""
        nodes = _read(spark, "model_nodes", data_dir, model_path)
        return cls(FeatureList.load(spark, data_dir, features_path), nodes)

    def nodes_of(self, stage: str) -> dict[tuple[int, int], Row]:
        """Return a stage's nodes keyed by `(tree_no, node_no)`.

        Raises `ValueError` if the stage has no model or splits on an unknown feature.
        """
        nodes = {
            (n.tree_no, n.node_no): n for n in self.nodes if n.model_stage == stage
        }
        if not nodes:
            raise ValueError(f"there is no {stage} model")
        split_features = {
            node.feature_name for node in nodes.values() if not node.is_leaf
        }
        if unknown := split_features - set(self.inputs.names):
            raise ValueError(f"the feature list lacks {', '.join(sorted(unknown))}")
        return nodes

    def version_of(self, stage: str) -> str:
        """Return a version string based on a content hash of the stage's trees."""
        nodes = sorted(self.nodes_of(stage).items())
        content = [(key, n.feature_name, n.threshold, n.leaf_value) for key, n in nodes]
        return f"trees_{hashlib.sha256(repr(content).encode()).hexdigest()[:12]}"

    def margin(self, stage: str) -> Column:
        """Return the raw margin: the sum of an encoded row's leaf values over a stage's trees."""
        nodes = self.nodes_of(stage)
        slots = self.inputs.slots

        def subtree_sql(tree_no: int, node_no: int) -> str:
            node = nodes[tree_no, node_no]
            if node.is_leaf:
                return double_literal(node.leaf_value)
            condition = f"{slots[node.feature_name]} < {double_literal(node.threshold)}"
            left = subtree_sql(tree_no, 2 * node_no)
            right = subtree_sql(tree_no, 2 * node_no + 1)
            return f"if({condition}, {left}, {right})"

        trees = [
            subtree_sql(tree_no, 1)
            for tree_no, node_no in sorted(nodes)
            if node_no == 1
        ]
        # Whole-stage codegen would put all trees in one method, too large for the JVM to compile.
        # A higher-order function (here a no-op that adds 0) makes Spark generate small methods
        # instead, which is five times as fast.
        return expr(
            f"{_balanced_sum_sql(trees)} + aggregate(array(0D), 0D, (a, b) -> a + b)"
        )

    def score(self, df: DataFrame, stage: str, prefix: str = "") -> DataFrame:
        """Score raw rows with a stage's model, adding `pred`, `proba_0` and `proba_1`."""
        return self.predict(self.inputs.encode(df), self.margin(stage), prefix)

    def predict(
        self, encoded_df: DataFrame, margin: Column, prefix: str = ""
    ) -> DataFrame:
        """Add prediction columns computed from `margin` and drop the encoded feature columns."""
        proba_1 = 1.0 / (1.0 + exp(-col("_margin")))
        prediction_cols = {
            f"{prefix}pred": (col("_margin") > 0).cast("int"),
            f"{prefix}proba_0": 1.0 - proba_1,
            f"{prefix}proba_1": proba_1,
        }
        scored_df = encoded_df.withColumn("_margin", margin).withColumns(
            prediction_cols
        )
        return scored_df.drop("_margin", *self.inputs.slots.values())
