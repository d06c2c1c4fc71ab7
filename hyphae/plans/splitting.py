"""Jobs that create and audit train, test and validation splits of the stored specimens."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hyphae.functions.draws import SEED
from hyphae.functions.values import poisonous_label
from hyphae.operators import membership
from hyphae.operators.columns import cast_to_double, encode_target, get_feature_columns
from hyphae.operators.splitting import THREE_WAY_FRACTIONS, split_by_hash, split_exactly
from hyphae.sources.outputs import Workspace
from hyphae.sources.store import Store
from hyphae.sources.tables import read_table

log = logging.getLogger(__name__)


def split_stratified(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Split the specimens into train and test sets of exact size, stratified by class.

    A stratified test set gives more stable metrics than a simple random sample.
    The sampling is deterministic and depends only on the ids and the seed.
    """
    specimens_df = read_table(spark, data_dir, "specimens")
    labels_df = specimens_df.select("id", poisonous_label("class_label").alias("label"))
    return split_exactly(
        labels_df, ["id"], {"test": test_share}, stratify="label", seed=seed
    )


def split_stable_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment_id: str = "stable_split",
    seed: int = SEED,
) -> DataFrame:
    """Assign splits by hashing specimen ids, so incremental loads never reassign existing rows.

    Specimens not yet in the experiment are appended to the store's `split_members` table.
    """
    store = Store(spark, data_dir, output_dir)
    split = split_by_hash(["id"], THREE_WAY_FRACTIONS, seed=seed).alias("split")
    assignments_df = store.read("specimens").select("id", "data_version", split)
    members_table = store.table("split_members")
    members_table.append(
        membership.new_members(assignments_df, experiment_id, members_table.read())
    )
    return assignments_df


def export_train_test_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.3,
    seed: int = SEED,
) -> DataFrame:
    """Write features and target of a random split as `X_train`, `X_test`, `y_train` and `y_test`.

    All four are CSVs with an id column and overwrite previous exports; `shapes` records their
    dimensions. Returns the rows read back from the exported files.
    """
    workspace = Workspace(spark, output_dir)
    df = encode_target(read_table(spark, data_dir, "specimens"))
    features = get_feature_columns(df, "class_encoded")
    df = split_exactly(
        cast_to_double(df, features), ["id"], {"test": test_share}, seed=seed
    )

    splits = ("train", "test")
    columns_by_prefix = {"X": features, "y": ["class_encoded"]}
    datasets = {
        f"{prefix}_{split}": df.filter(col("split") == split).select("id", *columns)
        for prefix, columns in columns_by_prefix.items()
        for split in splits
    }
    saved_dfs = dict(zip(datasets, workspace.save_all("csv", **datasets)))

    row_counts = dict(df.groupBy("split").count().collect())
    shapes = {
        f"{prefix}_{split}": [row_counts.get(split, 0), len(columns_by_prefix[prefix])]
        for prefix in columns_by_prefix
        for split in splits
    }
    workspace.save_document("shapes", shapes)
    log.info("exported %s", shapes)

    def read_exported_split(split: str) -> DataFrame:
        target_df = saved_dfs[f"y_{split}"].select(
            "id", lit(split).alias("split"), "class_encoded"
        )
        return target_df.join(saved_dfs[f"X_{split}"], "id")

    return reduce(DataFrame.union, map(read_exported_split, splits))


def get_experiment_split_rows(
    spark: SparkSession,
    data_dir: str,
    experiment_id: str | None = None,
    split: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each split member's class and features, optionally filtered by experiment or split.

    Training jobs use this to load their data. Duplicate memberships produce duplicate rows;
    memberships without a specimen or an experiment are dropped. If `store_dir` is given, the result
    reflects changes that jobs have written to that store.
    """
    store = Store(spark, data_dir, store_dir)
    members_df = store.read("split_members")
    specimens_df = store.read("specimens")
    selected_df = membership.select_members(
        members_df, experiment_id, None if split is None else [split]
    )
    columns = ["class_label", *get_feature_columns(specimens_df, "class_label")]
    return membership.member_rows(selected_df, specimens_df.select("id", *columns))


def split_integrity_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Audit each experiment's stored splits for orphans, duplicates, overlap and empty sets.

    These issues silently shrink a training set or inflate test metrics. The report also includes
    experiments that have no members, or have members but are missing from `experiments`.
    """
    table_names = ("split_members", "specimens", "experiments")
    return membership.audit_splits(
        *map(Store(spark, data_dir, store_dir).read, table_names)
    )
