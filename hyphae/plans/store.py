"""Jobs that initialize the store, load data versions and experiments, and apply retention."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from hyphae.learning.feature_store import SCALED_FEATURES, FeatureStore
from hyphae.learning.tracking import Lineage, timestamp_name
from hyphae.operators import experiments, membership
from hyphae.operators.columns import add_load_metadata
from hyphae.operators.joins import Lookup, left_join_bypassing_nulls, anti_join
from hyphae.operators.ordering import get_next_id, add_row_numbers
from hyphae.schema import MEASUREMENTS
from hyphae.session import materialize, hint_sort_merge_join
from hyphae.sources.outputs import Workspace
from hyphae.sources.store import STORE_KEYS, Store
from hyphae.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

RETENTION_START = datetime(2024, 9, 15, tzinfo=UTC)


def verify_store_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the store and return summary statistics for each table.

    Setup runs twice, so the counts also verify that it is idempotent. A later setup loads newly
    arrived input rows, but does not restore rows that a job has deleted.
    """
    store = Store(spark, data_dir, output_dir)
    store.set_up()
    store.set_up()
    return reduce(DataFrame.union, map(store.contents, STORE_KEYS))


def load_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    data_version: str | None = None,
    experiment_id: str | None = None,
) -> DataFrame:
    """Append all specimens to `features` as a scaled version with a train/test/validation split.

    The fitted state is saved under `state/<data_version>`, the split in `feature_members` and each
    step in `data_lineage`. Reloading a version adds no rows. Returns that version's rows.
    """
    data_version = data_version or timestamp_name()
    experiment_id = experiment_id or f"exp_{data_version}"
    store = Store(spark, data_dir, output_dir)
    feature_store = FeatureStore(store.workspace)
    with Lineage(store.table("data_lineage"), experiment_id) as lineage:
        source_path = table_path(data_dir, "specimens")
        feature_store.add_version(
            store.read("specimens"), source_path, data_version, lineage
        )
        feature_store.add_split(data_version, experiment_id, lineage)
    version_df = feature_store.rows_of(experiment_id).filter(
        col("data_version") == data_version
    )
    return version_df.select("id", *SCALED_FEATURES, "class_encoded", "split")


def _plan_copies(
    members: DataFrame, specimens: DataFrame, experiment_id: str | None
) -> DataFrame:
    """Return the new `id`, the `source_id` and the `split` of each row to copy."""
    experiment_id = experiment_id or membership.largest_experiment(members)
    splits = membership.train_and_test_sets(
        members, specimens.select("id"), experiment_id
    )
    is_test = (col("split") == "test").alias("is_test")
    sources = splits.select(col("id").alias("source_id"), "split", is_test)
    numbered = add_row_numbers(
        sources, [], ["is_test", "source_id"], "id", get_next_id(specimens)
    )
    return numbered.drop("is_test")


def _log_split_sizes(
    workspace: Workspace, data_version: str, members: DataFrame
) -> None:
    sizes = {"train": 0, "test": 0} | dict(
        members.groupBy("split_name").count().collect()
    )
    workspace.save_document("copied_sizes", {"data_version": data_version, **sizes})
    log.info("data version %s holds %s", data_version, sizes)


def append_splits_with_new_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment_id: str | None = None,
    data_version: str | None = None,
) -> DataFrame:
    """Copy an experiment's train and test rows into the store as a new data version.

    Defaults to the largest experiment. The copies get consecutive ids above the current maximum,
    train rows first, and memberships under the experiment `exp_<data_version>`. Returns each copy
    with its source id; the mapping is persisted in `copy_sources`.
    """
    data_version = data_version or timestamp_name()
    store = Store(spark, data_dir, output_dir)
    specimens = store.table("specimens")
    members = store.table("split_members")
    mapping_partition = store.workspace.table("copy_sources").part(
        "data_version", data_version
    )
    existing_df = specimens.read()
    target_experiment_id = f"exp_{data_version}"
    in_version = col("data_version") == data_version

    # Persist the id mapping first, so a rerun after a failure resumes with the same ids.
    if not mapping_partition.exists():
        mapping_partition.replace(
            _plan_copies(members.read(), existing_df, experiment_id)
        )
    id_mapping = mapping_partition.read()

    to_copy = anti_join(id_mapping, existing_df.filter(in_version), "id")
    copies = to_copy.join(
        hint_sort_merge_join(existing_df.withColumnRenamed("id", "source_id")),
        "source_id",
    )
    # Rows in one append share a load timestamp, so they all belong to the same partition.
    specimens.append(add_load_metadata(copies, data_version), gather=False)
    members.append(
        membership.new_members(id_mapping, target_experiment_id, members.read()),
        gather=False,
    )
    target_members = membership.select_members(members.read(), target_experiment_id)
    _log_split_sizes(store.workspace, data_version, target_members)

    return (
        specimens.read()
        .filter(in_version)
        .join(
            hint_sort_merge_join(
                target_members.select(col("feature_id").alias("id"), "split_name")
            ),
            "id",
        )
        .join(hint_sort_merge_join(id_mapping), "id")
        .withColumnRenamed("id", "new_id")
        .select("new_id", "source_id", "split_name", "class_label", *MEASUREMENTS)
    )


def delete_versions_cascade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: datetime = RETENTION_START,
) -> DataFrame:
    """Delete data versions whose earliest row predates `before`, along with their memberships.

    Returns the remaining memberships, each with its specimen's data version.
    """
    store = Store(spark, data_dir, output_dir)
    specimens = store.read("specimens")
    version_starts = specimens.groupBy("data_version").agg(
        F.min("created_at").alias("begun_at")
    )
    expired_versions = Lookup(
        version_starts.filter(col("begun_at") < before).select("data_version")
    )

    expired_specimens = expired_versions.join(
        specimens.select("id", "data_version"), ["data_version"], "left_semi"
    )
    expired_members = store.read("split_members").join(
        hint_sort_merge_join(expired_specimens.select(col("id").alias("feature_id"))),
        "feature_id",
        "left_semi",
    )
    # Delete memberships first, so a failure between the two writes leaves none orphaned.
    remaining_members = store.delete("split_members", expired_members)
    remaining_specimens = store.delete("specimens", expired_specimens)

    versions = remaining_specimens.select(col("id").alias("feature_id"), "data_version")
    with_versions = left_join_bypassing_nulls(remaining_members, versions, "feature_id")
    return with_versions.select(*remaining_members.columns, "data_version")


def upsert_experiments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert submitted experiments: insert new ones and refresh `updated_at` on existing ones.

    Updates with a null `experiment_id` are written to `unassigned_updates`.
    """
    store = Store(spark, data_dir, output_dir)
    table = store.table("experiments")
    updates = read_table(spark, data_dir, "experiment_updates")
    store.workspace.save(
        "unassigned_updates", updates.filter(isnull("experiment_id")).distinct()
    )
    merged = materialize(experiments.insert_or_touch(table.read(), updates))
    table.replace(merged)
    return merged
