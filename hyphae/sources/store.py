"""Mutable tables for observations, split membership, experiments and lineage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hyphae.functions.values import sum_columns, utc_day
from hyphae.schema import TABLE_SCHEMAS
from hyphae.session import hint_sort_merge_join, run_concurrently
from hyphae.sources.outputs import Table, Workspace, partition_by_month
from hyphae.sources.tables import read_table

STORE_KEYS = {
    "specimens": "id",
    "split_members": "id",
    "experiments": "experiment_id",
    "data_lineage": "id",
}


class Store:
    """A set of mutable tables in a workspace.

    Each is initialized on first write from the read-only input table of the same name. Deleted keys
    are recorded as tombstones under `deleted`, so later loads do not restore their rows.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.workspace = Workspace(spark, store_dir)

    def read(self, name: str) -> DataFrame:
        """Read a table, falling back to the input table if the store has no copy yet."""
        table = self._stored(name)
        return table.read() if table.exists() else self._input(name)

    def table(self, name: str) -> Table:
        """Return a writable table, initializing it from the input if it does not exist."""
        table = self._stored(name)
        return table if table.exists() else table.replace(self._input(name))

    def set_up(self) -> None:
        """Create any missing tables and load the input rows that have never been loaded."""
        run_concurrently(*(partial(self._load_new_rows, name) for name in STORE_KEYS))

    def delete(self, name: str, deletes_df: DataFrame) -> DataFrame:
        """Permanently delete the rows whose key is in `deletes_df` and return the rest."""
        key = [STORE_KEYS[name]]
        self._deleted(name).append_missing(deletes_df.select(*key), key)
        remaining_df = self.read(name).join(
            hint_sort_merge_join(deletes_df), key, "left_anti"
        )
        return self._stored(name).replace(remaining_df).read()

    def contents(self, name: str) -> DataFrame:
        """Return a one-row summary of a table: its shape, null count and `created_at` range."""
        df = self.read(name)
        n_rows = count("*")
        return df.agg(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("n_columns"),
            n_rows.alias("n_rows"),
            (n_rows * len(df.columns) - sum_columns(map(count, df.columns))).alias(
                "n_null_cells"
            ),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            (n_rows > 0).alias("has_data"),
        )

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _stored(self, name: str) -> Table:
        partitioning = partition_by_month(utc_day("created_at"))
        return self.workspace.table(
            name, schema=TABLE_SCHEMAS[name], partitioning=partitioning
        )

    def _deleted(self, name: str) -> Table:
        return self.workspace.table(f"deleted/{name}")

    def _load_new_rows(self, name: str) -> None:
        table = self._stored(name)
        key = [STORE_KEYS[name]]

        def filter_new_rows(df: DataFrame) -> DataFrame:
            existing_df = hint_sort_merge_join(table.read())
            return (
                self._deleted(name).missing(df, key).join(existing_df, key, "left_anti")
            )

        if not table.exists():
            self.table(name)
        # There are usually no new rows, so check using only the key column first.
        elif not filter_new_rows(self._input(name).select(*key)).isEmpty():
            table.append(filter_new_rows(self._input(name)))
