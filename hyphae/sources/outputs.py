"""Storage for job outputs: tables, reports and models.

A table is a plain directory that Spark's built-in writers append to or overwrite, so any Parquet,
CSV or JSON reader can read it. Concurrent writes to a table are not supported.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, trunc
from pyspark.sql.types import StructType

from hyphae.functions.sql_text import quoted
from hyphae.session import (
    materialize,
    hint_sort_merge_join,
    new_checkpoint_path,
    run_concurrently,
)
from hyphae.sources import files
from hyphae.sources.tables import to_struct_type, create_small_df

log = logging.getLogger(__name__)

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": _TIMESTAMP_FORMAT,
}
_JSON_OPTIONS = {"ignoreNullFields": False, "timestampFormat": _TIMESTAMP_FORMAT}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS, "json": _JSON_OPTIONS}
_COMMIT_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# CSV stores null as an empty field and an empty string as "". The reader parses both as null unless
# `nullValue` is overridden, so set it to a sentinel that appears in no file.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": uuid.uuid4().hex,
}
_READ_OPTIONS = {**_WRITE_OPTIONS, "csv": {**_CSV_READ_OPTIONS, "inferSchema": True}}


class Partitioning(NamedTuple):
    """Partition spec for `<name>=<value>` directories, where the value is a date or a number."""

    name: str
    value: Column


def partition_by_day(day: Column) -> Partitioning:
    """Partition by day."""
    return Partitioning("day", day)


def partition_by_month(day: Column) -> Partitioning:
    """Partition by month."""
    return Partitioning("month", trunc(day, "month"))


def partition_by_bucket(key: str, n_buckets: int = 8) -> Partitioning:
    """Hash-partition on a key into a fixed number of buckets."""
    return Partitioning("bucket", pmod(F.hash(key), lit(n_buckets)))


@dataclass(frozen=True, eq=False)
class Table:
    """A directory-backed table. With a declared `schema`, it reads as empty before its first write.

    A table with a `partitioning` requires a schema. It is rewritten by dynamic partition overwrite:
    it stays readable while new rows are computed, possibly from the table itself, and a failed
    write leaves it unchanged.
    """

    spark: SparkSession
    path: str
    schema: str | StructType | None = None
    format: str = "parquet"
    partitioning: Partitioning | None = None

    def exists(self) -> bool:
        """Return whether a write to the table, or to one of its partitions, has completed."""
        markers = (
            f"{files.escape_glob(self.path)}{'/*' * depth}/_SUCCESS"
            for depth in range(3)
        )
        return any(files.matches(self.spark, marker) for marker in markers)

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        if self.exists():
            return self._load([self.path])
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._load([])

    def part(self, column: str, value: str) -> "Table":
        """Return the `<column>=<value>` partition as an independently writable table."""
        schema = self.schema and StructType(
            [f for f in to_struct_type(self.schema) if f.name != column]
        )
        escaped = re.sub(
            r"[^\w.\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", value
        )
        return Table(self.spark, f"{self.path}/{column}={escaped}", schema, self.format)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values of `df`, such as a list of dates."""
        return [
            value
            for (value,) in df.select(self.partitioning.value).distinct().collect()
        ]

    def existing_partitions_of(self, df: DataFrame) -> list:
        """Return the partition values of `df` that already exist in the table."""
        partitions = (
            self.partitions_of(df) if files.exists(self.spark, self.path) else []
        )
        return [
            value
            for value in partitions
            if files.exists(self.spark, self._folder(value))
        ]

    def read_partitions(self, partitions: Iterable) -> DataFrame:
        """Read the given partitions without listing the others."""
        return self._load(self._existing_folders(partitions))

    def missing(
        self, df: DataFrame, join_keys: Sequence[str], partitions: list | None = None
    ) -> DataFrame:
        """Return the rows of `df` that have no match in the table on `join_keys`.

        Only the partitions that `df` maps to are scanned; pass `partitions` if already known.
        """
        if not files.exists(self.spark, self.path):
            return df
        if self.partitioning is None:
            typed_table = Table(
                self.spark, self.path, self.schema or df.schema, self.format
            )
            existing_df = typed_table._load([self.path])
        else:
            existing_df = self.read_partitions(
                self.partitions_of(df) if partitions is None else partitions
            )
        return df.join(
            hint_sort_merge_join(existing_df), list(join_keys), "left_anti"
        ).select(*df.columns)

    def append(self, df: DataFrame, gather: bool = True) -> "Table":
        """Append rows, creating the table if it does not exist.

        Rows are first rebalanced by partition to avoid small files. Set `gather=False` to skip the
        shuffle if each task already holds rows for only a few partitions.
        """
        return self._write(df, "append", gather)

    def append_missing(
        self, df: DataFrame, join_keys: Sequence[str], partitions: list | None = None
    ) -> "Table":
        """Append only the rows returned by `missing`, making the write idempotent."""
        return self.append(self.missing(df, join_keys, partitions))

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the entire table with `df`."""
        if self.partitioning is None or not self.exists():
            return self._write(df, "overwrite")
        names = files.list_names(self.spark, self.path)
        prefix = f"{self.partitioning.name}="
        return self._swap(
            df, [f"{self.path}/{n}" for n in names if n.startswith(prefix)]
        )

    def merge(self, df: DataFrame, keys_df: DataFrame) -> "Table":
        """Delete rows matching `keys_df` and insert `df`, rewriting only affected partitions."""
        if not self.exists():
            return self._write(df, "overwrite", gather=True)
        partition_dirs = self._existing_folders(self.partitions_of(keys_df))
        unmatched_df = self._load(partition_dirs).join(
            keys_df, keys_df.columns, "left_anti"
        )
        return self._swap(
            unmatched_df.unionByName(materialize(self._conformed(df))), partition_dirs
        )

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.partitioning.name}={value}"

    def _existing_folders(self, partitions: Iterable) -> list[str]:
        return [
            path
            for path in map(self._folder, partitions)
            if files.exists(self.spark, path)
        ]

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        options = {**_READ_OPTIONS[self.format], "basePath": self.path}
        return self._conformed(
            self.spark.read.load(paths, self.format, self.schema, **options)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        schema = to_struct_type(self.schema or df.schema)
        if df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]:
            return df
        return df.select(
            *(col(quoted(f.name)).cast(f.dataType) for f in schema.toNullable())
        )

    def _swap(self, df: DataFrame, partition_dirs: list[str]) -> "Table":
        """Overwrite the partitions present in `df` and truncate the rest of `partition_dirs`."""
        overwritten_dirs = set(map(self._folder, self.partitions_of(df)))
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        for stale_dir in set(partition_dirs) - overwritten_dirs:
            empty_df = self._load([]).drop(self.partitioning.name)
            Table(self.spark, stale_dir, format=self.format).replace(empty_df)
        return self

    def _write(
        self, df: DataFrame, mode: str, gather: bool = False, **options: str
    ) -> "Table":
        df, partition_columns = self._conformed(df), []
        if self.partitioning is not None:
            df = df.withColumn(*self.partitioning)
            partition_columns = [self.partitioning.name]
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *partition_columns) if gather else df
        options = {**_COMMIT_OPTIONS, **_WRITE_OPTIONS[self.format], **options}
        df.write.save(self.path, self.format, mode, partition_columns, **options)
        return self


class Workspace:
    """A job's output directory; defaults to a new one under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_checkpoint_path(spark)
        if not root:
            log.info("outputs go to %s", self.root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def within(self, name: str) -> "Workspace":
        """Return a workspace rooted at the named subdirectory."""
        return Workspace(self.spark, self.path(name))

    def table(self, name: str, **table_kwargs) -> Table:
        """Return the named table in this workspace; `table_kwargs` are passed to `Table`."""
        return Table(self.spark, self.path(name), **table_kwargs)

    def save(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Overwrite a table with `df` and return the rows read back from it."""
        return self.table(name, schema=df.schema, format=format).replace(df).read()

    def save_all(self, format: str = "parquet", **tables: DataFrame) -> list[DataFrame]:
        """Run `save` concurrently for several independent tables, keyed by name."""
        return run_concurrently(
            *(partial(self.save, *table, format) for table in tables.items())
        )

    def reuse_or_save(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists; otherwise build, save and return its rows."""
        table = self.table(name)
        return table.read() if table.exists() else self.save(name, build())

    def save_document(self, name: str, document: Mapping) -> None:
        """Write or overwrite a small JSON document, such as a summary or fitted parameters."""
        text = json.dumps(document, indent=2, default=str)
        files.write_text(self.spark, self.path(f"{name}.json"), text)

    def has_document(self, name: str) -> bool:
        """Return whether a document has been saved under this name."""
        return files.exists(self.spark, self.path(f"{name}.json"))

    def load_document(self, name: str) -> dict:
        """Load the document that was last saved under this name."""
        path = files.require_path(self.spark, self.path(f"{name}.json"))
        return json.loads(files.read_text(self.spark, path))
