"""Bulk writes to, and parallel reads from, a relational database over JDBC."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from hyphae.session import materialize, new_checkpoint_path, is_local_session

log = logging.getLogger(__name__)

URL_SETTING = "spark.hyphae.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A database with connection and batch limits. `options`, e.g. credentials, go to JDBC."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 5000

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Return the database at `url`, falling back to the session's `spark.hyphae.jdbc.url`.

        If neither is set, a local session gets a new database in the embedded Derby that ships
        with Spark. It opens no port and is only accessible from this process.
        """
        url = url or spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local_session(spark):
            raise ValueError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        db_dir = urlparse(new_checkpoint_path(spark)).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}.log")
        return cls(spark, f"jdbc:derby:{db_dir};create=true", connections=4)

    def quoted(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(column)

    def create_if_absent(
        self, table: str, template_df: DataFrame, key: str, column_types: str = ""
    ) -> None:
        """Create a table from a DataFrame's schema, SQL type overrides and an integer key."""
        if self._has(table):
            return
        options = {
            **self.options,
            **({"createTableColumnTypes": column_types} if column_types else {}),
        }
        non_null_key_df = template_df.limit(0).withColumn(key, coalesce(key, lit(0)))
        non_null_key_df.write.jdbc(self.url, table, properties=options)
        constraint_sql = f"ALTER TABLE {table} ADD PRIMARY KEY ({self.quoted(key)})"
        self._reader().load(
            dbtable=table, sessionInitStatement=constraint_sql
        ).collect()

    def append_missing(
        self, table: str, df: DataFrame, key: str, max_attempts: int = 3
    ) -> None:
        """Batch-insert rows whose key is not yet in the table, using parallel connections.

        If a task is lost right after committing, the primary key prevents it from inserting
        duplicates. Each retry recomputes which rows are still missing.
        """
        existing_keys_df = self.read(table, key).select(key)
        # Materialize before inserting so that no task reads the table while others write to it.
        new_df = materialize(
            df.join(existing_keys_df, key, "anti").repartitionByRange(
                self.connections, key
            )
        )
        options = {**self.options, "batchsize": str(self.batch_rows)}
        try:
            new_df.sortWithinPartitions(key).write.jdbc(
                self.url, table, "append", options
            )
        except Py4JJavaError:
            if max_attempts <= 1:
                raise
            log.warning(
                "loading %s failed; trying again with the rows that are left", table
            )
            self.append_missing(table, df, key, max_attempts - 1)

    def read(self, relation: str, key: str) -> DataFrame:
        """Read a table or a parenthesized, aliased subquery, range-partitioned on an integer key.

        Spark pushes filters on the result down to the database.
        """
        bounds_sql = (
            f"MIN({self.quoted(key)}) AS lowest, MAX({self.quoted(key)}) AS highest"
        )
        lower_bound, upper_bound = self.query(
            f"SELECT {bounds_sql} FROM {relation}"
        ).first()
        return self._reader().load(
            dbtable=relation,
            partitionColumn=key,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
        )

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database's SQL dialect over a single connection."""
        return self._reader().option("query", sql).load()

    def _reader(self):
        return self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=self.batch_rows, **self.options
        )

    def _has(self, table: str) -> bool:
        try:
            self._reader().load(dbtable=table)
        except (Py4JJavaError, PySparkException):
            return False
        return True
