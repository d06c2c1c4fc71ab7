"""Helpers for building small tables and comparing results."""

import contextlib
import io
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hyphae.schema import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 9, 13, tzinfo=UTC)

# Force small tables onto the large-data code paths: no partition coalescing or broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.hyphae.broadcastBytes": "0",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(10,6)": pa.decimal128(10, 6),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(**offset: float) -> datetime:
    """Return `BASE_TIME` plus the given `timedelta` offset."""
    return BASE_TIME + timedelta(**offset)


def append_rows(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet file. Omitted columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def rows_of(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | Iterable[Mapping], key: str = "id") -> dict:
    """Index rows by a key column, asserting that the key is unique."""
    rows = rows_of(rows) if isinstance(rows, DataFrame) else list(rows)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def label_of(specimen: Mapping) -> int:
    """Return 1 if a stored specimen is poisonous, otherwise 0."""
    return int((specimen["class_label"] or "").lower() in ("p", "poison", "poisonous"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each scan's columns and pushed filters."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return conn.sql(sql).to_arrow_table()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-11)
    return left == right


def _sort_rows(rows: Iterable[Mapping]) -> list[Mapping]:
    def sort_key(row: Mapping) -> tuple:
        values = [row[name] for name in sorted(row)]
        normalized = [
            value.timestamp() if isinstance(value, datetime) else value
            for value in values
        ]
        exact_keys = [
            str(x)
            for x, value in zip(normalized, values)
            if not isinstance(value, float)
        ]
        return exact_keys, [
            f"{value + 0.0:.9g}" for value in values if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = _sort_rows(rows_of(actual) if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched_cols = [
            name
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n  found {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
