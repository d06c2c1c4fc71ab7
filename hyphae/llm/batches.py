"""Apply vectorised functions to text in batches of a few megabytes to limit task memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from hyphae.llm.arrays import lengths_to_offsets, run_starts

BATCH_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> SparkSession:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    The default batch is 10,000 rows, and both the JVM and Python buffer several times that much.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, str(2 * BATCH_BYTES))
    return spark


def release_memory_after[T](results: Iterable[T]) -> Iterator[T]:
    """Yield a task's results, then release unused memory to the OS, as workers outlive tasks."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices whose size, excluding the last row, is within `limit`."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(sizes)[:-1] // limit))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def slice_text_batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return consecutive slices of about `batch_bytes` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF with the given return type."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(
            func(texts[chunk])
            for texts in batches
            for chunk in slice_text_batches(texts)
        )

    # Mark the UDF nondeterministic so that a filter on its result doesn't evaluate it again.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        null_to_empty(text)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map `func` over record batches of `df`, whose `text` column must be non-null."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in slice_text_batches(batch["text"], batch_bytes)
        )
        return release_memory_after(map(func, chunks))

    return df.mapInArrow(process_batches, schema)
