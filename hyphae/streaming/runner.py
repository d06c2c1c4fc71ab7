"""Write streams to tables with exactly-once semantics.

Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state. The
streams are therefore stateless: each batch is deduplicated against the existing rows in the
affected partitions, and aggregates are recomputed for those partitions. This is idempotent.
"""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hyphae.operators.columns import deduplicate_by_key
from hyphae.session import ensure_checkpoint_dir
from hyphae.sources import files
from hyphae.sources.outputs import Table, Workspace

BatchHandler = Callable[[DataFrame, str], object]


def append_new_records(table: Table, batch_df: DataFrame, key: str) -> list:
    """Append rows with new keys to a partitioned table and return the whole batch's partitions."""
    affected_partitions = table.partitions_of(batch_df)
    table.append_missing(
        deduplicate_by_key(batch_df, [key]), [key], affected_partitions
    )
    return affected_partitions


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the caller's session, since AQE is off in the stream's session."""
    view_name = f"batch_{uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
) -> None:
    """Call `handler` with each micro-batch's DataFrame and name until the stream terminates.

    A batch replayed after a restart has the same rows and the same name.
    """
    spark = workspace.spark
    checkpoint_path = workspace.path(f"_checkpoints/{name}")
    ensure_checkpoint_dir(spark)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(files.read_text(spark, f"{checkpoint_path}/metadata"))[
            "id"
        ]
        handler(_rebind_to_session(spark, batch_df), f"{stream_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
