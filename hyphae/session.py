"""Spark session setup, configuration and the checkpoint directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession

# Settings required for correct results. Duplicate keys are valid JSON; the last value is used.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONCURRENT_ACTIONS = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("hyphae")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS` to an externally created session; jobs call this first."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_int_setting(spark: SparkSession, name: str, default: int) -> int:
    """Return a session setting as an integer."""
    return int(spark.conf.get(name, str(default)))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's default parallelism."""
    return spark.sparkContext.defaultParallelism


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where tasks are threads on this machine."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local_session(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hyphae-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, so the result can be reused and survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to one side of a join between two growing tables.

    Spark estimates a side's size from its share of the compressed files, so it can mistake millions
    of keys for a small table and broadcast them, which requires collecting them on the driver.
    """
    return df.hint("merge")


def fit_serializable_model(estimator: Estimator, df: DataFrame) -> Transformer:
    """Fit a model that can be serialized to executors regardless of session state.

    Spark ML references the session in a model's training summary, and a session that has ever
    observed metrics cannot be serialized. The model is therefore returned without its summary.
    """
    model = estimator.fit(df)
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model


def fills_the_cores(df: DataFrame) -> bool:
    """Return whether `df` has enough partitions to use more than half of the session's cores."""
    return 2 * df.rdd.getNumPartitions() > get_parallelism(df.sparkSession)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table scan by `key` across all cores if it has too few partitions.

    Call this before expensive per-row work: the tables compress so well that millions of rows fit
    in one input split. A large table already has enough partitions and is returned unchanged.
    """
    return (
        df
        if fills_the_cores(df)
        else df.repartition(get_parallelism(df.sparkSession), key)
    )


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    spark = SparkSession.active()
    ensure_checkpoint_dir(spark)
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
