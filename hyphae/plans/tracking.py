"""Experiment reports built from data lineage and the run tracking log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from hyphae.functions.values import utc_day
from hyphae.operators import experiments, graphs
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import read_table


def lineage_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rate, duration and input/output row counts per processing step and UTC day.

    Use it to spot steps that slow down, fail more often or start dropping rows. Retries count as
    attempts; `retention` is output rows divided by input rows, for successful attempts only.
    """
    group_cols = [utc_day("created_at").alias("day"), "processing_step"]
    return experiments.step_statistics(
        read_table(spark, data_dir, "data_lineage"), group_cols
    )


def lineage_trace_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each output dataset to its original source files, with the minimum number of hops.

    Use it to find everything downstream of a bad input file. Only successful steps link a source
    to an output; paths may span experiments and may contain cycles.
    """
    return graphs.trace_origins(
        graphs.get_lineage_edges(read_table(spark, data_dir, "data_lineage"))
    )


def experiment_run_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each experiment's steps, timing and status, and save it as `run_records` (JSON).

    Aggregates the lineage to one row per stored experiment, including experiments that never ran
    a step.
    """
    records = experiments.run_records(
        read_table(spark, data_dir, "experiments"),
        read_table(spark, data_dir, "data_lineage"),
    )
    return Workspace(spark, output_dir).save("run_records", records, "json")


def run_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all model runs and flag those that overfit.

    Pivots the log from one row per value to one row per run, using the latest value for each key.
    A run overfits if its training accuracy exceeds its accuracy by more than 0.10.
    """
    return experiments.compare_runs(read_table(spark, data_dir, "run_entries"))


def best_model_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's most accurate run, with a recommendation to deploy or review it.

    Runs are ranked by their latest logged accuracy, with ties going to the earlier one. An
    evaluation passes above 0.8; deployment is recommended above 0.9.
    """
    return experiments.get_best_runs(read_table(spark, data_dir, "run_entries"))


def run_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's root run and depth, with descendant and entry counts for its subtree.

    Searches and scheduled runs can nest to any depth, so each subtree is aggregated in full. A run
    whose parent was deleted is treated as a root; runs with a cycle in their ancestry are excluded.
    """
    entries = read_table(spark, data_dir, "run_entries")
    runs = (
        entries.select("entry_id", "run_id", "parent_run_id", "logged_at")
        .distinct()
        .groupBy(col("run_id").alias("node"))
        .agg(
            max_by("parent_run_id", struct("logged_at", "entry_id")).alias("parent"),
            lit(1).cast("bigint").alias("n_runs"),
            count("*").alias("n_entries"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    aggregations = {"n_runs": F.sum, "n_entries": F.sum, "last_logged_at": F.max}
    return graphs.roll_up_trees(runs, aggregations).select(
        col("node").alias("run_id"),
        col("top").alias("top_run_id"),
        "depth",
        (col("n_runs") - 1).alias("n_descendants"),
        "n_entries",
        "last_logged_at",
    )
