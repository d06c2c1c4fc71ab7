"""Exploratory pipeline: profile and clean the data, train a model and check it for deployment."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import StructType

from hyphae.functions.metrics import CONFUSION_MATRIX_CELLS
from hyphae.learning.models import TOP_FEATURES, BoostedTrees, Model, TrainingSet
from hyphae.learning.tracking import Run, tracked
from hyphae.operators import evaluation, profiling
from hyphae.operators.cleaning import Cleaner, CleaningRules
from hyphae.operators.columns import (
    METADATA_COLUMNS,
    cast_to_double,
    encode_target,
    get_feature_columns,
    get_numeric_columns,
)
from hyphae.operators.quality import ShapeConstraints
from hyphae.operators.splitting import side, split_exactly
from hyphae.session import materialize, run_concurrently
from hyphae.sources.delimited import find_first_existing_path, read_observations
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import create_small_df, table_path

log = logging.getLogger(__name__)


def _run_shape_check(
    df: DataFrame, gate: ShapeConstraints, phase: str, workspace: Workspace
) -> int:
    """Save the shape check result, log a warning on failure, and return the row count."""
    result = gate.check(df).first()
    workspace.save_document(f"gate_{phase}_cleaning", result.asDict())
    if not result.passed:
        log.warning(
            "%s cleaning, the data fails %s", phase, ", ".join(result.failed_checks)
        )
    return result.n_rows


def _write_profile(df: DataFrame, workspace: Workspace) -> None:
    columns = [name for name in df.columns if name not in METADATA_COLUMNS]
    workspace.save_document("column_types", dict(df.select(*columns).dtypes))
    workspace.save_all(
        "csv",
        column_summary=profiling.describe(df, columns),
        null_counts=profiling.null_profile(df, columns),
    )


def _merge_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames into one row, keeping the last of any same-named columns."""
    fields = {field.name: field for df in dfs for field in df.schema}
    rows = run_concurrently(*(df.first for df in dfs))
    merged = {name: value for row in rows for name, value in row.asDict().items()}
    return create_small_df(
        dfs[0].sparkSession, [merged], StructType(list(fields.values()))
    )


def _write_evaluation_reports(
    model: Model, df: DataFrame, workspace: Workspace, run: Run
) -> DataFrame:
    """Write the model evaluation reports and return a single-row summary."""
    scored_df = materialize(model.score(df).select("split", "label", "pred", "proba_1"))
    test_df = side(scored_df, "test")
    summary_df = _merge_single_row_frames(
        evaluation.binary_metrics(test_df),
        evaluation.scorecard(test_df, ["split"]),
        evaluation.assess_readiness(test_df, ["split"]),
        evaluation.deployment_checks(scored_df),
    ).drop("split", "n_rows")
    importances = [
        dict(feature_name=name, importance=score) for name, score in model.importances()
    ]
    top_importances_df = create_small_df(
        workspace.spark,
        importances[:TOP_FEATURES],
        "feature_name string, importance double",
    )
    workspace.save_all(
        "csv",
        summary=summary_df.withColumn(
            "failed_checks", array_join("failed_checks", " ")
        ),
        confusion_matrix=evaluation.confusion_matrix(test_df),
        calibration_curve=evaluation.calibration_curve(test_df, ["split"]),
        top_importances=top_importances_df.coalesce(1),
    )
    run.log_metrics(
        summary_df.select(*get_numeric_columns(summary_df), "deployment_ready")
        .first()
        .asDict()
    )
    return summary_df


def explore_train_assess(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = (),
    gate: ShapeConstraints = ShapeConstraints(),
    rules: CleaningRules = CleaningRules(),
    trees: BoostedTrees = BoostedTrees(n_estimators=100, sample=0.8),
) -> DataFrame:
    """Validate, profile and clean the data, then train and evaluate on a stratified 70/30 split.

    Reads the first existing path in `sources` (Parquet or delimited text), falling back to the
    `specimens` table. Each stage is a tracked run and writes its reports to `output_dir`. Returns
    a single row with the test metrics and deployment readiness.
    """
    workspace = Workspace(spark, output_dir)
    with tracked(workspace, "explore_train_assess") as parent_run:
        with parent_run.child("load") as run:
            source_path = find_first_existing_path(
                spark, [*sources, table_path(data_dir, "specimens")]
            )
            raw_df = read_observations(spark, source_path)
            run.log_params({"data_source": source_path})
            run.log_metrics(
                {"n_rows": _run_shape_check(raw_df, gate, "before", workspace)}
            )

        with parent_run.child("profile"):
            _write_profile(raw_df, workspace)

        with parent_run.child("clean") as run:
            cleaner = Cleaner.fit(raw_df, ["id"], workspace.within("state"), rules)
            cleaned_df = cleaner.training_rows(encode_target(raw_df), ["id"])
            feature_columns = get_feature_columns(cleaned_df, "class_encoded")
            processed_df = workspace.save(
                "processed", cast_to_double(cleaned_df, feature_columns)
            )
            run.log_metrics(
                {"n_rows": _run_shape_check(processed_df, gate, "after", workspace)}
            )

        with parent_run.child("train") as run:
            labeled_df = processed_df.withColumnRenamed("class_encoded", "label")
            split_df = split_exactly(
                labeled_df, ["id"], {"test": 0.3}, stratify="label"
            )
            run.log_params(trees.params())
            model = TrainingSet(side(split_df, "train"), feature_columns).fit(trees)
            model.save(workspace.within("model"))

        with parent_run.child("assess") as run:
            run.log_params(trees.params())
            summary_df = _write_evaluation_reports(model, split_df, workspace, run)

    return summary_df.select(
        (col("n_train") + col("n_test")).alias("n_rows"),
        "n_test",
        *CONFUSION_MATRIX_CELLS,
        "accuracy",
        "precision",
        "recall",
        "train_accuracy",
        "high_confidence_rate",
        "deployment_ready",
    )
