"""Scoring of files, tables and requests with saved models, and pre-release model evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from hyphae.functions.metrics import CONFUSION_MATRIX_CELLS
from hyphae.functions.values import utc_day
from hyphae.learning.datasets import labelled_specimens
from hyphae.learning.explanation import explain
from hyphae.learning.saved_model import FeatureList, SavedModels
from hyphae.operators import evaluation, membership, parsing, requests
from hyphae.operators.parsing import RECORD_KEY
from hyphae.operators.registry import PRODUCTION, STAGING
from hyphae.operators.splitting import split_by_hash
from hyphae.schema import FEATURES
from hyphae.session import materialize, spread
from hyphae.sources.delimited import read_observations
from hyphae.sources.deliveries import read_lines
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import read_table

PREDICTION_COLUMNS = ["pred", "proba_0", "proba_1"]


def batch_score_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    model_path: str | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """Score every record in the input files and overwrite the `predictions` CSV.

    Nothing is fitted and no record is dropped, so a record gets the same score in any file. The
    model and its feature list are read from the input tables unless their paths are given.
    """
    models = SavedModels.load(spark, data_dir, model_path, features_path)
    scored_df = models.score(
        parsing.typed_records(read_lines(spark, data_dir, inbox)), PRODUCTION
    )
    predictions_df = scored_df.select(*RECORD_KEY, *PREDICTION_COLUMNS)
    return Workspace(spark, output_dir).save("predictions", predictions_df, "csv")


def batch_score_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    features_path: str | None = None,
    source: str | None = None,
    encoded_source: str | None = None,
) -> DataFrame:
    """Score every stored specimen and overwrite the `predictions` CSV.

    To score another Parquet or delimited dataset instead, pass `source` for raw observations or
    `encoded_source` for rows already encoded as model inputs.
    """
    models = SavedModels.load(spark, data_dir, model_path, features_path)
    if encoded_source:
        encoded_df = models.inputs.align_columns(
            read_observations(spark, encoded_source, str.strip)
        )
    elif source:
        encoded_df = models.inputs.encode(read_observations(spark, source))
    else:
        encoded_df = models.inputs.encode(
            spread(read_table(spark, data_dir, "specimens"), "id")
        )
    scored_df = models.predict(encoded_df, models.margin(PRODUCTION))
    predictions_df = scored_df.select("id", *PREDICTION_COLUMNS)
    return Workspace(spark, output_dir).save("predictions", predictions_df, "csv")


def explain_predictions(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each observed feature's contribution to each specimen's prediction.

    A contribution is the feature's exact Shapley value for the production model's margin (the sum
    of leaf values), relative to a baseline with all features missing. Positive values favor
    poisonous; negative values favor edible.
    """
    specimens_df = spread(read_table(spark, data_dir, "specimens"), "id")
    return explain(
        SavedModels.load(spark, data_dir, model_path), specimens_df, PRODUCTION
    )


def _validate_and_quarantine(
    workspace: Workspace, data_dir: str, route: str, encoded_names: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and validate a route's requests, writing invalid ones to `quarantine`."""
    requests_df = read_table(workspace.spark, data_dir, "predict_requests")
    route_df = requests_df.filter(col("route") == route).distinct()
    validated_df = materialize(requests.validate(route_df, encoded_names))
    workspace.save("quarantine", requests.invalid_requests(validated_df))
    return validated_df


def score_raw_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score each item in valid batches of raw observations and quarantine invalid batches.

    A batch is accepted or rejected as a whole, so the caller never gets a partial response. Absent
    features are treated as missing, and unknown keys are ignored.
    """
    models = SavedModels.load(spark, data_dir, model_path)
    validated_df = _validate_and_quarantine(
        Workspace(spark, output_dir), data_dir, requests.RAW_BATCH
    )
    scored_df = models.score(
        requests.observations(validated_df, requests.RAW_BATCH), PRODUCTION
    )
    return scored_df.select("request_id", "item_no", *PREDICTION_COLUMNS)


def score_encoded_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Align pre-encoded items to the model's inputs and score them; quarantine invalid batches.

    Intended for callers that do their own encoding. Missing inputs default to 0; `n_absent` and
    `n_ignored` show when a caller's feature list is out of sync with the model's.
    """
    workspace = Workspace(spark, output_dir)
    models = SavedModels.load(spark, data_dir, model_path)
    validated_df = _validate_and_quarantine(
        workspace, data_dir, requests.ENCODED_BATCH, models.inputs.names
    )
    items_df = requests.encoded_rows(validated_df, models.inputs.names)
    aligned_df = models.inputs.align_map(items_df, "given")
    return models.predict(aligned_df, models.margin(PRODUCTION)).drop("given")


def ab_route_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staging_share: float = 0.5,
    model_path: str | None = None,
) -> DataFrame:
    """Score each single-item request with the production or staging model, chosen by id hash.

    Predictions not already in `variant_log` are appended to it.
    """
    workspace = Workspace(spark, output_dir)
    models = SavedModels.load(spark, data_dir, model_path)
    validated_df = _validate_and_quarantine(workspace, data_dir, requests.SINGLE)
    variant = split_by_hash(
        ["request_id"], {STAGING: staging_share}, PRODUCTION, purpose="route"
    )
    routed_df = requests.observations(validated_df, requests.SINGLE).withColumn(
        "variant", variant
    )
    is_staging = col("variant") == STAGING
    margin = when(is_staging, models.margin(STAGING)).otherwise(
        models.margin(PRODUCTION)
    )
    scored_df = models.predict(models.inputs.encode(routed_df), margin)
    predictions_df = scored_df.select("request_id", "variant", "pred", "proba_1")
    return (
        workspace.table("variant_log")
        .append_missing(predictions_df, ["request_id"])
        .read()
    )


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, successful and failed requests per route and UTC day, with running totals.

    A rise in failures is the first sign that a caller has changed its format. A request succeeds if
    it is valid for its route. Duplicate deliveries are counted once.
    """
    requests_df = spread(read_table(spark, data_dir, "predict_requests"), "request_id")
    validated_df = requests.validate(
        requests_df, FeatureList.load(spark, data_dir).names
    )
    dated_df = validated_df.withColumn("day", utc_day("received_at"))
    daily_df = requests.count_requests(dated_df, ["route", "day"])
    # After aggregation each route has one row per day, so the window partitions are small.
    running_window = Window.partitionBy("route").orderBy("day")
    return daily_df.withColumns(
        {
            "running_total": F.sum("n_total").over(running_window),
            "running_failed": F.sum("n_failed").over(running_window),
        }
    )


def shadow_model_comparison(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare the production and staging models' correctness and probabilities per data version.

    Both score every stored specimen, so a promotion can be evaluated without serving the new model.
    The `missed` columns count false negatives: poisonous specimens predicted as edible.
    """
    models = SavedModels.load(spark, data_dir, model_path)
    df = spread(labelled_specimens(spark, data_dir, ["data_version", *FEATURES]), "id")
    for stage in (PRODUCTION, STAGING):
        df = models.score(df, stage, prefix=f"{stage}_")
    label = col("label")
    production_correct, staging_correct = (
        col(f"{stage}_pred") == label for stage in (PRODUCTION, STAGING)
    )
    probability_gap = F.abs(col("production_proba_1") - col("staging_proba_1"))
    comparison_df = df.groupBy("data_version").agg(
        count("*").alias("n_rows"),
        count_if(production_correct & staging_correct).alias("both_right"),
        count_if(production_correct & ~staging_correct).alias("only_production_right"),
        count_if(~production_correct & staging_correct).alias("only_staging_right"),
        count_if(~production_correct & ~staging_correct).alias("both_wrong"),
        count_if((label == 1) & ~production_correct).alias("production_missed"),
        count_if((label == 1) & ~staging_correct).alias("staging_missed"),
        avg(probability_gap).alias("mean_probability_gap"),
    )
    is_staging_better = col("only_staging_right") > col("only_production_right")
    return comparison_df.withColumn("staging_better", is_staging_better)


def deployment_gate(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run the deployment checks for the staging model on each experiment's splits.

    The model passes if test accuracy, precision and recall exceed 0.95, training accuracy is less
    than 0.10 above test accuracy, and over 80% of test predictions are high-confidence. Experiments
    missing a train or test set are excluded.
    """
    specimens_df = labelled_specimens(spark, data_dir, FEATURES)
    scored_df = SavedModels.load(spark, data_dir, model_path).score(
        specimens_df, STAGING
    )
    members_df = read_table(spark, data_dir, "split_members")
    splits_df = membership.train_and_test_sets(
        members_df, scored_df.select("id", "label", "pred", "proba_1")
    )
    checks_df = evaluation.deployment_checks(splits_df, ["experiment_id"])
    return checks_df.filter((col("n_train") > 0) & (col("n_test") > 0)).drop(
        "n_train", *CONFUSION_MATRIX_CELLS
    )
