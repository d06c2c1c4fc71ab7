"""Daily pipeline that ingests delivered files, trains a model and produces a recommendation."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hyphae.functions.metrics import PASS_ACCURACY, recommendation
from hyphae.learning.models import FULL_BOOSTING, BoostedTrees, Model, TrainingSet
from hyphae.learning.tracking import Run, tracked
from hyphae.operators import parsing, quality, roc
from hyphae.operators.cleaning import Cleaner, CleaningRules
from hyphae.operators.columns import encode_target, get_feature_columns
from hyphae.operators.parsing import RECORD_KEY
from hyphae.operators.splitting import side, split_exactly
from hyphae.sources.deliveries import inbox_path, read_deliveries, read_lines
from hyphae.sources.outputs import Workspace

log = logging.getLogger(__name__)


@dataclass
class _DailyRun:
    """The stages of one pipeline run. Each reads only upstream outputs saved in the workspace."""

    workspace: Workspace
    inbox: str
    rules: CleaningRules
    trees: BoostedTrees
    model: Model | None = None

    def extract(self, run: Run) -> None:
        lines = parsing.parse_lines(read_deliveries(self.workspace.spark, self.inbox))
        records = parsing.typed_records(lines.filter(parsing.has_column("class")))
        n_records = self.workspace.save("extracted", records).count()
        run.log_params({"inbox": self.inbox})
        run.log_metrics({"n_rows": n_records})
        if not n_records:
            raise ValueError(f"no labelled records found in {self.inbox}")

    def transform(self, run: Run) -> None:
        records = encode_target(self._read("extracted"), into="label")
        cleaner = Cleaner.fit(
            records, RECORD_KEY, self.workspace.within("state"), self.rules
        )
        cleaned = self.workspace.save(
            "cleaned", cleaner.training_rows(records, RECORD_KEY)
        )
        run.log_params(
            {"rare_below": self.rules.rare_below, "z_limit": self.rules.z_limit}
        )
        run.log_metrics({"n_rows": cleaned.count()})

    def load(self, run: Run) -> None:
        df = split_exactly(
            self._read("cleaned"), RECORD_KEY, {"test": 0.2}, stratify="label"
        )
        train, test = self.workspace.save_all(
            train=side(df, "train"), test=side(df, "test")
        )
        run.log_metrics({"n_train": train.count(), "n_test": test.count()})

    def train(self, run: Run) -> None:
        df = self._read("train").drop("split")
        feature_cols = get_feature_columns(df, "label")
        with_null_counts = df.withColumn("n_null", quality.count_nulls(feature_cols))
        quality_check = quality.check_training_data(
            with_null_counts, len(feature_cols)
        ).first()
        if not quality_check.ok:
            log.warning(
                "training on %d rows with %.1f%% nulls",
                quality_check.n_rows,
                quality_check.null_pct,
            )
        run.log_params(self.trees.params())
        run.log_metrics(quality_check.asDict())
        self.model = TrainingSet(df, feature_cols, RECORD_KEY).fit(self.trees)
        self.model.save(self.workspace.within("model"))

    def evaluate(self, run: Run) -> None:
        model = self.model or Model.load(self.workspace.within("model"))
        scored = model.score(self._read("train").union(self._read("test")))
        scored = scored.select(*RECORD_KEY, "label", "split", "proba_1", "pred")
        scored = self.workspace.save("predictions", scored)
        metric_names = ["accuracy", "precision", "recall", "f1_score", "auc"]
        accuracy = col("accuracy")
        evaluation = roc.metrics_with_auc(side(scored, "test"), ["split"]).select(
            *metric_names,
            (accuracy > PASS_ACCURACY).alias("evaluation_passed"),
            recommendation(accuracy).alias("recommendation"),
        )
        result = self.workspace.save("evaluation", evaluation, "json").first()
        run.log_params({**model.params, "recommendation": result.recommendation})
        run.log_metrics(
            {name: result[name] for name in (*metric_names, "evaluation_passed")}
        )

    def _read(self, table_name: str) -> DataFrame:
        return self.workspace.table(table_name).read()


def daily_training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    run_name: str | None = None,
    rules: CleaningRules = CleaningRules(),
    trees: BoostedTrees = FULL_BOOSTING,
) -> DataFrame:
    """Extract, clean and split the delivered files, then train and evaluate boosted trees.

    Stage outputs are written to a directory named `run_name`, which defaults to the UTC date.
    Rerunning with the same name resumes from the first stage that has not succeeded. Returns every
    record retained after cleaning, with its split, its prediction and the run's recommendation.
    """
    run_name = run_name or datetime.now(UTC).date().isoformat()
    root = Workspace(spark, output_dir)
    workspace = root.within(run_name)
    stages = _DailyRun(workspace, inbox_path(data_dir, inbox), rules, trees)
    success_markers = workspace.within("succeeded")

    with tracked(root, "daily_training", f"exp_{run_name}") as parent_run:
        for stage in (
            stages.extract,
            stages.transform,
            stages.load,
            stages.train,
            stages.evaluate,
        ):
            stage_name = stage.__name__
            if success_markers.has_document(stage_name):
                log.info("stage %s of %s has succeeded before", stage_name, run_name)
                continue
            with parent_run.child(stage_name) as run:
                stage(run)
            success_markers.save_document(stage_name, {"run_id": run.run_id})

    run_recommendation = (
        workspace.table("evaluation", format="json").read().first().recommendation
    )
    return (
        workspace.table("predictions")
        .read()
        .withColumn("recommendation", lit(run_recommendation))
    )


def score_with_daily_model(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Score delivered files using the fitted cleaner and model that a daily run saved in `run_dir`.

    No records are dropped. Overwrites any existing `predictions` CSV output.
    """
    run_workspace = Workspace(spark, run_dir)
    cleaner = Cleaner.load(run_workspace.within("state"))
    model = Model.load(run_workspace.within("model"))
    records = parsing.typed_records(read_lines(spark, data_dir, inbox))
    scored = model.score(cleaner.transform(records, RECORD_KEY))
    proba_0 = (1.0 - col("proba_1")).alias("proba_0")
    predictions = scored.select(*RECORD_KEY, "pred", proba_0, "proba_1")
    return Workspace(spark, output_dir).save("predictions", predictions, "csv")
