"""Configurable release pipeline that trains three models and promotes the best to production."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from hyphae.config import apply_overrides, read_settings
from hyphae.functions.draws import SEED
from hyphae.functions.statistics import SIGNIFICANCE_LEVEL
from hyphae.learning.datasets import labelled_specimens
from hyphae.learning.models import (
    TOP_FEATURES,
    BoostedTrees,
    DecisionTree,
    LogisticRegression,
    Model,
    ClassifierSpec,
    TrainingSet,
)
from hyphae.learning.registry import DEFAULT_MODEL_NAME, ModelRegistry
from hyphae.operators import drift, evaluation
from hyphae.operators.ordering import get_last_row_per_key
from hyphae.operators.splitting import side, split_exactly
from hyphae.schema import FEATURES
from hyphae.session import materialize, run_concurrently
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import create_small_df

STAGES = ("prepare", "train", "monitor", "register")

_RECORD_SCHEMA = (
    "stages_completed array<string>, status string, error string, started_at timestamp, "
    "ended_at timestamp, seconds double"
)
_REGISTERED_METRICS_SCHEMA = (
    "params struct<model_type: string>, n_train bigint, n_test bigint, n_correct bigint, "
    "accuracy double"
)


@dataclass(frozen=True)
class ReleaseSettings:
    """Release pipeline configuration. Paths set here take precedence over job arguments."""

    data_dir: str | None = None
    output_dir: str | None = None
    model_name: str = DEFAULT_MODEL_NAME
    test_share: float = 0.3
    seed: int = SEED
    drift_threshold: float = SIGNIFICANCE_LEVEL
    boosted_trees: BoostedTrees = BoostedTrees(n_estimators=100, max_depth=6)
    decision_tree: DecisionTree = DecisionTree(max_depth=12)
    logistic_regression: LogisticRegression = LogisticRegression(max_iter=200)

    @property
    def recipes(self) -> list[ClassifierSpec]:
        return [self.boosted_trees, self.decision_tree, self.logistic_regression]


@dataclass
class _ReleasePipeline:
    """Release stages. Each can run separately using earlier stages' outputs in the workspace."""

    settings: ReleaseSettings
    data_dir: str
    workspace: Workspace
    models: dict[ClassifierSpec, Model] = field(default_factory=dict)

    def prepare(self) -> None:
        df = labelled_specimens(self.workspace.spark, self.data_dir, FEATURES)
        holdout_fractions = {"test": self.settings.test_share}
        df = split_exactly(df, ["id"], holdout_fractions, seed=self.settings.seed)
        for split_name in ("train", "test"):
            self.workspace.save(split_name, side(df, split_name))

    def train(self) -> None:
        training_set = TrainingSet(self._read("train"), FEATURES)

        def fit_and_save(spec: ClassifierSpec) -> None:
            self.models[spec] = training_set.fit(spec)
            self.models[spec].save(
                self._folder(spec).within("model"), n_train=training_set.n_rows
            )

        self._for_each_model(fit_and_save)

    def monitor(self) -> None:
        train_df = self._read("train")
        test_df = self._read("test")
        report = drift.drift_report(
            train_df, test_df, FEATURES, self.settings.drift_threshold
        )
        drifted_features = sorted(
            row.feature for row in report.filter("drifted").collect()
        )
        n_train = train_df.count()

        def write_monitoring_summary(spec: ClassifierSpec) -> None:
            model = self._model(spec)
            scored_df = materialize(
                model.score(test_df).select("label", "pred", "proba_1")
            )
            summary = {
                "monitored_at": datetime.now(UTC).isoformat(),
                "metrics": evaluation.compute_holdout_metrics(scored_df, n_train),
                "class_report": [
                    row.asDict() for row in evaluation.class_report(scored_df).collect()
                ],
                "feature_importance": model.importances()[:TOP_FEATURES],
                "drifted_features": drifted_features,
            }
            self._folder(spec).save_document("monitoring_summary", summary)

        self._for_each_model(write_monitoring_summary)

    def register(self) -> None:
        registry = self.registry()
        accuracy_by_version = {}
        for spec in self.settings.recipes:
            metrics = self._folder(spec).load_document("monitoring_summary")["metrics"]
            accuracy_by_version[registry.register(self._model(spec), metrics)] = (
                metrics["accuracy"]
            )
        best_version = max(accuracy_by_version, key=accuracy_by_version.get)
        for version in accuracy_by_version:
            if version != best_version:
                registry.promote_to_staging(version)
        registry.promote_to_production(best_version)

    def registry(self) -> ModelRegistry:
        return ModelRegistry(
            self.workspace.within("registry"), self.settings.model_name
        )

    def _for_each_model(self, func) -> None:
        run_concurrently(*[partial(func, spec) for spec in self.settings.recipes])

    def _folder(self, spec: ClassifierSpec) -> Workspace:
        return self.workspace.within(spec.model_type)

    def _model(self, spec: ClassifierSpec) -> Model:
        return self.models.get(spec) or Model.load(self._folder(spec).within("model"))

    def _read(self, name: str) -> DataFrame:
        return self.workspace.table(name).read()


def _run_stages(pipeline: _ReleasePipeline, stages: tuple[str, ...]) -> None:
    """Run the stages in order and append the outcome to `run_records`, even on failure."""
    started_at = datetime.now(UTC)
    run_record = {"stages_completed": [], "status": "failed", "started_at": started_at}
    try:
        for stage_name in stages:
            getattr(pipeline, stage_name)()
            run_record["stages_completed"].append(stage_name)
        run_record["status"] = "completed"
    except Exception as error:
        run_record["error"] = str(error)
        raise
    finally:
        ended_at = datetime.now(UTC)
        workspace = pipeline.workspace
        run_record.update(
            ended_at=ended_at, seconds=(ended_at - started_at).total_seconds()
        )
        run_record_df = create_small_df(workspace.spark, [run_record], _RECORD_SCHEMA)
        workspace.table("run_records", format="json").append(run_record_df)


def configured_run_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | Mapping | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Prepare data, train and monitor three models, register all and promote the most accurate.

    `config` is a file or mapping that overrides `ReleaseSettings`; `stage` runs only one of
    `STAGES`. Returns the latest registered version of each model type, with its test metrics and
    registry stage.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}: expected one of {STAGES}")
    overrides = config if isinstance(config, Mapping | None) else read_settings(config)
    settings = apply_overrides(ReleaseSettings(), overrides or {})
    workspace = Workspace(spark, settings.output_dir or output_dir)
    pipeline = _ReleasePipeline(settings, settings.data_dir or data_dir, workspace)
    _run_stages(pipeline, (stage,) if stage else STAGES)

    versions = pipeline.registry().versions().withColumnRenamed("status", "stage")
    version_metrics = versions.select(
        "*", from_json("metrics", _REGISTERED_METRICS_SCHEMA).alias("figures")
    )
    version_metrics = version_metrics.select(
        "*", "figures.params.model_type", "figures.*"
    )
    return get_last_row_per_key(
        version_metrics, ["model_type"], ["registered_at"]
    ).select(
        "model_type",
        "model_version",
        "n_train",
        "n_test",
        "n_correct",
        "accuracy",
        "stage",
    )
