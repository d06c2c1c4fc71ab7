"""Register and promote trained models."""

import json
import threading
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hyphae.learning.models import Model
from hyphae.learning.tracking import next_id, timestamp_name
from hyphae.operators import registry
from hyphae.operators.registry import PRODUCTION, REGISTER, STAGING
from hyphae.schema import TABLE_SCHEMAS
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import create_small_df

DEFAULT_MODEL_NAME = "edibility"


class ModelRegistry:
    """Manages the versions of one named model in a workspace.

    A model is saved once, under `models/<name>/<version>`. Each state change only appends a row to
    `registry_events`; statuses are derived from that log as for the input table of the same name.
    """

    def __init__(self, workspace: Workspace, model_name: str):
        self.workspace = workspace
        self.model_name = model_name
        self._events = workspace.table(
            "registry_events", schema=TABLE_SCHEMAS["registry_events"]
        )
        self._writing = threading.Lock()

    def register(
        self, model: Model, metrics: Mapping, version: str | None = None
    ) -> str:
        """Save and register a model; return its version, which is timestamp-based by default."""
        version = version or f"{timestamp_name()}_v{uuid.uuid4().hex[:8]}"
        model.save(self._saved(version), metrics=metrics)
        self._call(REGISTER, version, json.dumps({**metrics, "params": model.params}))
        return version

    def promote_to_staging(self, version: str) -> None:
        """Promote a registered version to staging."""
        if not self._saved(version).has_document("model"):
            raise ValueError(f"{self.model_name} has no version {version}")
        self._call(STAGING, version)

    def promote_to_production(self, version: str | None = None) -> None:
        """Promote the staged version to production, staging `version` first if it is given.

        This archives the previous production version.
        """
        if version is not None:
            self.promote_to_staging(version)
        elif (version := self.current(STAGING)) is None:
            raise ValueError(f"{self.model_name} has nothing in staging")
        self._call(PRODUCTION, version)

    def versions(self) -> DataFrame:
        """Return all versions with their status and metrics."""
        return registry.get_version_states(registry.resolve_calls(self._own_events()))

    def current(self, stage: str = PRODUCTION) -> str | None:
        """Return the version in `stage` (production or staging), if any."""
        state = registry.get_model_states(
            registry.resolve_calls(self._own_events())
        ).first()
        return None if state is None else state[f"{stage}_version"]

    def in_production(self) -> str:
        """Return the production version; raise ValueError if there is none."""
        if (version := self.current()) is None:
            raise ValueError(f"{self.model_name} has nothing in production")
        return version

    def load(self, version: str | None = None) -> Model:
        """Load a model version, defaulting to the one in production."""
        return Model.load(self._saved(version or self.in_production()))

    def metrics(self, version: str) -> dict:
        """Return the metrics that a version was registered with."""
        return self._saved(version).load_document("model")["metrics"]

    def compare(self, earlier: str, later: str) -> DataFrame:
        """Return the change from `earlier` to `later` in each metric common to both versions."""
        return registry.compare_named_versions(
            self._own_events(), self.model_name, earlier, later
        )

    def _saved(self, version: str) -> Workspace:
        return self.workspace.within(f"models/{self.model_name}/{version}")

    def _own_events(self) -> DataFrame:
        return self._events.read().filter(col("model_name") == self.model_name)

    def _call(self, event_kind: str, version: str, metrics: str | None = None) -> None:
        event = {
            "event_id": next_id(),
            "model_name": self.model_name,
            "model_version": version,
            "event_kind": event_kind,
            "metrics": metrics,
            "event_at": datetime.now(UTC),
        }
        with self._writing:
            self._events.append(
                create_small_df(self.workspace.spark, [event], self._events.schema)
            )
