"""Experiment tracking (runs, parameters and metrics) and step-level data lineage for jobs.

Records use the schemas of the `run_entries` and `data_lineage` input tables, so the operators
that analyse those tables also work on this output.
"""

import json
import threading
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import Decimal

from hyphae.schema import TABLE_SCHEMAS
from hyphae.sources.outputs import Table, Workspace
from hyphae.sources.tables import create_small_df


class _IdGenerator:
    """Generates increasing ids from the clock, so that later processes get higher ids."""

    def __init__(self):
        self._last = 0
        self._lock = threading.Lock()

    def __call__(self) -> int:
        with self._lock:
            self._last = max(self._last + 1, time.time_ns())
            return self._last


next_id = _IdGenerator()


def timestamp_name() -> str:
    """Return the current UTC time in the format used for version and experiment names."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S")


@dataclass
class Run:
    """A tracked run. `entries` buffers its own log entries and those of its nested runs."""

    name: str
    experiment_id: str
    parent_id: str | None = None
    entries: list[dict] = field(default_factory=list)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def log_params(self, params: Mapping[str, object]) -> None:
        """Log the run's parameters."""
        self._log("param", params)

    def log_metrics(self, metrics: Mapping[str, float | None]) -> None:
        """Log the run's metrics in fixed-point notation."""
        formatted = {
            key: None if value is None else f"{Decimal(str(value + 0)):f}"
            for key, value in metrics.items()
        }
        self._log("metric", formatted)

    def child(self, name: str):
        """Return a context manager that tracks a nested run."""
        return _track_run(Run(name, self.experiment_id, self.run_id, self.entries))

    def _log(self, kind: str, values: Mapping[str, object]) -> None:
        for key, value in values.items():
            self.entries.append(
                {
                    "entry_id": next_id(),
                    "run_id": self.run_id,
                    "parent_run_id": self.parent_id,
                    "run_name": self.name,
                    "experiment_id": self.experiment_id,
                    "entry_kind": kind,
                    "entry_key": key,
                    "entry_value": None if value is None else str(value),
                    "logged_at": datetime.now(UTC),
                }
            )


@contextmanager
def _track_run(run: Run) -> Iterator[Run]:
    start_time = time.monotonic()
    status = "failed"
    try:
        yield run
        status = "finished"
    finally:
        run.log_params({"status": status})
        run.log_metrics({"duration_seconds": round(time.monotonic() - start_time, 3)})


@contextmanager
def tracked(
    workspace: Workspace, name: str, experiment_id: str | None = None
) -> Iterator[Run]:
    """Track a top-level run and append its entries to `run_entries` on exit, even on failure."""
    run = Run(name, experiment_id or f"exp_{timestamp_name()}")
    try:
        with _track_run(run):
            yield run
    finally:
        entries_df = create_small_df(
            workspace.spark, run.entries, TABLE_SCHEMAS["run_entries"]
        )
        workspace.table("run_entries").append(entries_df.coalesce(1))


@dataclass
class StepCounts:
    """Input and output row counts, set by the processing step."""

    input_records: int | None = None
    output_records: int | None = None


class Lineage:
    """A context manager that appends one lineage row per step, including failed steps."""

    def __init__(self, table: Table, experiment_id: str):
        self._table = table
        self._experiment_id = experiment_id
        self._rows: list[dict] = []

    def __enter__(self) -> "Lineage":
        return self

    def __exit__(self, *_) -> None:
        lineage_df = create_small_df(
            self._table.spark, self._rows, TABLE_SCHEMAS["data_lineage"]
        )
        self._table.append(lineage_df.coalesce(1))

    @contextmanager
    def step(self, name: str, source: str, output: str) -> Iterator[StepCounts]:
        """Time and record a step that reads `source` and writes `output`."""
        counts = StepCounts()
        start = time.monotonic()
        try:
            yield counts
        except Exception as error:
            self._add(name, source, counts, start, "failed", {"error": str(error)})
            raise
        self._add(name, source, counts, start, "success", {"output": output})

    def _add(
        self,
        name: str,
        source: str,
        counts: StepCounts,
        start: float,
        status: str,
        metadata: dict,
    ) -> None:
        self._rows.append(
            {
                "id": next_id(),
                "experiment_id": self._experiment_id,
                "source_file": source,
                "processing_step": name,
                "input_records": counts.input_records,
                "output_records": counts.output_records,
                "processing_time": Decimal(f"{time.monotonic() - start:.4f}"),
                "status": status,
                "metadata": json.dumps(metadata),
                "created_at": datetime.now(UTC),
            }
        )
