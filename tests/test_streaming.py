"""Test that streaming results are independent of batch boundaries, failures and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hyphae.schema import TABLE_SCHEMAS
from hyphae.sources.outputs import Table, Workspace
from hyphae.sources.tables import to_struct_type
from hyphae.streaming import live_monitoring, replication, serving
from tests.odd_tables import make_edge_case_tables
from tests.support import append_rows, assert_same_rows, index_by_key, rows_of

TABLES = make_edge_case_tables(seed=8)
SOURCE_TABLE_BY_JOB = {
    live_monitoring.stream_daily_monitor: "prediction_logs",
    live_monitoring.stream_sliding_accuracy: "prediction_logs",
    live_monitoring.stream_serving_sessions: "prediction_logs",
    live_monitoring.stream_drift_alerts: "prediction_logs",
    replication.stream_exactly_once_copy: "prediction_logs",
    replication.stream_registry_state: "registry_events",
    replication.stream_experiment_status: "experiment_updates",
    serving.stream_score_files: "raw_files",
    serving.stream_serve_and_log: "predict_requests",
    serving.serve_log_and_copy: "predict_requests",
}


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Run each job on three input batches, failing the second run after its first write."""
    failing_dirs = set()
    original_write = Table._write

    def write_with_injected_failure(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if failing_dirs.intersection(Path(table.path).parents):
            raise InterruptedError
        return table

    def run_with_restarts(job, base_dir):
        data_dir = base_dir / "data"
        output_dir = base_dir / "out"
        source_table = SOURCE_TABLE_BY_JOB[job]
        for name, rows in TABLES.items():
            append_rows(data_dir, name, rows[0::3] if name == source_table else rows)
        job(spark, data_dir, output_dir)

        append_rows(data_dir, source_table, TABLES[source_table][1::3])
        failing_dirs.add(output_dir)
        with pytest.raises(StreamingQueryException):
            job(spark, data_dir, output_dir)
        failing_dirs.remove(output_dir)

        append_rows(data_dir, source_table, TABLES[source_table][2::3])
        return (
            rows_of(job(spark, data_dir, output_dir)),
            data_dir,
            Workspace(spark, output_dir),
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(Table, "_write", write_with_injected_failure)
        return {
            job: pool.submit(run_with_restarts, job, tmp_path_factory.mktemp("stream"))
            for job in SOURCE_TABLE_BY_JOB
        }


def test_requests_are_counted_and_quarantined_once(interrupted):
    logged_rows, _, out = interrupted[serving.stream_serve_and_log].result()
    request_ids = {
        row["request_id"]
        for row in TABLES["predict_requests"]
        if row["route"] == "single"
    }
    failed_ids = request_ids - index_by_key(logged_rows, "request_id").keys()
    assert (
        index_by_key(out.table("quarantine").read(), "request_id").keys() == failed_ids
    )
    totals_df = out.table("request_totals").read().groupBy().sum()
    assert totals_df.collect() == [
        (len(request_ids), len(logged_rows), len(failed_ids))
    ]


def test_prediction_log_matches_schema_and_copy_report_counts_all_rows(interrupted):
    copied_rows, _, out = interrupted[serving.serve_log_and_copy].result()
    log_df = out.table("prediction_log").read().drop("day")
    assert log_df.schema == to_struct_type(TABLE_SCHEMAS["prediction_logs"])
    assert all(row["model_version"] for row in index_by_key(log_df).values())
    assert out.table("copy_report").read().groupBy().sum("n_rows").first()[0] == len(
        copied_rows
    )


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_checkpoints_have_offsets_but_no_state_store(interrupted, job):
    _, _, out = interrupted[job].result()
    assert list(Path(out.root).glob("_checkpoints/*/offsets"))
    assert not list(Path(out.root).glob("_checkpoints/*/state"))


def test_sessions_are_stored_as_plain_parquet(spark, interrupted):
    sessions, _, out = interrupted[live_monitoring.stream_serving_sessions].result()
    assert_same_rows(
        spark.read.parquet(out.path("serving_sessions")).drop("bucket"), sessions
    )


def test_malformed_files_and_lines_are_quarantined_once(interrupted):
    _, _, out = interrupted[serving.stream_score_files].result()
    quarantined_rows = out.table("quarantine").read().drop("batch").collect()
    assert len(set(quarantined_rows)) == len(quarantined_rows)
    assert {row.reason for row in quarantined_rows} == {
        "no_known_delimiter",
        "wrong_field_count",
    }


def test_new_files_are_ingested_from_input_directory(spark, odd_dir, out, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "_hidden.csv").write_text("habitat;season\nheath;winter\n")
    for file_no in (1, 2):
        (input_dir / f"{file_no}.csv").write_text(
            "habitat;season\n" + "heath;winter\n" * file_no
        )
        scored_df = serving.stream_score_files(spark, odd_dir, out.root, str(input_dir))
    scored_lines = sorted(
        (Path(row.file_name).name, row.line_no) for row in scored_df.collect()
    )
    assert scored_lines == [("1.csv", 2), ("2.csv", 2), ("2.csv", 3)]
    assert [row.reason for row in out.table("unread_files").read().collect()] == [
        "hidden_file"
    ]


def test_rows_over_one_day_late_are_routed_to_late_rows_table(interrupted):
    _, _, out = interrupted[live_monitoring.stream_sliding_accuracy].result()
    labelled_rows = [
        row for row in TABLES["prediction_logs"] if row["ground_truth"] in (0, 1)
    ]
    late_ids = {
        r["id"]
        for r in labelled_rows
        if (r["logged_at"] - r["created_at"]).total_seconds() > 86_400
    }
    assert index_by_key(out.table("late_rows").read()).keys() == late_ids
