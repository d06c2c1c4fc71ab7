"""Tests for the file inputs and side outputs of the ingestion jobs."""

from collections import defaultdict
from pathlib import Path

import pytest

from hyphae.operators.parsing import LINES_PER_BLOCK
from hyphae.plans import ingestion
from hyphae.session import get_shuffle_partitions
from tests.support import append_rows, index_by_key

# Synthetic input files, some of them intentionally malformed.
DELIVERIES = {
    "good.csv": 'Class;cap-diameter;stem-height;stem-width;habitat\np;1;2;3;"café, wet"\nx;1;2;3;',
    "deep/short.csv": "class,cap_diameter,stem_height,stem_width\ne,1,2\ne,-1,2,3 cm\ne,4,5,6\n",
    "unlabelled.csv": "season\thabitat\nwinter\theath\n",
    "pipes.csv": "class|season\np|winter\n",
}


@pytest.fixture
def inbox(tmp_path):
    for name, text in DELIVERIES.items():
        file = tmp_path / "inbox" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text, "latin-1")
    return str(tmp_path / "inbox")


def index_by_file_name(df, *columns):
    return {
        Path(name).name: values
        for name, *values in df.select("file_name", *columns).collect()
    }


def test_ingestion_stages_records_and_quarantines_bad_lines_with_reason(
    spark, data_dir, out, inbox
):
    ingestion.ingest_raw_files(spark, data_dir, out.root, inbox)
    assert out.table("staging").read().count() == 5
    assert index_by_file_name(
        out.table("quarantine").read(), "line_no", "reason", "line"
    ) == {
        "short.csv": [2, "wrong_field_count", "e,1,2"],
        "pipes.csv": [1, "no_known_delimiter", "class|season"],
    }
    assert index_by_file_name(
        out.table("source_files").read(), "n_rows", "n_bad_lines"
    ) == {
        "good.csv": [2, 0],
        "short.csv": [2, 1],
        "unlabelled.csv": [1, 0],
        "pipes.csv": [0, 0],
    }


def test_ingestion_raises_before_staging_on_missing_path_or_no_records(
    spark, data_dir, out, inbox
):
    with pytest.raises(FileNotFoundError):
        ingestion.ingest_raw_files(spark, data_dir, out.root, f"{inbox}/absent")
    with pytest.raises(ValueError, match="no records"):
        ingestion.ingest_raw_files(spark, data_dir, out.root, f"{inbox}/pipes.csv")
    assert not out.table("staging").exists()


def test_empty_and_hidden_files_are_reported_by_every_job(spark, data_dir, out, inbox):
    Path(inbox, "empty.csv").touch()
    Path(inbox, "deep", "_b.csv").write_text("class;season\np;winter\n")
    expected_reasons = {"empty.csv": ["no_known_delimiter"], "_b.csv": ["hidden_file"]}
    ingestion.ingest_raw_files(spark, data_dir, out.root, inbox)
    ingestion.validate_and_promote(spark, data_dir, out.path("checked"), inbox)
    for table in ("quarantine", "checked/file_alerts"):
        assert (
            expected_reasons.items()
            <= index_by_file_name(out.table(table).read(), "reason").items()
        )
    quality_df = ingestion.file_quality_gate(spark, data_dir, inbox=inbox)
    assert (
        quality_df.count()
        == out.table("source_files").read().count()
        == len(DELIVERIES) + 2
    )


def read_rewritten_files(workspace):
    files = Path(workspace.path("rewritten")).glob("*/part-*")
    return sorted(file.read_bytes() for file in files)


def test_rewrite_outputs_one_ordered_file_per_readable_input(spark, odd_dir, out):
    expected = defaultdict(bytes)
    lines_df = ingestion.rewrite_files_standard(spark, odd_dir, out.root)
    for file_id, _, line in sorted(lines_df.collect()):
        expected[file_id] += f"{line}\n".encode()
    assert read_rewritten_files(out) == sorted(expected.values())
    reasons = {row.reason for row in out.table("left_out").read().collect()}
    assert reasons == {"no_known_delimiter", "wrong_field_count"}


def make_numbered_lines(n_lines):
    return b"".join(b"%d,x\n" % i for i in range(n_lines))


def append_raw_files(data_dir, files):
    append_rows(
        data_dir,
        "raw_files",
        [dict(file_id=file_id, file_bytes=content) for file_id, content in files],
    )


def test_rewrite_shuffles_only_large_files(spark, data_dir, out):
    append_raw_files(
        data_dir,
        enumerate(
            [make_numbered_lines(3 * LINES_PER_BLOCK), *[make_numbered_lines(5)] * 20]
        ),
    )
    lines_df = ingestion.rewrite_files_standard(spark, data_dir, out.root)
    parse_partitions = dict(
        lines_df.selectExpr("file_id", "spark_partition_id()").collect()
    )
    write_partitions = {
        int(file.parent.name.removeprefix("file_id=")): int(file.name.split("-")[1])
        for file in Path(out.path("rewritten")).glob("*/part-*")
    }
    n_shuffle_partitions = get_shuffle_partitions(spark)
    assert write_partitions.pop(0) < n_shuffle_partitions
    assert write_partitions == {
        file_id: n_shuffle_partitions + parse_partitions[file_id]
        for file_id in range(1, 21)
    }


@pytest.mark.parametrize("n_buckets", [2, 2**20])
def test_rewrite_outputs_complete_files_for_any_size_and_id(
    spark, data_dir, out, monkeypatch, n_buckets
):
    monkeypatch.setattr("hyphae.operators.parsing._FILE_BUCKETS", n_buckets)
    small_file = make_numbered_lines(3)
    large_file = make_numbered_lines(5 * LINES_PER_BLOCK)
    # Synthetic files: near the block size, mostly blank, empty, and with duplicate or null IDs.
    files = [
        (offset, make_numbered_lines(LINES_PER_BLOCK + offset)) for offset in (-1, 0, 1)
    ]
    files += [
        (2, small_file + b"\n" * 3 * LINES_PER_BLOCK + small_file),
        (3, b""),
        (4, None),
    ]
    files += [
        (5, small_file),
        (5, small_file),
        (6, small_file),
        (6, large_file),
        (None, small_file),
        (None, large_file),
    ]
    append_raw_files(data_dir, files)
    expected = defaultdict(bytes)
    lines_df = ingestion.rewrite_files_standard(spark, data_dir, out.root)
    for file_id, _, line in lines_df.orderBy("line_no").collect():
        expected[file_id] += f"{line}\n".encode()
    assert (
        expected.keys() == {-1, 0, 1, 2, 5, 6, None} and expected[2] == 2 * small_file
    )
    assert read_rewritten_files(out) == sorted(expected.values())


def test_rewrite_is_idempotent(spark, sample_dir, out):
    ingestion.rewrite_files_standard(spark, sample_dir, out.root)
    rerun_out = out.within("again")
    rewritten_dir = out.path("rewritten")
    ingestion.rewrite_files_standard(spark, sample_dir, rerun_out.root, rewritten_dir)
    assert read_rewritten_files(rerun_out) == read_rewritten_files(out)


def test_records_are_promoted_or_quarantined_exactly_once(spark, data_dir, out, inbox):
    ingestion.validate_and_promote(spark, data_dir, out.root, inbox)
    Path(inbox, "later.csv").write_text(
        "class,cap_diameter,stem_height,stem_width\np,7,8,9"
    )
    ingestion.validate_and_promote(spark, data_dir, out.root, inbox)

    assert sorted(index_by_key(out.table("production").read(), "cap_diameter")) == [
        1.0,
        4.0,
        7.0,
    ]
    violations = sorted(
        row.violations for row in out.table("quarantine").read().collect()
    )
    assert violations == [["class_set"], ["measure_range", "measure_type"]]
    alerts_df = out.table("file_alerts").read()
    assert alerts_df.count() == 2 and index_by_file_name(alerts_df, "reason") == {
        "unlabelled.csv": ["missing_columns"],
        "pipes.csv": ["no_known_delimiter"],
    }
    report = index_by_key(out.table("rule_report", format="csv").read(), "rule")
    assert (
        report["class_set"]["n_violations"],
        report["too_long"]["n_violations"],
    ) == (1, 0)
