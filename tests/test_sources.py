"""Tests for output tables, delimited datasets and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from hyphae import session
from hyphae.operators import columns
from hyphae.sources import delimited, outputs
from hyphae.sources.tables import create_small_df
from tests.odd_tables import EDGE_CASE_TEXT
from tests.support import assert_same_rows, make_timestamp, rows_of


def ids(df):
    return sorted(row.id for row in df.collect())


class TestTable:
    @pytest.fixture
    def by_remainder(self, out):
        partitioning = outputs.Partitioning("part", col("id") % 5)
        return out.table("t", schema="id bigint", partitioning=partitioning)

    def test_missing_table_reads_as_empty_only_with_declared_schema(
        self, spark, out, by_remainder
    ):
        assert (
            ids(by_remainder.read())
            == ids(by_remainder.append(spark.range(0)).read())
            == []
        )
        with pytest.raises(FileNotFoundError):
            out.table("b").read()

    def test_partition_overwrite_is_idempotent(self, spark, out):
        table = out.table("t")
        for name, start in (("first", 0), ("a/b=é", 5), ("first", 0)):
            table.part("batch", name).replace(spark.range(start, start + 2))
        assert ids(table.read()) == [0, 1, 5, 6]
        assert ids(table.part("batch", "a/b=é").read()) == [5, 6]
        assert ids(spark.read.parquet(table.path).filter("batch = 'a/b=é'")) == [5, 6]

    def test_overwrite_can_read_from_target_table(self, spark, by_remainder):
        by_remainder.replace(spark.range(8))
        assert ids(
            by_remainder.replace(by_remainder.read().filter("id > 5")).read()
        ) == [6, 7]
        assert ids(spark.read.parquet(by_remainder.path)) == [6, 7]

    def test_missing_row_check_prunes_partitions(self, spark, by_remainder):
        by_remainder.append(spark.range(40))
        missing_df = by_remainder.missing(
            spark.range(50).filter("id % 5 % 4 = 0"), ["id"]
        )
        assert ids(missing_df) == [40, 44, 45, 49]
        assert {Path(file).parent.name for file in missing_df.inputFiles()} == {
            "part=0",
            "part=4",
        }
        assert ids(by_remainder.missing(spark.range(0), ["id"])) == []

    def test_failed_write_leaves_table_unchanged(self, spark, by_remainder):
        table = by_remainder.replace(spark.range(2))
        failing_df = spark.range(100).select((lit(1) % (col("id") - 99)).alias("id"))
        for write in (table.replace, table.append):
            with pytest.raises(PySparkException):
                write(failing_df)
        assert ids(table.read()) == [0, 1]
        assert ids(table.append(spark.range(2, 3)).read()) == [0, 1, 2]

    def test_merge_replaces_matching_keys_and_skips_unaffected_partitions(
        self, spark, out
    ):
        partitioning = outputs.Partitioning("half", col("id") % 2)
        table = out.table("t", schema="id bigint, turn int", partitioning=partitioning)
        table.merge(spark.range(6).withColumn("turn", lit(0)), spark.range(6))
        unaffected_files = set(Path(table.path, "half=1").iterdir())
        table.merge(spark.sql("SELECT 2 AS id, 1 AS turn"), spark.range(2, 6, 2))
        assert sorted(table.read().collect()) == [
            (0, 0),
            (1, 0),
            (2, 1),
            (3, 0),
            (5, 0),
        ]
        assert set(Path(table.path, "half=1").iterdir()) == unaffected_files

    @pytest.mark.parametrize("format", ["parquet", "csv", "json"])
    def test_edge_case_values_round_trip_in_every_format(self, spark, out, format):
        rows = [
            dict(
                text=text,
                x=[0.1 + 0.2, float("inf"), None][i % 3],
                at=make_timestamp(microseconds=i),
            )
            for i, text in enumerate([None, *EDGE_CASE_TEXT])
        ]
        df = create_small_df(spark, rows, "text string, x double, at timestamp")
        assert_same_rows(out.save("t", df, format), rows)

    def test_save_document_overwrites_existing(self, out):
        out.save_document("d", {"a": 1})
        out.save_document("d", {"é": [2]})
        assert out.load_document("d") == {"é": [2]}


class TestDelimited:
    @pytest.mark.parametrize(
        "delimiter, encoding", [(";", "utf-8"), (",", "utf-8-sig"), ("\t", "latin-1")]
    )
    def test_detects_delimiter_and_encoding(self, spark, tmp_path, delimiter, encoding):
        file = tmp_path / "rows.csv"
        text = 'Class| Cap-Color |stem-width\np|"café;,"|1.5\ne||wide\n'
        file.write_text(text.replace("|", delimiter), encoding)
        df = delimited.read_observations(spark, str(file)).drop("id", "source_file")
        assert rows_of(df) == [
            {"class": "p", "cap_color": "café;,", "stem_width": 1.5},
            {"class": "e", "cap_color": None, "stem_width": None},
        ]

    def test_rejects_mixed_encodings_or_mismatched_headers(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("habitat;season\ncafé;summer\n", "latin-1")
        (tmp_path / "b.csv").write_text("habitat;season\nheath;winter\n")
        rows = delimited.read_delimited(spark, str(tmp_path)).collect()
        assert {row.habitat for row in rows} == {"café", "heath"}
        (tmp_path / "c.csv").write_text("season;habitat\nsummer;heath\n")
        with pytest.raises(
            (Py4JJavaError, PySparkException), match="header does not conform"
        ):
            delimited.read_delimited(spark, str(tmp_path)).collect()
        (tmp_path / "c.csv").write_text("habitat;season\ncafé;summer\n", "utf-8")
        with pytest.raises(
            ValueError, match="mixes UTF-8 .*c.csv.* with Latin-1 .*a.csv"
        ):
            delimited.read_delimited(spark, str(tmp_path))

    def test_raises_on_unknown_delimiter_or_missing_file(self, spark, tmp_path):
        (tmp_path / "pipes.csv").write_text("a|b\n1|2\n")
        with pytest.raises(ValueError, match="no known delimiter"):
            delimited.read_delimited(spark, str(tmp_path / "pipes.csv"))
        with pytest.raises(FileNotFoundError):
            delimited.find_first_existing_path(
                spark, [tmp_path / "a.csv", tmp_path / "b.csv"]
            )


def test_finds_target_column_by_name_with_opt_in_fallback():
    assert columns.find_target_column(["target", "class", "x"]) == "class"
    assert columns.find_target_column(["x", "y"], fall_back_to_last=True) == "y"
    with pytest.raises(ValueError, match="no target column"):
        columns.find_target_column(["x", "y"])


class TestSharedFolder:
    def test_checkpoints_and_default_outputs_use_shared_dir(self, spark):
        shared_dir = session.ensure_checkpoint_dir(spark)
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        existing_checkpoints = set(checkpoint_dir.iterdir())
        materialized_df = session.materialize(spark.range(3))
        assert (
            set(checkpoint_dir.iterdir()) - existing_checkpoints
            and materialized_df.count() == 3
        )
        assert checkpoint_dir.is_relative_to(urlparse(shared_dir).path)
        assert outputs.Workspace(spark).root.startswith(f"{shared_dir}/")

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_configured_checkpoint_dir(self, master):
        context = Mock(master=master, **{"getCheckpointDir.return_value": None})
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.ensure_checkpoint_dir(Mock(sparkContext=context, conf={}))
        configured_spark = Mock(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
        assert session.ensure_checkpoint_dir(configured_spark) == "hdfs:///shared"
        context.setCheckpointDir.assert_called_once_with("hdfs:///shared")
