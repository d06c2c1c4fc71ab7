"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from hyphae import cli


def parse_args(*args):
    return cli.build_parser().parse_args([*args, "--data-dir", "tables"])


def test_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.get_default_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_job_writes_result_and_outputs_as_parquet(spark, odd_dir, out):
    path_args = [
        "--data-dir",
        odd_dir,
        "--output-dir",
        out.root,
        "--result",
        f"{out.root}/result",
    ]
    cli.main(["rare_category_map", *path_args, "--rare-below", "1"])
    for table_dir in (f"{out.root}/result", f"{out.root}/rare_map"):
        assert {row.is_rare for row in spark.read.parquet(table_dir).collect()} == {
            False
        }
