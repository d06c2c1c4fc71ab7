"""Test the suffix array and line deduplication against naive sorting and searching."""

import re
from os.path import commonprefix
from random import Random

import pytest

from hyphae.llm import jobs, suffix_array
from hyphae.llm.line_dedup import remove_repeated_lines
from hyphae.sources.tables import create_small_df, table_path
from tests.llm.support import (
    documents,
    id_sort_key,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, read_rows


def reference_line_dedup(rows, min_run_length):
    lines = {row: row[1].split("\n") if row[1] else [] for row in rows}
    occurrences_by_run = {}
    for row in sorted(lines, key=lambda row: id_sort_key(row[0])):
        line_numbers = [i for i, line in enumerate(lines[row]) if line.strip()]
        nonblank_lines = [lines[row][i].strip() for i in line_numbers]
        for start in range(len(nonblank_lines) - min_run_length + 1):
            occurrence = (
                row,
                range(
                    line_numbers[start], line_numbers[start + min_run_length - 1] + 1
                ),
                nonblank_lines,
                start,
            )
            occurrences_by_run.setdefault(
                tuple(nonblank_lines[start : start + min_run_length]), []
            ).append(occurrence)

    removed = {row: set() for row in rows}
    longest_run = dict.fromkeys(rows, 0)
    for occurrences in occurrences_by_run.values():
        for i, (row, line_range, nonblank_lines, start) in enumerate(occurrences):
            removed[row].update(line_range if i else ())
            for _, _, other_lines, other_start in (
                occurrences[:i] + occurrences[i + 1 :]
            ):
                longest_run[row] = max(
                    longest_run[row],
                    len(
                        commonprefix(
                            [nonblank_lines[start:], other_lines[other_start:]]
                        )
                    ),
                )
    for row in rows:
        yield {
            "doc_id": row[0],
            "text": "\n".join(
                line for i, line in enumerate(lines[row]) if i not in removed[row]
            ),
            "n_lines": len(lines[row]),
            "n_removed": len(removed[row]),
            "removed_lines": sorted(removed[row]),
            "longest_run": longest_run[row],
        }


def test_suffix_ranks_and_lcp_match_naive_sort(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "_SMALL_BUCKET", 0)
    rng = Random(5)
    shared = rng.choices(range(3), k=40)
    sequences = [[0] * 300, [1], shared, [2, *shared, 1], shared[9:], [0, 1] * 20]
    rows = [{"sequence": i, "symbols": symbols} for i, symbols in enumerate(sequences)]
    sequences_df = create_small_df(spark, rows, "sequence long, symbols array<int>")
    suffixes_df = suffix_array.sort_suffixes(sequences_df)

    sorted_suffixes = sorted(
        symbols[offset:] for symbols in sequences for offset in range(len(symbols))
    )
    assert suffixes_df.count() == len(sorted_suffixes)
    for row in suffixes_df.collect():
        suffix = sequences[row.sequence][row.offset :]
        assert (row.rank, row.size) == (
            sorted_suffixes.index(suffix),
            sorted_suffixes.count(suffix),
        )
    lcp = dict(
        suffix_array.build_lcp_array(suffixes_df).select("rank", "lcp").collect()
    )
    adjacent_pairs = enumerate(zip([[], *sorted_suffixes], sorted_suffixes))
    assert lcp == {
        rank: len(commonprefix([a, b])) for rank, (a, b) in adjacent_pairs if a != b
    }


@pytest.mark.parametrize("size, plans", [(1, None), (3, "as_on_large_data")])
def test_removes_duplicate_runs_and_keeps_first_occurrence(request, spark, size, plans):
    if plans:
        request.getfixturevalue(plans)
    rng = Random(size)
    choices = ["a", "b", " a\r", "é", "", " \t"]
    rows = [(i - 3, "\n".join(rng.choices([*choices, str(i)], k=9))) for i in range(40)]
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows += [
        (50, None),
        (51, ""),
        (52, "\n\n"),
        (53, long_text),
        (54, long_text[-40:]),
        (55, "x" * 10**6),
    ]
    rows += [(56, "p\nq\nr"), (56, "p\nq\nr"), (None, "own\np\n\nq\nr\n")]
    result_df = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows)), size
    )
    assert_same_rows(result_df, reference_line_dedup(rows, size))


def test_job_matches_reference_without_python_udfs(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    result_df = jobs.dedup_lines(spark, small_dir)
    assert_same_rows(result_df, reference_line_dedup(rows, 1))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_job_deduplicates_isolated_lines_and_single_line_documents(spark, data_dir):
    # Synthetic data: a footer between unique lines, and a single-paragraph document.
    footer = "All rights reserved."
    paragraph = generate_random_text(Random(3), 300)
    texts = {1: f"a\n{footer}\nb", 2: f"c\n{footer}\nd", 3: paragraph, 4: paragraph}
    documents(spark, texts).write.parquet(table_path(str(data_dir), "documents"))
    results = jobs.dedup_lines(spark, str(data_dir)).collect()
    assert {row.doc_id: (row.text, row.removed_lines) for row in results} == {
        1: (texts[1], []),
        2: ("c\nd", [1]),
        3: (paragraph, []),
        4: ("", [0]),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, {})).collect() == []
