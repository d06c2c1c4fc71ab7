"""Tests for substring deduplication against a reference that indexes every word window."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest

from hyphae.llm import count_min, jobs, jobs_sql
from hyphae.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    documents,
    id_sort_key,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql


def reference_substring_dedup(rows, window_size):
    def iter_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    first_doc_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        for _, window in iter_windows(split_words(text)):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = (
            pos
            for pos, window in iter_windows(words)
            if first_doc_by_window[window] != doc_id
        )
        removed = {
            pos + offset for pos in duplicate_starts for offset in range(window_size)
        }
        runs = [
            list(run)
            for _, run in groupby(enumerate(sorted(removed)), lambda p: p[1] - p[0])
        ]
        yield {
            "doc_id": doc_id,
            "text": " ".join(
                word for pos, word in enumerate(words) if pos not in removed
            ),
            "n_words": len(words),
            "n_removed": len(removed),
            "removed_spans": [
                {"start": run[0][1], "end": run[-1][1] + 1} for run in runs
            ],
        }


def make_edge_case_corpus():
    rng = Random(3)
    passage = generate_random_text(rng, 20)
    long_text = generate_random_text(rng, 60_000)
    rows = [
        (i - 9, generate_random_text(rng, rng.randrange(30), vocabulary=4))
        for i in range(60)
    ]
    rows += [
        (
            100 + i,
            f"{generate_random_text(rng, 9)}\n{passage}\t{generate_random_text(rng, 2)}",
        )
        for i in range(40)
    ]
    rows += [
        (200, long_text),
        (201, long_text[-500:]),
        (202, None),
        (203, ""),
        (204, " \r\n"),
    ]
    return [
        *rows,
        (205, "é " * 40),
        (205, "é " * 40),
        (None, passage),
        (None, "only here " * 9),
    ]


@pytest.mark.parametrize("window, block_bytes", [(1, 2**20), (4, 10_000), (13, 50_000)])
def test_removes_windows_seen_in_documents_with_lower_ids(spark, window, block_bytes):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_corpus()))
    deduped_df = remove_repeated_passages(docs_df, window, block_bytes)
    assert_same_rows(
        deduped_df, reference_substring_dedup(make_edge_case_corpus(), window)
    )


def test_saturated_sketch_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(count_min, "COUNTERS_PER_KEY", 0)
    deduped_df = remove_repeated_passages(documents(spark, make_edge_case_corpus()), 4)
    assert_same_rows(deduped_df, reference_substring_dedup(make_edge_case_corpus(), 4))


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    keys = (
        np.random.default_rng(0).integers(0, 400_000, 60_000).astype(np.uint32) * 9973
    )
    sketch = count_min.CountMinSketch(
        [count_min.build_sparse_sketch(part) for part in np.split(keys, 6)]
    )
    counts = Counter(keys.tolist())
    is_repeated = np.array([counts[key] > 1 for key in keys.tolist()])
    is_candidate = sketch.estimate(keys) >= count_min.REPEAT_THRESHOLD
    assert is_candidate[is_repeated].all() and is_candidate[~is_repeated].mean() < 0.05


def test_job_matches_reference_sql_and_scans_input_once(spark, sample_dir):
    deduped_df = jobs.dedup_passages(spark, sample_dir)
    expected = run_sql(sample_dir, jobs_sql.PASSAGE_DEDUP_SQL).to_pylist()
    assert_same_rows((row.asDict() for row in deduped_df.collect()), expected)
    assert (
        get_physical_plan(deduped_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, {})).collect() == []
