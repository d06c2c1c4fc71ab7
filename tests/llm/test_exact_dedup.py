"""Test exact deduplication, including hash collisions."""

import re

import pytest
from pyspark.sql.functions import length

from hyphae.llm import jobs, jobs_sql
from hyphae.llm.exact_dedup import (
    LONGEST_IGNORING_SPACE,
    DedupPolicy,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, rows_of, run_sql


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = jobs.group_exact_copies(spark, sample_dir)
    assert_same_rows(
        result_df, run_sql(sample_dir, jobs_sql.EXACT_DEDUP_SQL).to_pylist()
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    texts = {
        1: "aéb",
        2: "a é\tb",
        3: "a\vé\fb",
        4: "aé\u00a0b",
        5: None,
        6: "",
        7: "\r\n",
    }
    result_df = find_exact_duplicates(documents(spark, texts), LONGEST_IGNORING_SPACE)
    assert sorted(result_df.collect()) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
    ]


@pytest.mark.usefixtures("as_on_large_data")
def test_resolves_hash_collisions_by_comparing_bytes(spark):
    long_prefix = "x" * 300_000
    texts = {
        doc_id: ["hot", "hot", "hit", "hut", f"{doc_id:03d}"][doc_id % 5]
        for doc_id in range(200)
    }
    texts |= {200: long_prefix + "a", 201: long_prefix + "b", 202: long_prefix + "a"}
    result_df = find_exact_duplicates(
        documents(spark, texts), DedupPolicy(digest=length)
    )
    groups = {
        doc_id: [other_id for other_id in texts if texts[other_id] == texts[doc_id]]
        for doc_id in texts
    }
    expected = [
        (doc_id, group[0], len(group), doc_id == group[0])
        for doc_id, group in groups.items()
    ]
    assert sorted(result_df.collect()) == expected


def test_deduplicates_identical_rows_and_orders_null_ids_last(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (2, "a"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    results = rows_of(find_exact_duplicates(docs_df))
    assert len(results) == len(rows) and sum(row["kept"] for row in results) == 3
    expected_df = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "b"), (None, "c")])
    )
    assert_same_rows(drop_exact_duplicates(docs_df), rows_of(expected_df))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, {})).collect() == []
    assert drop_exact_duplicates(documents(spark, {})).collect() == []
