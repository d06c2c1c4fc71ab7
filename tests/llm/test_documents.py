"""Test joining keep/drop decisions back to full rows when they are too large to broadcast."""

from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col

from hyphae.llm.documents import (
    mark_survivors,
    select_keyed_texts,
    with_row_ids,
    filter_kept_rows,
    exclude_documents,
)
from hyphae.operators.joins import BROADCAST_SETTING
from hyphae.session import scoped_settings
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, rows_of


@pytest.fixture(autouse=True)
def room_for_a_bloom_filter_only(spark, as_on_large_data) -> Iterator[None]:
    with scoped_settings(spark, {BROADCAST_SETTING: "1000"}):
        yield


def test_exclude_documents_drops_only_matching_rows_and_preserves_columns(spark):
    clean_rows = [(i, f"clean {i}") for i in range(200)] + [
        (None, "clean"),
        (1, None),
        (1, None),
    ]
    excluded_rows = [(i, f"unwanted {i}") for i in range(100)] + [(None, None)]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + excluded_rows))
    result_df = exclude_documents(
        docs_df, select_keyed_texts(documents(spark, excluded_rows))
    )
    assert "bit_or" in get_physical_plan(result_df)
    assert_same_rows(
        result_df, rows_of(with_conflicting_columns(documents(spark, clean_rows)))
    )


def test_keeps_one_row_per_group_even_with_identical_rows(spark):
    originals = [(i, f"text {i}") for i in range(200)] + [(None, None)]
    duplicates = [(1000 + i, f"text {i}") for i in range(100)] + originals[50::2]
    docs_df = with_conflicting_columns(documents(spark, duplicates + originals))
    decisions_df = mark_survivors(
        with_row_ids(select_keyed_texts(docs_df).drop("text")), ["text_hash"]
    )
    result_df = filter_kept_rows(docs_df, decisions_df.filter(col("group_size") > 1))
    assert "bit_or" in get_physical_plan(result_df)
    assert_same_rows(
        result_df, rows_of(with_conflicting_columns(documents(spark, originals)))
    )
