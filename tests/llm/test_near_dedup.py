"""Test SimHash, ball hashing and connected components against all-pairs Python references."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from hyphae.llm import jobs
from hyphae.llm.components import to_star_edges, connected_components
from hyphae.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from hyphae.llm.simhash import text_fingerprints
from hyphae.sources.tables import create_small_df
from tests.llm.support import (
    reference_connected_components,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, index_by_key, rows_of, read_rows


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_near_duplicate_groups(fingerprints, radius):
    pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    )
    return reference_connected_components(fingerprints, pairs)


@given(st.lists(st.text("aAbÉé \t\n\v\u00a0\x1f", max_size=30), min_size=1, max_size=5))
def test_fingerprints_match_reference_simhash(texts):
    assert text_fingerprints(pa.array(texts), 3).tolist() == list(
        map(fingerprint_by_hand, texts)
    )


@pytest.mark.parametrize(
    "radius, limit", [(0, 1), (2, 10**9), (3, 10**9), (3, 5000), (4, 30_000)]
)
def test_link_fingerprints_yields_same_components_as_all_pairs_search(
    spark, radius, limit
):
    rng = Random(radius)
    fingerprints = {0, 2**64 - 1, 2**63, rng.getrandbits(64)}
    for _ in range(700):
        bit_flips = rng.sample(range(64), rng.randint(1, radius + 2))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in bit_flips)
        )
    signed_rows = [
        {"fingerprint": int(np.uint64(value).view(np.int64))} for value in fingerprints
    ]
    fingerprints_df = create_small_df(spark, signed_rows * 2, "fingerprint long")
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in link_fingerprints(fingerprints_df, radius, limit).collect()
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_near_duplicate_groups(fingerprints, radius)


@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), max_size=60))
def test_star_edges_preserve_components_with_one_edge_per_leaf(edges):
    hubs, leaves = to_star_edges(*np.array(edges, int).reshape(-1, 2).T)
    assert len(set(leaves)) == len(leaves)
    assert reference_connected_components(
        range(26), zip(hubs, leaves)
    ) == reference_connected_components(range(26), edges)


def test_long_chain_and_star_form_two_components(spark):
    edges = [(i, i + 1) for i in range(150)] + [(-1, -i) for i in range(1, 300)]
    edges_df = create_small_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(range(151)),
        set(range(-299, 0)),
    ]


def test_job_uses_smallest_doc_id_as_component_id(spark, small_dir):
    rows = read_rows(small_dir, "documents")
    fingerprints = {row["doc_id"]: fingerprint_by_hand(row["text"]) for row in rows}
    results_by_id = index_by_key(jobs.group_near_copies(spark, small_dir), "doc_id")
    assert results_by_id.keys() == fingerprints.keys()
    for component in reference_near_duplicate_groups(set(fingerprints.values()), 3):
        doc_ids = [
            doc_id for doc_id in fingerprints if fingerprints[doc_id] in component
        ]
        for doc_id in doc_ids:
            assert (
                results_by_id[doc_id]["fingerprint"] == f"{fingerprints[doc_id]:016x}"
            )
            assert results_by_id[doc_id]["component_id"] == min(doc_ids)


@pytest.mark.usefixtures("as_on_large_data")
def test_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = generate_random_text(Random(1), 100_000)
    edited_text = f"{long_text} {generate_random_text(Random(2), 400)}"
    assert (
        0
        < (
            fingerprint_by_hand(long_text) ^ fingerprint_by_hand(edited_text)
        ).bit_count()
        <= 3
    )
    expected_rows = [
        (1, edited_text),
        (3, None),
        (6, "two words"),
        (None, "nobody else says this"),
    ]
    duplicate_rows = [
        (2, long_text),
        (4, ""),
        (5, " \n"),
        (6, "two words"),
        (None, "TWO  words"),
    ]
    docs_df = with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    expected_df = with_conflicting_columns(documents(spark, expected_rows))
    assert_same_rows(drop_near_duplicates(docs_df), rows_of(expected_df))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, {})).collect() == []
