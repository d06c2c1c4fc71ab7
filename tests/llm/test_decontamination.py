"""Test decontamination with injected benchmark items and against brute-force references."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from hyphae.llm import jobs
from hyphae.llm.arrays import lengths_to_offsets, concat_ranges
from hyphae.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_contamination,
)
from hyphae.llm.hamming_index import HammingIndex
from hyphae.llm.simhash import majority_vote_fingerprints, sliding_fingerprints
from tests.llm.support import documents, generate_random_text, with_conflicting_columns
from tests.support import assert_same_rows, index_by_key, rows_of, read_rows


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def count_shingles(words):
    return Counter(zip(*(words[shift:] for shift in range(5))))


def assert_matches_brute_force(spark, texts, items):
    """Check matches against a scan of every window and return the contaminated document ids."""
    item_shingles = {
        item_id: count_shingles(item.split()) for item_id, item in items.items()
    }
    item_frequency = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )

    def sum_idf_weights(shingles):
        return math.fsum(
            n * math.log1p(len(items) / item_frequency[s]) for s, n in shingles.items()
        )

    def find_expected_matches(words):
        doc_shingles = count_shingles(words)
        for item_id, shingles in item_shingles.items():
            if shingles.keys() & doc_shingles.keys():
                size = len(items[item_id].split())
                overlaps = [
                    sum_idf_weights(shingles & count_shingles(words[i:][:size]))
                    for i in range(len(words))
                ]
                if round(max(overlaps) / sum_idf_weights(shingles), 12) >= 0.8:
                    yield item_id, overlaps.index(max(overlaps)), pytest.approx(
                        max(overlaps) / sum_idf_weights(shingles)
                    )

    results = find_contamination(
        documents(spark, texts), benchmark(spark, items)
    ).collect()
    matches = {row.doc_id: list(map(tuple, row.matches)) for row in results}
    assert matches == {
        doc_id: list(find_expected_matches(text.split()))
        for doc_id, text in texts.items()
    }
    return {doc_id for doc_id in matches if matches[doc_id]}


@pytest.mark.parametrize("longest", [1, 2, 7, 63, 64])
def test_sliding_fingerprints_match_majority_vote_per_window(longest):
    features = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    features[100:170], features[170:240] = 0, 2**64 - 1
    starts = np.arange(len(features) - longest + 1)
    for size, fingerprints in sliding_fingerprints(features, longest):
        sizes = np.full(len(starts), size)
        assert (
            fingerprints
            == majority_vote_fingerprints(
                features[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
            )
        ).all()


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = Random(radius)
    indexed = np.array([rng.getrandbits(64) for _ in range(50)] * 2, np.uint64)
    bit_flips = (rng.sample(range(64), radius + rng.randrange(2)) for _ in range(4000))
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64)
    queries = np.resize(indexed, len(masks)) ^ masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize(
    "settings", [DecontaminationSettings(), DecontaminationSettings(block_bytes=700)]
)
def test_detects_injected_items_without_flagging_clean_documents(spark, settings):
    rng = Random(7)
    items = {
        1: generate_random_text(rng, 5),
        2: generate_random_text(rng, 44),
        3: generate_random_text(rng, 204),
        4: "too short",
        5: None,
    }
    words = items[2].split()
    long_item_words = items[3].split()
    texts = {
        1: items[1],
        2: f"{generate_random_text(rng, 90_000)} {items[2].upper().replace(' ', ',\n')}.",
        3: f"{generate_random_text(rng, 7)} {' '.join([*words[:20], 'changed', *words[21:]])} {generate_random_text(rng, 7)}",
        4: " ".join(words[1:]),
        5: f"{' '.join(['new'] * 30 + long_item_words[30:])} {items[1]}",
        6: f"{' '.join(words[:22])} {generate_random_text(rng, 50)}",
        7: " ".join(words[:22]),
        8: " ".join(words[22:]),
        9: f"too short {generate_random_text(rng, 300)}",
        10: None,
        11: "",
    }
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), settings
    )
    matches = {row.doc_id: list(map(tuple, row.matches)) for row in result_df.collect()}
    assert matches == {
        1: [(1, 0, 1.0)],
        2: [(2, 90_000, 1.0)],
        3: [(2, 7, pytest.approx(35 / 40))],
        4: [(2, 0, pytest.approx(39 / 40))],
        5: [(1, 204, 1.0), (3, 0, pytest.approx(170 / 200))],
        **{doc_id: [] for doc_id in range(6, 12)},
    }


def test_downweights_shingles_shared_by_many_items(spark):
    template = generate_random_text(Random(1), 44)
    items = {item_id: f"{template} answer{item_id}" for item_id in range(9)}
    (result,) = find_contamination(
        documents(spark, {1: items[0]}), benchmark(spark, items)
    ).collect()
    shared_weight = 40 * math.log(2)
    unique_weight = math.log(10)
    assert (
        result.similarity == 1 and result.item_ids[0] == 0 and len(result.matches) > 1
    )
    assert all(
        m.similarity == pytest.approx(shared_weight / (shared_weight + unique_weight))
        for m in result.matches[1:]
    )


def test_high_recall_for_items_with_one_changed_word(spark):
    rng = Random(9)
    items = {
        item_id: generate_random_text(rng, rng.randint(30, 90))
        for item_id in range(200)
    }
    texts = {}
    for item_id, item in items.items():
        words = item.split()
        words[rng.randrange(len(words))] = "changed"
        texts[item_id] = " ".join(
            [generate_random_text(rng, 40), *words, generate_random_text(rng, 40)]
        )
    results = find_contamination(
        documents(spark, texts), benchmark(spark, items)
    ).collect()
    assert sum(row.item_ids == [row.doc_id] for row in results) >= 196


def test_detects_all_windows_meeting_similarity_threshold(spark):
    # Synthetic quotes, truncated at either end or with a word inserted; some use a tiny vocabulary.
    rng = Random(4)
    items = {
        item_id: generate_random_text(rng, 15 + item_id, 5000 if item_id % 8 else 2)
        for item_id in range(70)
    }
    texts = []
    for item in items.values():
        words = item.split()
        n_trimmed = (len(words) - 4) // 5
        midpoint = len(words) // 2
        with_insertion = [*words[:midpoint], "aside", *words[midpoint:]]
        for quote in (
            words[n_trimmed:],
            words[:-n_trimmed],
            words[: -n_trimmed - 1],
            with_insertion,
        ):
            texts += [
                " ".join(quote),
                " ".join(
                    [
                        generate_random_text(rng, 20),
                        *quote,
                        generate_random_text(rng, 20),
                    ]
                ),
            ]
    assert len(assert_matches_brute_force(spark, dict(enumerate(texts)), items)) > 300


def test_one_changed_word_causes_false_negatives_only_below_29_words(spark, sample_dir):
    # Synthetic items with the same lengths as the benchmark items; each word is replaced in turn.
    rng = Random(6)
    lengths = sorted(
        {len(row["text"].split()) for row in read_rows(sample_dir, "benchmark")}
    )
    items = {length: generate_random_text(rng, length) for length in lengths}
    texts = {}
    for length, item in items.items():
        words = item.split()
        for i in range(length):
            texts[1000 * length + i] = " ".join(
                ["a", *words[:i], "changed", *words[i + 1 :]]
            )
    missed_ids = texts.keys() - assert_matches_brute_force(spark, texts, items)
    assert missed_ids and {doc_id // 1000 for doc_id in missed_ids} == {
        length for length in lengths if length < 29
    }


@pytest.mark.parametrize(
    "settings", [DecontaminationSettings(), DecontaminationSettings(radius=11)]
)
def test_flags_documents_equal_to_short_items(spark, settings):
    items = {1: "w1", 2: "w1 w2 w3 w4", 3: "W1!", 4: "?", 5: None, 6: "w5 w6 w7 w8 w9"}
    texts = {
        1: "w1",
        2: "W1, w2\nw3 w4.",
        3: "w1 w2",
        4: f"{items[2]} {items[6]}",
        5: "?",
        6: None,
    }
    results = find_contamination(
        documents(spark, texts), benchmark(spark, items), settings
    ).collect()
    leaks = {row.doc_id: row.item_ids for row in results if row.contaminated}
    assert leaks == {1: [1, 3], 2: [2], 4: [6]}


@pytest.mark.usefixtures("as_on_large_data")
def test_drop_contaminated_filters_by_row_text_and_preserves_columns(spark):
    item = generate_random_text(Random(2), 20)
    clean_rows = [(1, "fine"), (1, "fine"), (None, "also fine"), (3, None)]
    docs_df = documents(
        spark, [*clean_rows, (1, item), (None, item), (2, item), (2, item)]
    )
    result_df = drop_contaminated(
        with_conflicting_columns(docs_df), benchmark(spark, [(None, item)] * 2)
    )
    assert_same_rows(
        result_df, rows_of(with_conflicting_columns(documents(spark, clean_rows)))
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = read_rows(sample_dir, "benchmark")
    results_by_id = index_by_key(jobs.flag_benchmark_leaks(spark, sample_dir), "doc_id")
    for row in read_rows(sample_dir, "documents"):
        expected_item_ids = [
            item["item_id"] for item in items if item["text"] in row["text"]
        ]
        assert results_by_id[row["doc_id"]]["item_ids"] == expected_item_ids
        assert results_by_id[row["doc_id"]]["contaminated"] == bool(expected_item_ids)


def test_no_contamination_with_empty_corpus_or_benchmark(spark):
    texts = {1: "one two three four five"}
    assert (
        find_contamination(documents(spark, {}), benchmark(spark, texts)).collect()
        == []
    )
    assert drop_contaminated(documents(spark, texts), benchmark(spark, {})).count() == 1
