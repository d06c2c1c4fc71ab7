"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import json
import os
import string
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hyphae.llm import jobs, tokenization
from hyphae.llm.bpe import MergeTable
from hyphae.llm.tokenizer import BpeTokenizer
from hyphae.sources.tables import create_small_df
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows, read_rows

TOKENIZER_FILES = [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"aAeéß'sΣİ1²½.-_ \n\x1c\x85\xa0\xad\u0301日😀",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
]


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name):
    return BpeTokenizer.from_file(tokenizer_path(name)), Tokenizer.from_file(
        str(tokenizer_path(name))
    )


def assert_matches_reference_tokenizer(name, texts):
    tokenizer, reference = both(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_latin_fast_path_matches_reference_for_every_character():
    texts = [
        f"{char} a{char}B 1{char}.{char}'{char}" for char in map(chr, range(0x400))
    ]
    assert_matches_reference_tokenizer(
        jobs.TOKENIZER_FILE, [*texts, "a<|endoftext|>!<|ENDOFTEXT|>"]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_words_and_repeated_characters_match_reference(name):
    rng = Random(0)
    runs = "".join(rng.choice("aeho") * rng.randint(1, 150) for _ in range(300))
    letters = "".join(rng.choices(string.ascii_lowercase, k=200_000))
    assert_matches_reference_tokenizer(
        name, [letters, runs, "a" * 50_001, "!" * 9999, "ha" * 7777, "aaa"]
    )


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    reference = both(jobs.TOKENIZER_FILE)[1]

    def build_expected_row(row):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        columns = ("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        return dict(zip(columns, (row["doc_id"], len(ids), *digests)))

    result_df = jobs.tokenize_documents(spark, sample_dir)
    assert_same_rows(
        result_df, map(build_expected_row, read_rows(sample_dir, "documents"))
    )


def test_byte_level_round_trip_handles_edge_case_rows(spark):
    tokenizer = both(TOKENIZER_FILES[1])[0]
    rows = [
        (1, None),
        (2, ""),
        (3, " Ünï\r\n😀"),
        (3, " Ünï\r\n😀"),
        (None, "long text " * 50_000),
    ]
    encoded_df = tokenization.encode(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )
    expected = [{"doc_id": doc_id, "text": text or ""} for doc_id, text in rows]
    assert_same_rows(tokenization.decode(encoded_df, tokenizer), expected)
    assert tokenization.encode(documents(spark, {}), tokenizer).collect() == []


def test_decode_skips_null_and_unknown_token_ids(spark):
    rows = [{"doc_id": 1, "token_ids": [512, None, -1, 10**6, 49407]}, {"doc_id": 2}]
    encoded_df = create_small_df(spark, rows, "doc_id long, token_ids array<int>")
    decoded_df = tokenization.decode(encoded_df, both(jobs.TOKENIZER_FILE)[0])
    assert sorted(decoded_df.collect()) == [(1, "in <|endoftext|>"), (2, "")]


def test_rejects_unsupported_tokenizer_specs():
    spec = json.loads(tokenizer_path(jobs.TOKENIZER_FILE).read_text("utf-8"))
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        BpeTokenizer({**spec, "model": {**spec["model"], "dropout": 0.1}})
    with pytest.raises(ValueError, match="after those that make their parts"):
        MergeTable(np.array([[2, 1, 3], [0, 1, 2]]), 3)
