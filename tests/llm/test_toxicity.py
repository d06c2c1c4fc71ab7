"""Tests for the toxicity model's held-out accuracy, sample limits and per-language thresholds.

The insults here are made-up nonsense words.
"""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hyphae.llm import jobs, toxicity
from hyphae.llm.text_cnn import CnnSettings, train_cnn
from hyphae.llm.toxicity import ToxicityModel, ToxicitySettings, calibrate, fit_toxicity
from hyphae.operators.joins import BROADCAST_SETTING, Lookup
from hyphae.session import scoped_settings
from hyphae.sources.tables import create_small_df
from tests.llm.support import documents, generate_random_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    rows_of,
    read_rows,
)

INSULTS = ("grobnik", "Zarfle!", "snürp")


def make_labelled_texts(count, seed):
    rng = Random(seed)
    insults = [rng.choice(INSULTS) if i % 4 == 0 else "" for i in range(count)]
    texts = [
        f"{generate_random_text(rng, rng.randrange(60))} {word} {generate_random_text(rng, 9)}"
        for word in insults
    ]
    return texts, np.array([bool(word) for word in insults], int)


def create_labels_df(spark, pairs):
    rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs]
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(400, seed=0)
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (400, None), (None, "x")])
    )
    edge_case_labels = [(400, 0), (None, 1), (1, None), (2, 7), (0, 0), (999, 1)]
    return fit_toxicity(
        docs_df,
        create_labels_df(spark, [*enumerate(labels.tolist()), *edge_case_labels]),
    )


def test_classifies_unseen_texts_accurately(model):
    texts, labels = make_labelled_texts(300, seed=1)
    assert ((model.network.score(pa.array(texts)) >= 0.5) == labels).mean() >= 0.99


def test_wide_conv_filters_learn_word_order():
    rng = Random(2)
    labels = np.arange(600) % 2
    phrases = ["zarfle grobnik" if label else "grobnik zarfle" for label in labels]
    texts = pa.array(
        [
            f"{generate_random_text(rng, 3, 20)} {phrase} {generate_random_text(rng, 3, 20)}"
            for phrase in phrases
        ]
    )
    network = train_cnn(
        texts[:400], labels[:400], CnnSettings(steps=1500, embedding_rate=0.5)
    )
    assert ((network.score(texts[400:]) >= 0.5) == labels[400:]).mean() >= 0.95


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = pa.array(["grobnik", "", "w1 w2", "w3 snürp", "?!"])
    individual_scores = [
        model.network.score(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert model.network.score(texts).tolist() == pytest.approx(
        individual_scores, abs=1e-5
    )


def test_filter_scores_full_text_and_preserves_edge_case_rows_and_columns(spark, model):
    long_text = generate_random_text(Random(3), 200_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "w1"),
        (4, "w1"),
        (None, "w2"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (5, f"{long_text} grobnik"), (4, "snürp")])
    )
    expected_df = with_conflicting_columns(documents(spark, clean_rows))
    assert_same_rows(model.drop_toxic(docs_df), rows_of(expected_df))
    assert [0 <= row.score <= 1 for row in model.judge(docs_df).collect()] == [True] * 8
    assert model.judge(documents(spark, {})).collect() == []


def test_filter_scores_each_text_once(spark, model):
    assert (
        get_physical_plan(model.drop_toxic(documents(spark, {1: "w1"}))).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_calibrates_and_applies_per_language_thresholds(spark, model):
    scores = {
        "en": (0.1, 0.9),
        "de": (0.05, 0.205),
        "fr": (0.705, 1.0),
        None: (0.0, 0.1),
    }
    rows = [
        {"lang": lang, "toxic": toxic, "score": score}
        for lang, class_scores in scores.items()
        for toxic, score in enumerate(class_scores)
    ]
    rows = rows * 3 + [
        {"lang": "es", "toxic": toxic, "score": toxic / 10} for toxic in (0, 1)
    ]
    thresholds_df = calibrate(
        create_small_df(spark, rows, "lang string, toxic int, score double"), 3
    )
    assert dict(thresholds_df.collect()) == {"en": 0.5, "de": 0.2, "fr": 0.71}

    strict_model = ToxicityModel(model.network, Lookup(thresholds_df.replace(0.2, 0.0)))
    docs_df = spark.sql(
        "VALUES (1, 'w1', 'de'), (2, 'w1', 'es') AS docs (doc_id, text, lang)"
    )
    result_df = strict_model.judge(docs_df).select("doc_id", "threshold", "rejected")
    assert sorted(result_df.collect()) == [(1, 0.0, True), (2, 0.5, False)]


@pytest.mark.parametrize(
    "limit", ["100000", "500", "0"], ids=["broadcast", "sifted", "shuffled"]
)
def test_trains_on_bounded_sample_and_calibrates_on_remaining_rows(
    spark, monkeypatch, limit
):
    row_counts, original_train = {}, toxicity._train

    def count_and_train(sample, *settings):
        row_counts.update(sample.groupBy("toxic").count().collect())
        return original_train(sample, *settings)

    def count_and_calibrate(scored, min_rows):
        row_counts.update(n_calibrating=scored.count())
        return calibrate(scored, min_rows)

    monkeypatch.setattr(toxicity, "_train", count_and_train)
    monkeypatch.setattr(toxicity, "calibrate", count_and_calibrate)
    texts = {i: f"{i:03d}" + " snürp" * 7 * (i % 2) for i in range(200)}
    settings = ToxicitySettings(CnnSettings(steps=1), sample_rows=30, sample_bytes=520)
    labels_df = create_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in texts))
    unlabelled = {1000 + doc_id: text for doc_id, text in texts.items()}
    with scoped_settings(spark, {BROADCAST_SETTING: limit}):
        fit_toxicity(documents(spark, texts | unlabelled), labels_df, settings)
    assert row_counts == {0: 30, 1: 10, "n_calibrating": 160}


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_documents_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, {1: "w1 w2", 2: "grobnik"})
    assert (
        fit_toxicity(docs_df, create_labels_df(spark, labels))
        .drop_toxic(docs_df)
        .count()
        == 2
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = index_by_key(jobs.score_toxicity(spark, sample_dir), "doc_id")
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        row
        for row in read_rows(sample_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    correct = [
        row
        for row in held_out
        if predictions[row["doc_id"]]["predicted"] == row["toxic"]
    ]
    assert len(correct) >= 0.95 * len(held_out) and any(row["toxic"] for row in correct)

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    train_labels_df = jobs.load(spark, sample_dir, "labels").filter(~jobs.is_held_out())
    train_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(jobs.score_toxicity(spark, str(tmp_path)), predictions.values())
