"""Toxicity filtering with a convolutional classifier and per-language thresholds.

A single task trains the network on a bounded sample of the labelled documents. Spark scores every
text in full and calibrates the thresholds on all held-out labelled documents. Labels are joined
only to hashes, sizes and scores, so text outside the sample is never shuffled, at any scale.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hyphae.llm.batches import null_to_empty, apply_text_udf, release_memory_after
from hyphae.llm.text_cnn import CnnSettings, TextCnn, train_cnn
from hyphae.operators.joins import Lookup
from hyphae.session import materialize

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100
# Texts larger than `sample_bytes // _MIN_TEXTS` are used for calibration instead of training.
_MIN_TEXTS = 8


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings.

    Training uses at most `sample_rows` texts and `sample_bytes` bytes per label. One fold out of
    `calibration_folds` is always held out for threshold calibration. A language gets its own
    threshold once it has `min_calibration_rows` held-out texts of each label.
    """

    network: CnnSettings = CnnSettings()
    sample_rows: int = 4000
    sample_bytes: int = 8 * 2**20
    calibration_folds: int = 8
    min_calibration_rows: int = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the `threshold` for each calibrated `lang`."""

    network: TextCnn
    thresholds: Lookup

    def judge(self, docs: DataFrame) -> DataFrame:
        """Classify each document, returning `doc_id`, `score`, `threshold` and `rejected`.

        The score ranges from 0 to 1 and depends only on the text; null and empty texts score the
        same as out-of-vocabulary text. A null or uncalibrated `lang` uses a threshold of 0.5, and
        scores at or above the threshold are rejected. Texts are not truncated, null ids and
        duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
        """
        return self._judged(docs, col("doc_id"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Drop the rows that `judge` rejects, preserving all columns."""
        classified = self._judged(docs, struct("*").alias("row"))
        return classified.filter(~col("rejected")).select("row.*")

    def _judged(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        scored = docs.select(
            passthrough_col, "lang", _score(self.network).alias("score")
        )
        with_threshold = self.thresholds.join(scored, ["lang"], "left").drop("lang")
        with_threshold = with_threshold.fillna({"threshold": DEFAULT_THRESHOLD})
        return with_threshold.withColumn("rejected", col("score") >= col("threshold"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model to the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Other label values and labels with a null id are ignored; conflicting labels resolve to 1.
    Without any toxic examples the model rejects nothing.
    """
    valid = labels.filter(col("toxic").cast("int").isin(0, 1) & isnotnull("doc_id"))
    label_lookup = Lookup(
        valid.groupBy("doc_id").agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    texts = docs.select("doc_id", "lang", null_to_empty("text").alias("text"))
    # Sample by text hash so that duplicates cannot leak between training and calibration.
    texts = texts.withColumns(
        {"draw": xxhash64("text"), "n_bytes": octet_length("text")}
    )
    metadata = texts.select("doc_id", "draw", "n_bytes")
    sizes = materialize(label_lookup.join(metadata, ["doc_id"]).drop("doc_id"))

    # Small enough to broadcast: at most `sample_rows` rows per label.
    sample_keys = (
        sizes.filter(_in_sample(sizes, settings)).select("draw", "toxic").distinct()
    )
    sample_keys = broadcast(materialize(sample_keys))
    sample = texts.join(sample_keys, "draw").select("draw", "toxic", "text").distinct()
    label_counts = sizes.agg(
        *(F.count_if(col("toxic") == label) for label in (0, 1))
    ).first()
    network = _train(sample, settings.network, label_counts)

    maybe_labelled, _ = label_lookup.sift(texts, ["doc_id"])
    held_out = maybe_labelled.join(sample_keys, "draw", "anti")
    scored = materialize(
        held_out.select("doc_id", "lang", _score(network).alias("score"))
    )
    thresholds = calibrate(
        label_lookup.join(scored, ["doc_id"]), settings.min_calibration_rows
    )
    return ToxicityModel(network, Lookup(thresholds))


def _train(
    sample: DataFrame, settings: CnnSettings, label_counts: Sequence[int]
) -> TextCnn:
    """Train in a single executor task, so that only the weights are collected to the driver."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            rows = pa.concat_batches(all_batches)
            network = train_cnn(
                rows["text"], rows["toxic"].to_numpy(), settings, label_counts
            )
            weights = {
                name: value
                for name, value in vars(network).items()
                if name != "settings"
            }
            yield pa.record_batch({"weights": [pickle.dumps(weights)]})

    ordered = sample.repartition(1).sortWithinPartitions("draw", "toxic")
    fitted = ordered.mapInArrow(
        lambda batches: release_memory_after(fit(batches)), "weights binary"
    )
    if weight_rows := fitted.collect():
        return TextCnn(settings, **pickle.loads(weight_rows[0].weights))
    return train_cnn(
        pa.array([], pa.string()), np.zeros(0, int), settings, label_counts
    )


def _score(network: TextCnn) -> Column:
    return apply_text_udf(
        lambda texts: pa.array(network.score(texts)), col("text"), "double"
    )


def _in_sample(sizes: DataFrame, settings: ToxicitySettings) -> Column:
    """Build a predicate selecting each label's lowest eligible hashes, up to the sample limits."""
    is_held_out = pmod("draw", lit(settings.calibration_folds)) == 0
    eligible = ~is_held_out & (col("n_bytes") <= settings.sample_bytes // _MIN_TEXTS)
    is_sampled = lit(False)
    for label in (0, 1):
        candidates = sizes.filter(eligible & (col("toxic") == label)).distinct()
        lowest = candidates.orderBy("draw").limit(settings.sample_rows).toArrow()
        hashes = lowest["draw"].to_numpy()[
            np.cumsum(lowest["n_bytes"]) <= settings.sample_bytes
        ]
        if len(hashes):
            is_sampled |= (col("toxic") == label) & (col("draw") <= int(hashes[-1]))
    return eligible & is_sampled


def calibrate(scored: DataFrame, min_rows: int) -> DataFrame:
    """Find the `threshold` that maximises F1 for each `lang`, searching in steps of 0.01.

    Ties go to the threshold nearest 0.5. `scored` must have `lang`, `toxic` and `score` columns.
    Languages with fewer than `min_rows` rows of either label are omitted.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    counts = (
        scored.filter(isnotnull("lang")).groupBy("lang", "toxic", score_bin).count()
    )
    grid = counts.withColumn(
        "bar", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )

    def count_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    toxic = col("toxic") == 1
    rejected = col("step") >= col("bar")
    metrics = grid.groupBy("lang", "bar").agg(
        try_divide(
            2 * count_if(toxic & rejected), count_if(toxic) + count_if(rejected)
        ).alias("f1"),
        least(count_if(toxic), count_if(~toxic)).alias("n_rarer"),
    )
    threshold = col("bar") / _THRESHOLD_STEPS
    sort_keys = (desc("f1"), F.abs(threshold - DEFAULT_THRESHOLD), "bar")
    rank = row_number().over(Window.partitionBy("lang").orderBy(*sort_keys))
    ranked = metrics.filter(col("n_rarer") >= min_rows).withColumn("place", rank)
    return ranked.filter(col("place") == 1).select("lang", threshold.alias("threshold"))
