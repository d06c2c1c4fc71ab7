"""Tests that compare column expressions with Python reference results."""

import csv
import json
import math
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql.functions import avg, col, corr, lit, var_pop

from hyphae.functions import (
    documents,
    draws,
    fields,
    names,
    sql_text,
    statistics,
    values,
)
from hyphae.functions.metrics import Confusion
from hyphae.sources.tables import create_small_df


def evaluate(spark, column_fn, inputs, data_type="string"):
    rows = [{"no": i, "x": value} for i, value in enumerate(inputs)]
    result_df = create_small_df(spark, rows, f"no int, x {data_type}").select(
        "no", column_fn(col("x"))
    )
    return [result for _, result in sorted(result_df.collect())]


@pytest.mark.parametrize("delimiter", [";", ",", "\t"])
def test_split_fields_matches_csv_reader(spark, delimiter):
    rng = Random(1)
    lines = [
        "".join(rng.choices('aé ;,\t""\\%', k=rng.randint(1, 12))) for _ in range(3000)
    ]
    expected = [next(csv.reader([line], delimiter=delimiter)) for line in lines]
    assert (
        evaluate(spark, lambda x: fields.split_fields(x, lit(delimiter)), lines)
        == expected
    )
    counts = evaluate(spark, lambda x: fields.count_fields(x, lit(delimiter)), lines)
    assert counts == list(map(len, expected))


def test_join_and_split_fields_round_trip(spark):
    rng = Random(2)
    rows = [
        ["".join(rng.choices('a ,;"', k=rng.randrange(4))) for _ in "abc"]
        for _ in range(500)
    ]

    def round_trip(fields_col):
        return fields.split_fields(fields.join_fields(fields_col), lit(","))

    assert evaluate(spark, round_trip, rows, "array<string>") == rows


def test_detect_delimiter_returns_first_candidate_that_splits_header(spark):
    cases = {
        "a,b;c": ";",
        "a\tb,c": ",",
        "a\tb": "\t",
        '"a;b",c': ",",
        "a|b": None,
        "": None,
    }
    assert evaluate(spark, fields.detect_delimiter, cases) == list(cases.values())


def test_number_parsing_accepts_only_plain_decimals(spark):
    valid_cases = {"7": 7.0, " -2.50 ": -2.5, "+.5": 0.5, "3.": 3.0}
    invalid_inputs = [
        "3,5",
        "4 cm",
        "1e3",
        "inf",
        "NaN",
        ".",
        "-",
        "",
        "1.2.3",
        "7\n",
        "\t7",
        "1d",
        None,
    ]
    assert evaluate(spark, values.plain_number, valid_cases) == list(
        valid_cases.values()
    )
    assert evaluate(spark, values.plain_number, invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_flags_and_labels_ignore_case_but_not_spaces(spark):
    assert evaluate(spark, values.flag_value, ["YES", "n", " t", "2", None]) == [
        1,
        0,
        *[None] * 3,
    ]
    assert evaluate(spark, values.poisonous_label, ["Poison", "p ", "e", None]) == [
        1,
        0,
        0,
        0,
    ]


def test_timestamps_convert_to_utc_dates_before_and_after_epoch(spark):
    timestamps = [
        datetime(2024, 9, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    dates = evaluate(spark, values.utc_day, timestamps, "timestamp")
    assert dates == [date(2024, 9, 1), date(1969, 12, 31)]


def test_name_normalization_matches_between_spark_and_python(spark):
    raw_names = [" Cap-Shape ", "does-bruise-bleed", "Größe (cm)", "__a  b__", ""]
    normalized = evaluate(
        spark, lambda x: names.resolve_alias(names.normalize_name(x)), raw_names
    )
    assert normalized == [names.tidy_name(name) for name in raw_names]
    assert normalized[:2] == ["cap_shape", "does_bruise_or_bleed"]
    assert evaluate(spark, names.worded, raw_names) == [
        names.word_name(name) for name in raw_names
    ]


def test_json_validation_matches_json_loads(spark):
    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    # Synthetic documents, most of them intentionally malformed.
    rng = Random(3)
    tokens = ["{", "}", "[", "]", '"a"', '"a":', ",", " ", "1", "01", "true", "{}"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(4000)]
    is_parsed = evaluate(
        spark, lambda x: documents.parse_json_document(x).isNotNull(), texts
    )
    assert is_parsed == [is_valid_json(text) for text in texts]


def test_numeric_members_keeps_top_level_numbers_and_last_duplicate_key(spark):
    text = (
        '{"a": 1, "b": "2", "c": true, "d": null, "e": {"f": 3}, "a": 0.25, "g": 1e2}'
    )
    numbers = evaluate(spark, documents.numeric_members, [text, "[1]"])
    assert numbers == [{"a": 0.25, "g": 100}, None]


def test_normal_p_value_is_accurate_for_extreme_z_scores(spark):
    z_scores = [0.0, 0.01, -1.96, 2.82, 2.83, 5.0, -20.0, 36.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    p_values = evaluate(spark, statistics.normal_p_value, [*z_scores, 38.0], "double")
    assert p_values == pytest.approx([*expected, 0.0], rel=1e-10, abs=0)


def test_kolmogorov_p_value_matches_series_expansion(spark):
    def reference_p_value(ks_stat):
        return 2 * sum(
            (-1) ** (k - 1) * math.exp(-200 * (k * ks_stat) ** 2)
            for k in range(1, 9999)
        )

    def spark_p_value(ks_stat):
        return statistics.kolmogorov_p_value(ks_stat, lit(200), lit(200))

    ks_stats = [0.001, 0.017, 0.018, 0.05, 0.136, 0.5, 1.0]
    expected = pytest.approx(list(map(reference_p_value, ks_stats)), rel=1e-12, abs=0)
    assert evaluate(spark, spark_p_value, ks_stats, "double") == expected


def test_metrics_do_not_overflow_on_large_counts(spark):
    confusion_matrix = Confusion(*(lit(n * 10**10) for n in (2, 0, 2, 1)))
    metrics = spark.range(1).withColumns(confusion_matrix.figures()).first()
    actual = [
        metrics.accuracy,
        metrics.precision,
        metrics.recall,
        metrics.f1_score,
        metrics.mcc,
    ]
    assert actual == pytest.approx([0.8, 1.0, 2 / 3, 0.8, 2 / 3])


def test_random_values_are_uniform_and_uncorrelated_across_adjacent_ids_and_salts(
    spark,
):
    df = spark.range(50_000).withColumn("next_id", col("id") + 1)
    rand_col = draws.uniform(["id"], "a")
    next_rand_col = draws.uniform(["next_id"], "a")
    correlations = corr(rand_col, next_rand_col), corr(
        rand_col, draws.uniform(["id"], "b")
    )
    stats = df.agg(avg(rand_col), var_pop(rand_col), *correlations).first()
    assert list(stats) == pytest.approx([1 / 2, 1 / 12, 0, 0], abs=0.015)


def test_sql_literals_round_trip_exactly(spark):
    text = "it's \\n ${x} `茶`"
    numbers = [0.1 + 0.2, -1e-300, 5e-324, -math.inf]
    literals = [sql_text.string_literal(text), *map(sql_text.double_literal, numbers)]
    assert list(spark.range(1).selectExpr(*literals).first()) == [text, *numbers]
