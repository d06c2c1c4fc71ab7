"""Test cleaning, sampling and encoding against pure Python reference implementations."""

import math
import statistics
from collections import Counter

import pytest

from hyphae.functions.names import storable_name
from hyphae.operators.cleaning import (
    POOLED_COLUMNS,
    SAMPLED_COLUMNS,
    Cleaner,
    CleaningRules,
)
from hyphae.operators.encoding import OneHot, read_vectors
from hyphae.operators.scaling import flag_outliers_by_group
from hyphae.plans import preparation
from hyphae.schema import FLAGS, MEASUREMENTS, SERVED_CATEGORIES, SPARSE_COLUMNS
from hyphae.sources.tables import read_table
from tests.support import (
    append_rows,
    assert_same_rows,
    index_by_key,
    label_of,
    rows_of,
    read_rows,
)

FLAG_VALUES = dict.fromkeys("t true yes y 1".split(), 1)
FLAG_VALUES |= dict.fromkeys("f false no n 0".split(), 0)


def is_missing(text):
    return text is None or text.strip(" ") in ("", "nan", "?")


def reference_clean_specimens(specimens, imputed, rare_below):
    rows = [
        dict(row, **{name: imputed[row["id"]][name] for name in SAMPLED_COLUMNS})
        for row in specimens
    ]
    for name in FLAGS:
        flags = [FLAG_VALUES.get((row[name] or "").lower()) for row in rows]
        mode = int(flags.count(1) > flags.count(0))
        for row, flag in zip(rows, flags):
            row[f"{name}_encoded"] = mode if flag is None else flag
    for name in POOLED_COLUMNS:
        counts = Counter(row[name] for row in rows)
        for row in rows:
            row[name] = "Other" if counts[row[name]] < rare_below else row[name]
    for name in MEASUREMENTS:
        non_null_values = [row[name] for row in specimens if row[name] is not None]
        mean = statistics.mean(non_null_values)
        threshold = statistics.pstdev(non_null_values) * 5 / 2
        rows = [
            row
            for row in rows
            if row[name] is None or abs(row[name] - mean) < threshold
        ]

    categories = (*SERVED_CATEGORIES, "season")
    baseline = {
        n: min(row[n] for row in rows if row[n] is not None) for n in categories
    }
    output_columns = (
        "id",
        *(f"{name}_encoded" for name in FLAGS),
        *MEASUREMENTS,
        *categories,
    )
    return [
        dict(
            {name: row[name] for name in output_columns},
            class_encoded=label_of(row),
            dummies=sorted(
                f"{n}_{row[n]}" for n in categories if row[n] not in (None, baseline[n])
            ),
        )
        for row in rows
    ]


@pytest.mark.parametrize("tables, rare_below", [("sample_dir", 1000), ("odd_dir", 2)])
def test_cleaning_matches_reference_and_persists_outputs(
    request, spark, out, tables, rare_below
):
    folder = request.getfixturevalue(tables)
    rules = CleaningRules(rare_below=rare_below)
    imputed = index_by_key(preparation.impute_by_sampling(spark, folder))
    expected = reference_clean_specimens(
        read_rows(folder, "specimens"), imputed, rare_below
    )
    assert_same_rows(
        preparation.clean_feature_table(spark, folder, out.root, rules), expected
    )

    features = sorted(out.table("feature_list").read().collect())
    assert [feature.feature_no for feature in features] == list(range(len(features)))
    dummies = {f.feature_name: f.dummy_name for f in features if f.category is not None}
    assert list(dummies) == list(map(storable_name, dummies.values()))
    written_df = out.table("clean_features").read()
    assert {feature.feature_name for feature in features} <= set(written_df.columns)
    assert written_df.columns[-len(dummies) :] == list(dummies)
    assert set(written_df.columns).isdisjoint(SPARSE_COLUMNS)
    for row in rows_of(written_df):
        assert (
            sorted(name for column, name in dummies.items() if row[column])
            == row["dummies"]
        )

    reused_df = preparation.clean_feature_table(
        spark, f"{folder}/absent", out.root, rules
    )
    assert_same_rows(reused_df, expected)

    specimens_df = read_table(spark, folder, "specimens")
    transformed = index_by_key(
        Cleaner.load(out.within("state")).transform(specimens_df, ["id"])
    )
    assert transformed.keys() == imputed.keys()
    assert all(
        transformed[row["id"]][n] == row[n]
        for row in expected
        for n in SERVED_CATEGORIES
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_sampling_imputes_only_missing_values_and_preserves_distribution(
    request, spark, tables
):
    folder = request.getfixturevalue(tables)
    source_rows = read_rows(folder, "specimens")
    imputed = index_by_key(preparation.impute_by_sampling(spark, folder))
    assert len(imputed) == len(source_rows)
    for name in SAMPLED_COLUMNS:
        observed_counts = Counter()
        imputed_counts = Counter()
        for row in source_rows:
            result = imputed[row["id"]]
            assert result[f"{name}_filled"] == is_missing(row[name])
            assert is_missing(row[name]) or result[name] == row[name]
            (imputed_counts if is_missing(row[name]) else observed_counts)[
                result[name]
            ] += 1
        assert set(imputed_counts) <= set(observed_counts or ["Unknown"])
        for value, count in observed_counts.items():
            expected = imputed_counts.total() * count / observed_counts.total()
            assert abs(imputed_counts[value] - expected) <= 5 * math.sqrt(expected) + 5


def test_sampling_is_independent_of_row_order_and_join_strategy(
    request, spark, odd_dir, data_dir
):
    expected = rows_of(preparation.impute_by_sampling(spark, odd_dir))
    reversed_rows = read_rows(odd_dir, "specimens")[::-1]
    for part in range(3):
        append_rows(data_dir, "specimens", reversed_rows[part::3])
    request.getfixturevalue("as_on_large_data")
    assert_same_rows(preparation.impute_by_sampling(spark, data_dir), expected)


def test_basic_matrix_matches_feature_list(spark, odd_dir, out):
    preparation.mean_fill_one_hot(spark, odd_dir, out.root)
    features = sorted(out.table("feature_list").read().collect())
    names = [feature.dummy_name or feature.feature_name for feature in features]
    for row in read_vectors(out.table("basic_matrix")).collect():
        expected = [row[name] for name in names[:3]] + [
            name in row.dummies for name in names[3:]
        ]
        assert row.features.toArray().tolist() == expected


def test_high_cardinality_one_hot_columns_match_feature_list(spark, out):
    df = spark.range(2302).selectExpr(
        "id", "concat(if(id % 2 = 0, 'a', 'A'), id DIV 2) AS typo"
    )
    one_hot = OneHot.fit(df, ["id"], ["typo"], out)
    encoded = one_hot.with_columns(df.filter("id % 100 = 2")).toArrow()
    features = sorted(one_hot.feature_list.collect())[1:]
    assert encoded.column_names[2:] == [feature.feature_name for feature in features]
    assert len(features) == 2301
    for feature in features:
        expected = [
            int(value == feature.category) for value in encoded["typo"].to_pylist()
        ]
        assert encoded[feature.feature_name].to_pylist() == expected


def test_one_hot_vector_encodes_unseen_categories_as_zeros(spark, out):
    df = spark.range(4).selectExpr("id", "char(97 + id) AS letter")
    one_hot = OneHot.fit(df.filter("id < 3"), ["id"], ["letter"], out)
    matrix_df = read_vectors(out.table("matrix").replace(one_hot.with_vector(df)))
    vectors = [
        row.features.toArray().tolist() for row in matrix_df.orderBy("id").collect()
    ]
    assert vectors == [[0, 0, 0], [1, 1, 0], [2, 0, 1], [3, 0, 0]]


def test_outlier_threshold_is_inclusive(spark):
    # With two distinct values split 4:25, the four are exactly 2.5 standard deviations from the mean.
    df = spark.range(29 * 50).selectExpr(
        "id DIV 29 AS part", "if(id % 29 < 4, (id DIV 29 + 8) / 10D, 0.7D) AS x"
    )
    flagged_df = flag_outliers_by_group(df, ["part"], ["x"])
    assert flagged_df.filter("size(outlying_columns) > 0").count() == 4 * 50


def test_fill_values_are_saved(spark, odd_dir, out):
    preparation.impute_mode_median(spark, odd_dir, out.root)
    raw_widths = (row["stem_width"] for row in read_rows(odd_dir, "specimens"))
    widths = [float(width) for width in raw_widths if width is not None]
    fill_values = out.load_document("fill_values")
    assert fill_values["stem_width"] == pytest.approx(statistics.median(widths))
    assert (fill_values["cap_shape"], fill_values["veil_color"]) == ("tan", None)
