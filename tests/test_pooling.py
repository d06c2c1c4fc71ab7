"""Test rare category pooling with frequent categories either inlined as literals or joined."""

from hyphae.operators.encoding import OTHER, fit_rare_map, pool_rare_categories
from hyphae.session import scoped_settings
from tests.support import LARGE_DATA_SETTINGS

COLUMNS = ["colour", "shape", "note"]


def run_pooling(spark):
    # Synthetic test data; X'FF' and X'FE' are deliberately invalid UTF-8.
    df = spark.sql("""SELECT *, string(id) AS note FROM VALUES
        (1, NULL, string(X'FF')), (2, NULL, string(X'FF')), (3, 'red', string(X'FE')),
        (4, "it's", ''), (5, "it's", ''), (6, '', NULL) AS t(id, colour, shape)""")
    df = pool_rare_categories(
        df.repartition(2), COLUMNS, fit_rare_map(df, COLUMNS, rare_below=2)
    )
    df = df.selectExpr("id", *(f"binary({name})" for name in COLUMNS))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [row[1:] for row in sorted(df.collect())], "Join" in plan


def test_small_category_set_is_inlined_and_matches_join_result(spark):
    other = OTHER.encode()
    expected = [
        *[(None, b"\xff", other)] * 2,
        (other, other, other),
        *[(b"it's", b"", other)] * 2,
        (other, other, other),
    ]
    assert run_pooling(spark) == (expected, False)
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        assert run_pooling(spark) == (expected, True)
