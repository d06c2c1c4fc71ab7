"""Tests for the URL filter's rules and regression model, using synthetic URLs."""

import pytest

from hyphae.llm import jobs, jobs_sql
from hyphae.llm.url_examples import generate_example_urls
from hyphae.llm.url_filter import UrlRule, fit_url_model, classify_urls
from hyphae.sources.tables import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, rows_of, run_sql


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(generate_example_urls(spark))


def judged(spark, model, urls, rules=()):
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string")
    )
    return sorted(classify_urls(pages_df, model, rules).collect())


def test_longest_matching_rule_takes_precedence(spark, model):
    expected = {
        "http://WWW.Example.COM/en/x?a#b": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "x://net/fr/\n://com/": ("net", "/fr/\n://com/", "net/fr/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.net:80/es/": ("É.net:80", "/es/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = judged(spark, model, expected, jobs.URL_RULES)
    assert [(row.host, row.path, row.rule) for row in rows] == list(expected.values())
    assert [row.page_id for row in rows if row.verdict != "allow"] == [2, 5]


def test_rule_overrides_score_and_ties_resolve_to_block(spark, model):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/x/")]
    casino, tie = judged(
        spark, model, ["http://casino.a.test/", "http://a.test/x/"], rules
    )
    assert casino.block_score > 0.5 and casino.verdict == "allow"
    assert (tie.rule, tie.verdict) == ("test/x/", "block")


def test_model_is_accurate_on_unseen_urls(spark, model):
    train_urls = {row["url"] for row in rows_of(generate_example_urls(spark))}
    test_rows = [
        row
        for row in rows_of(generate_example_urls(spark, seed=1))
        if row["url"] not in train_urls
    ]
    predictions = judged(spark, model, [row["url"] for row in test_rows])
    n_correct = sum(
        (pred.verdict == "block") == row["blocked"]
        for pred, row in zip(predictions, test_rows)
    )
    assert n_correct / len(test_rows) > 0.97


def test_long_and_duplicate_urls_are_scored_without_truncation(spark, model):
    long_url = "http://example.org/" + "é/" * 200_000
    baseline, duplicate, casino = judged(
        spark, model, [long_url, long_url, long_url + "casino"]
    )
    assert baseline[1:] == duplicate[1:] and casino.block_score > baseline.block_score
    assert judged(spark, model, []) == []


def test_job_rule_verdicts_match_reference_sql_without_shuffle(spark, sample_dir):
    verdicts_df = jobs.judge_page_urls(spark, sample_dir)
    rule_verdicts = [
        row | {"verdict": row["rule"] and row["verdict"]}
        for row in rows_of(verdicts_df)
    ]
    assert all(0 < row.pop("block_score") < 1 for row in rule_verdicts)
    assert_same_rows(
        rule_verdicts, run_sql(sample_dir, jobs_sql.URL_RULE_VERDICTS_SQL).to_pylist()
    )
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)


def test_fit_raises_without_labelled_urls(spark):
    rows = [{"url": "http://example.org/"}, {"blocked": True}]
    with pytest.raises(ValueError, match="no labelled URL"):
        fit_url_model(create_small_df(spark, rows, "url string, blocked boolean"))
