"""URL filtering with explicit allow/block rules, falling back to a logistic regression.

The features are hashed character n-grams of the host and path. Classification is a projection in
the JVM, so it is unaffected by skew, even if one host accounts for a third of all pages.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    when,
)

from hyphae.llm.batches import null_to_empty
from hyphae.session import fit_serializable_model

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Treat punctuation and string boundaries alike, so a word has the same n-grams anywhere in a URL.
_WORD_BOUNDS = r"[^\p{L}\p{N}]+|^|$"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlSettings:
    """Feature hashing settings and the L2 penalty for the regression."""

    gram_sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 2**17
    penalty: float = 0.002


@dataclass(frozen=True)
class UrlModel:
    """A fitted regression and the settings used to build its features."""

    regression: LogisticRegressionModel
    settings: UrlSettings


def _host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [lowercase_host.alias("host"), path.alias("path")]


def _with_features(urls: DataFrame, settings: UrlSettings) -> DataFrame:
    normalized = [
        regexp_replace(lower(part), _WORD_BOUNDS, " ") for part in ("host", "path")
    ]
    ngrams = [
        regexp_extract_all(part, lit(f"(?=(.{{{size}}}))"), 1)
        for part in normalized
        for size in settings.gram_sizes
    ]
    hashing_tf = HashingTF(
        numFeatures=settings.buckets,
        binary=True,
        inputCol="grams",
        outputCol="features",
    )
    return hashing_tf.transform(urls.withColumn("grams", concat(*ngrams)))


def fit_url_model(
    labelled: DataFrame, settings: UrlSettings = UrlSettings()
) -> UrlModel:
    """Fit on rows with non-null `url` and `blocked`, raising `ValueError` if there are none."""
    valid = labelled.filter(isnotnull("url") & isnotnull("blocked"))
    if valid.isEmpty():
        raise ValueError("there is no labelled URL to learn from")
    examples = valid.select(
        *_host_and_path(), col("blocked").cast("double").alias("label")
    )
    estimator = LogisticRegression(
        regParam=settings.penalty, standardization=False, tol=1e-3
    )
    return UrlModel(
        fit_serializable_model(estimator, _with_features(examples, settings)), settings
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    ):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("name"), verdict.alias("verdict"))
        cases.append(when(host_matches & col("path").startswith(rule.path), result))
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule`, `verdict` and `block_score`.

    The longest matching rule takes precedence, and ties go to block rules. If no rule matches, a
    score at or above `threshold` blocks the URL. The host is everything between `://` and the path,
    with ASCII letters lowercased. A null URL, or one without `://`, is scored with an empty host
    and path. URLs are not truncated, null ids and duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    urls = pages.select("page_id", *_host_and_path())
    scored = model.regression.transform(_with_features(urls, model.settings)).select(
        *urls.columns,
        _match_longest_rule(rules).alias("fitting"),
        vector_to_array(col("probability"))[1].alias("block_score"),
    )
    model_verdict = when(col("block_score") >= threshold, "block").otherwise("allow")
    return scored.select(
        *urls.columns,
        col("fitting.name").alias("rule"),
        coalesce("fitting.verdict", model_verdict).alias("verdict"),
        "block_score",
    )
