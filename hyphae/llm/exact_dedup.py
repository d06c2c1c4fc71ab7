"""Exact deduplication by 128-bit content hash with byte-for-byte verification, all in the JVM.

Only hashes are shuffled for the full corpus. Texts are reread only for hashes that occur more than
once, and identical texts are deduplicated within each task before the shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import char_length, col, lit, md5, replace, row_number, unhex

from hyphae.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    mark_survivors,
    select_keyed_texts,
    with_row_ids,
    filter_kept_rows,
)
from hyphae.operators.joins import Lookup

Expression = Callable[[Column], Column]

_WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """Remove spaces and the control characters from tab through carriage return."""
    return reduce(lambda acc, char: replace(acc, lit(char)), _WHITE_SPACE, text)


@dataclass(frozen=True)
class DedupPolicy:
    """Rules for identifying duplicates and choosing which one to keep.

    Texts are duplicates if their `content` is equal. The one with the lowest `preference` is kept,
    with ties broken by smallest id. `digest` only buckets contents; it never determines equality.
    """

    content: Expression = lambda text: text
    preference: Expression = lambda text: lit(0)
    digest: Expression = lambda content: unhex(md5(content))


EXACT_MATCH = DedupPolicy()
LONGEST_IGNORING_SPACE = DedupPolicy(
    without_white_space, lambda text: -char_length(text)
)


def find_exact_duplicates(
    docs: DataFrame,
    policy: DedupPolicy = EXACT_MATCH,
    extra_cols: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, and `kept`.

    `extra_cols` defines additional columns to compute from the compared content in the same pass.

    Null and empty texts are duplicates of each other. Identical rows are also duplicates, and
    exactly one is kept. A row with a null id is kept only if no equally preferred duplicate has an
    id. Texts are compared in full, other columns are ignored, and empty input returns no rows.
    """
    extra_cols = extra_cols or {}
    marked = _mark_exact_duplicates(docs, policy, extra_cols)
    return marked.select("doc_id", "keep_id", "group_size", "kept", *extra_cols)


def drop_exact_duplicates(
    docs: DataFrame, policy: DedupPolicy = EXACT_MATCH
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    marked = _mark_exact_duplicates(docs, policy, {})
    return filter_kept_rows(docs, marked.filter(col("group_size") > 1))


def _mark_exact_duplicates(
    docs: DataFrame, policy: DedupPolicy, extra_cols: Mapping[str, Expression]
) -> DataFrame:
    texts = select_keyed_texts(docs)
    hashed = with_row_ids(
        _with_content(texts, policy).select(
            *DOCUMENT_KEY_COLUMNS,
            "digest",
            policy.preference(col("text")).alias("preference"),
            *(
                compute(col("content")).alias(name)
                for name, compute in extra_cols.items()
            ),
        )
    )
    duplicate_digests = (
        hashed.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    candidate_ids = (
        Lookup(duplicate_digests)
        .join(hashed, ["digest"], "semi")
        .select("doc_id")
        .distinct()
    )
    contents = _with_content(
        Lookup(candidate_ids).join_bulky(texts, ["doc_id"], "semi"), policy
    )
    return mark_survivors(
        _resolve_hash_collisions(hashed, contents),
        ["digest", "variant"],
        ["preference"],
    )


def _with_content(texts: DataFrame, policy: DedupPolicy) -> DataFrame:
    contents = texts.withColumn("content", policy.content(col("text")))
    return contents.withColumn("digest", policy.digest(col("content")))


def _resolve_hash_collisions(hashed: DataFrame, contents: DataFrame) -> DataFrame:
    """Add a `variant` column that numbers the distinct contents sharing a digest."""
    variant = row_number().over(Window.partitionBy("digest").orderBy("content"))
    variants = (
        contents.select("digest", "content").distinct().withColumn("variant", variant)
    )
    collisions = Lookup(variants.filter(col("variant") > 1))
    if collisions.is_empty():
        return hashed.withColumn("variant", lit(1))
    colliding_docs = (
        collisions.join(contents, ["digest", "content"])
        .select(*DOCUMENT_KEY_COLUMNS, "variant")
        .distinct()
    )
    return (
        Lookup(colliding_docs)
        .join(hashed, DOCUMENT_KEY_COLUMNS, "left")
        .fillna({"variant": 1})
    )
