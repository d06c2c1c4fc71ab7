"""Document keys, survivor selection, and filtering of source rows by key.

Operators work on narrow rows without the text. These identify a document by `DOCUMENT_KEY_COLUMNS`,
its id plus a hash of its text, so that different texts with the same id or a null id stay distinct.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from hyphae.llm.batches import null_to_empty
from hyphae.operators.joins import Lookup
from hyphae.session import materialize, new_checkpoint_path

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def _document_key() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id").cast("long"),
        "text_hash": xxhash64(null_to_empty("text")),
    }


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `DOCUMENT_KEY_COLUMNS` and `text`, replacing null text with an empty string."""
    return docs.select(
        *_alias_columns(_document_key()), null_to_empty("text").alias("text")
    )


def key_order() -> list[Column]:
    """Return struct fields that sort documents by id (nulls last), then by text hash."""
    return [isnull("doc_id").alias("lacks_id"), *map(col, DOCUMENT_KEY_COLUMNS)]


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a `row_no` that is unique even across duplicate rows, and materialize the result."""
    return materialize(df.withColumn("row_no", monotonically_increasing_id()))


def staged(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared checkpoint directory and read it back.

    Iterative algorithms use this instead of a checkpoint, which inherits its plan's size estimate.
    Over many rounds of joins, that estimate grows until query planning stalls.
    """
    path = new_checkpoint_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_survivors(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to the output of `with_row_ids`.

    Exactly one row per group is kept: the first by `order_cols`, then by id. Groups are partially
    aggregated before the shuffle, and hot keys are salted when the result is joined back.
    """
    survivor = F.min(struct(*order_cols, *key_order(), "row_no"))
    groups = df.groupBy(*group_cols).agg(
        survivor["doc_id"].alias("keep_id"),
        survivor["row_no"].alias("keep_row"),
        count("*").alias("group_size"),
    )
    joined = Lookup(groups.filter(col("group_size") > 1)).join(df, group_cols, "left")
    is_singleton = isnull("group_size")
    return joined.select(
        *df.columns,
        when(is_singleton, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_singleton | (col("row_no") == col("keep_row"))).alias("kept"),
    )


def _pack_rows_with_key(df: DataFrame, key_cols: Mapping[str, Column]) -> DataFrame:
    return df.select(struct("*").alias("row"), *_alias_columns(key_cols))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs` on `DOCUMENT_KEY_COLUMNS`, preserving all columns."""
    excluded_keys = Lookup(excluded_docs.select(*DOCUMENT_KEY_COLUMNS).distinct())
    return excluded_keys.join_bulky(
        _pack_rows_with_key(docs, _document_key()), DOCUMENT_KEY_COLUMNS, "anti"
    ).select("row.*")


def filter_kept_rows(
    df: DataFrame, decisions: DataFrame, key_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the rows that are marked `kept` or absent from `decisions`, preserving all columns.

    Decisions are joined on `key_cols`, which defaults to the document key. Duplicate rows with
    conflicting decisions are deduplicated to a single row.
    """
    key_cols = key_cols or _document_key()
    decisions_by_key = decisions.groupBy(*key_cols).agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    keys_with_drops = Lookup(decisions_by_key.filter(~col("all_stay")).drop("all_stay"))
    packed_rows = _pack_rows_with_key(df, key_cols)
    unaffected_rows = keys_with_drops.join_bulky(
        packed_rows, list(key_cols), "anti"
    ).select("row.*")
    keys_to_dedup = keys_with_drops.facts.filter("one_stays")
    if keys_to_dedup.isEmpty():
        return unaffected_rows
    duplicate_rows = Lookup(keys_to_dedup).join_bulky(
        packed_rows, list(key_cols), "semi"
    )
    return unaffected_rows.union(
        duplicate_rows.dropDuplicates(list(key_cols)).select("row.*")
    )
