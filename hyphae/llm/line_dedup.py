"""Deduplicate runs of lines using a suffix array over line hashes, entirely in the JVM.

A unique line cannot be part of a repeat, so documents are first split into spans of repeated
lines, and identical spans are merged. The suffix array covers only the distinct spans, so a group
of duplicates costs the same as one document.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    explode,
    flatten,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from hyphae.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    key_order,
    select_keyed_texts,
    staged,
)
from hyphae.llm.suffix_array import build_lcp_array, sort_suffixes
from hyphae.operators.joins import Lookup
from hyphae.operators.ordering import ordered_scan

MIN_RUN_LINES = 1

_PADDING = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, min_run_lines: int = MIN_RUN_LINES
) -> DataFrame:
    """Remove every run of at least `min_run_lines` lines that also starts earlier in the corpus.

    Earlier means a smaller `doc_id`, or an earlier position in the same document. Lines are split
    on line feeds and compared after trimming whitespace. Blank lines neither count towards a run
    nor break it, and are removed with a run that surrounds them. The first occurrence of a line is
    always kept; by default every later one is removed, regardless of its length or context.

    Returns each row's `doc_id`, the remaining `text`, `n_lines`, `n_removed`, `removed_lines`
    (zero-based) and `longest_run`: the length of its longest maximal repeated run, whether first
    occurrence or duplicate, or 0. A null or empty text has no lines. Rows with the same id and text
    count as one document and get the same result; null ids sort last. Long texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    if min_run_lines < 1:
        raise ValueError("a run has at least one line")
    texts = select_keyed_texts(docs)
    spans = staged(_find_repeated_spans(staged(_hash_lines(texts)), min_run_lines))
    annotated_spans = spans.join(
        _analyse_first_occurrences(spans, min_run_lines), "place", "left"
    )

    # A span with no match in the left join is a full duplicate of an earlier span.
    line_nos = col("line_nos")
    run_starts = sequence(lit(0), size(line_nos) - min_run_lines)
    duplicate_starts = array_except(run_starts, coalesce("first_runs", array()))
    runs = transform(
        duplicate_starts,
        lambda i: sequence(line_nos[i], line_nos[i + min_run_lines - 1]),
    )
    removals = annotated_spans.groupBy(
        *(col("place")[name].alias(name) for name in DOCUMENT_KEY_COLUMNS)
    ).agg(
        sort_array(flatten(collect_list(array_distinct(flatten(runs))))).alias("cut"),
        F.max(coalesce("longest_run", size(line_nos))).alias("longest_run"),
    )
    return _remove_marked_lines(
        Lookup(removals).join_bulky(texts, DOCUMENT_KEY_COLUMNS, "left")
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its 128-bit hash in `line`.

    `position` is its index among non-blank lines and `line_no` its index among all lines.
    """
    lines = transform(
        split("text", "\n"),
        lambda line, i: struct(i.alias("no"), btrim(line, lit(_PADDING)).alias("text")),
    )
    non_blank = F.filter(lines, lambda line: line["text"] != "")
    return texts.select(
        *DOCUMENT_KEY_COLUMNS, posexplode(non_blank).alias("position", "found")
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "position",
        col("found.no").alias("line_no"),
        unhex(md5("found.text")).alias("line"),
    )


def _find_repeated_spans(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return the `place`, `line_nos` and hashes (`symbols`) of maximal spans of repeated lines."""
    repeated_hashes = (
        lines.groupBy("line").count().filter(col("count") > 1).select("line")
    )
    repeated_lines = Lookup(repeated_hashes).join(lines, ["line"], "semi")
    span_id = col("position") - dense_rank().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("position")
    )
    span_lines = sort_array(collect_set(struct("line_no", F.hex("line").alias("id"))))
    spans = (
        repeated_lines.withColumn("gaps", span_id)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "gaps")
        .agg(span_lines.alias("lines"))
    )
    return spans.filter(size("lines") >= min_lines).select(
        struct(*key_order(), "gaps").alias("place"),
        col("lines.line_no").alias("line_nos"),
        col("lines.id").alias("symbols"),
    )


def _analyse_first_occurrences(spans: DataFrame, min_lines: int) -> DataFrame:
    """Compute `longest_run` and `first_runs` for the earliest `place` of each distinct span.

    `first_runs` holds the start offsets of the `min_lines`-line runs not seen earlier in the corpus.
    """
    distinct_spans = spans.groupBy("symbols").agg(
        F.min("place").alias("place"), (count("*") > 1).alias("has_copies")
    )
    # Assign ids in corpus order so that the minimum (sequence, offset) is the first occurrence.
    sorted_spans = distinct_spans.orderBy("place")
    sequences = staged(
        sorted_spans.withColumn("sequence", monotonically_increasing_id())
    )
    suffixes = sort_suffixes(sequences)
    lcp_array = build_lcp_array(suffixes)

    # Suffixes in the same LCP interval start with the same run; only the earliest one is kept.
    is_interval_start = (col("lcp") < min_lines).cast("int")
    eligible_suffixes = lcp_array.filter(col("suffix.length") >= min_lines).drop(
        "before"
    )
    intervals = ordered_scan(
        eligible_suffixes, [], ["rank"], running={"interval": is_interval_start}
    )
    first_occurrences = intervals.groupBy("interval").agg(
        F.min("suffix").alias("suffix")
    )

    pair_sequence_ids = explode(array("suffix.sequence", "before.sequence")).alias(
        "sequence"
    )
    repeats = (
        lcp_array.select(pair_sequence_ids, col("lcp").alias("run"))
        .union(suffixes.filter(col("size") > 1).select("sequence", "length"))
        .union(sequences.filter("has_copies").select("sequence", size("symbols")))
        .filter(col("run") >= min_lines)
    )
    run_stats = (
        first_occurrences.select("suffix.sequence", "suffix.offset")
        .unionByName(repeats, allowMissingColumns=True)
        .groupBy("sequence")
        .agg(
            collect_list("offset").alias("first_runs"),
            zeroifnull(F.max("run")).alias("longest_run"),
        )
    )
    return sequences.join(run_stats, "sequence").select(
        "place", "first_runs", "longest_run"
    )


def _remove_marked_lines(texts: DataFrame) -> DataFrame:
    lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    with_lines = texts.withColumns({"lines": lines, "cut": coalesce("cut", array())})
    kept_line_nos = array_except(sequence(lit(0), size("lines") - 1), "cut")
    kept_text = array_join(transform(kept_line_nos, lambda i: col("lines")[i]), "\n")
    return with_lines.select(
        "doc_id",
        when(size("cut") > 0, kept_text).otherwise(col("text")).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("cut").cast("long").alias("n_removed"),
        col("cut").alias("removed_lines"),
        zeroifnull("longest_run").cast("long").alias("longest_run"),
    )
