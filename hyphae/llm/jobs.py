"""Jobs that run the operators with production parameters on the tables in a data directory.

The tables are `documents` (doc_id, text, lang, ...), `pages` (page_id, url, html), `labels`
(doc_id, toxic) and `benchmark` (item_id, text). Where an operator's output is large, the job
returns its SHA-256, which is enough to compare two runs.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
)

from hyphae.llm import tokenization, warc
from hyphae.llm.batches import limit_arrow_batch_size
from hyphae.llm.decontamination import DecontaminationSettings, find_contamination
from hyphae.llm.exact_dedup import LONGEST_IGNORING_SPACE, find_exact_duplicates
from hyphae.llm.html_examples import generate_example_pages
from hyphae.llm.html_extraction import extract_main_text, fit_block_tree
from hyphae.llm.line_dedup import MIN_RUN_LINES, remove_repeated_lines
from hyphae.llm.near_dedup import MAX_DISTANCE, SHINGLE_WORDS, find_near_duplicates
from hyphae.llm.substring_dedup import (
    BLOCK_BYTES,
    WINDOW_WORDS,
    remove_repeated_passages,
)
from hyphae.llm.tokenizer import BpeTokenizer
from hyphae.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity,
)
from hyphae.llm.url_examples import generate_example_urls
from hyphae.llm.url_filter import UrlRule, fit_url_model, classify_urls
from hyphae.session import new_checkpoint_path, spread
from hyphae.sources.tables import table_path

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
HELD_OUT_FOLDS = 5

_log = logging.getLogger(__name__)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the data directory with all its columns. Every job loads input this way."""
    return limit_arrow_batch_size(spark).read.parquet(table_path(folder, name))


def is_held_out() -> Column:
    """Return whether a document's label is held out of training for model evaluation."""
    return crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0


def toxicity_model(
    spark: SparkSession, folder: str, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in `folder`, excluding the held-out set."""
    train_labels = load(spark, folder, "labels").filter(~is_held_out())
    return fit_toxicity(load(spark, folder, "documents"), train_labels, settings)


def load_tokenizer(file: str | None = None) -> BpeTokenizer:
    """Load a tokenizer from `file`, defaulting to `TOKENIZER_FILE` in $TOKENIZER_DIR."""
    if not file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return BpeTokenizer.from_file(
        file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def _load_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "documents"), "doc_id")


def extract_page_texts(
    spark: SparkSession, data_dir: str, labelled_pages: str | None = None
) -> DataFrame:
    """Extract the main text of each page, dropping menus, adverts, comments and markup.

    `labelled_pages` is the path to a Parquet table of `html` and `main_text` to train on instead
    of the built-in examples.
    """
    examples = (
        spark.read.parquet(labelled_pages)
        if labelled_pages
        else generate_example_pages(spark)
    )
    return extract_main_text(load(spark, data_dir, "pages"), fit_block_tree(examples))


def judge_page_urls(
    spark: SparkSession, data_dir: str, labelled_urls: str | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked by `URL_RULES`, falling back to a model.

    `labelled_urls` is the path to a Parquet table of `url` and `blocked` to train on instead of
    the built-in examples.
    """
    examples = (
        spark.read.parquet(labelled_urls)
        if labelled_urls
        else generate_example_urls(spark)
    )
    return classify_urls(
        load(spark, data_dir, "pages"), fit_url_model(examples), URL_RULES
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_payload_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads and read back record metadata."""
    archive_dir = output_dir or new_checkpoint_path(spark)
    captures = warc.pages_to_captures(load(spark, data_dir, "pages"))
    warc.write_archives(captures, archive_dir, min_payload_bytes)
    _log.info("the archives are in %s", archive_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% `held_out` split.

    `predicted` compares the score with 0.5, and `rejected` with the per-language `threshold`.
    """
    model = toxicity_model(spark, data_dir, settings)
    return model.judge(_load_repartitioned_documents(spark, data_dir)).select(
        "doc_id",
        coalesce(is_held_out(), lit(False)).alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    docs = load(spark, data_dir, "documents")
    return find_exact_duplicates(docs, LONGEST_IGNORING_SPACE, {"text_sha256": _sha256})


def group_near_copies(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    clusters = find_near_duplicates(
        _load_repartitioned_documents(spark, data_dir), shingle_words, max_distance
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def dedup_passages(
    spark: SparkSession,
    data_dir: str,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the kept text."""
    deduped = remove_repeated_passages(
        load(spark, data_dir, "documents"), window_words, block_bytes
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def dedup_lines(
    spark: SparkSession, data_dir: str, min_run_lines: int = MIN_RUN_LINES
) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    return remove_repeated_lines(load(spark, data_dir, "documents"), min_run_lines)


def flag_benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matching item and its position."""
    items = load(spark, data_dir, "benchmark")
    return find_contamination(
        _load_repartitioned_documents(spark, data_dir), items, settings
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = _load_repartitioned_documents(spark, data_dir)
    encoded = tokenization.encode(docs, load_tokenizer(tokenizer_file), and_decode=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        _sha256(concat_ws(" ", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )
