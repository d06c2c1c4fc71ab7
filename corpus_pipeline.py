"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their number or names.

All stages treat null text as empty, never truncate text, and return an empty table for empty input.
A null language uses the default toxicity threshold. Repeated rows count as exact duplicates and
only one is kept; ties are broken by smallest id, with null ids last.
"""

from pyspark.sql import DataFrame, SparkSession

from hyphae.llm import decontamination, exact_dedup, jobs, near_dedup, tokenization
from hyphae.session import spread
from hyphae.sources.outputs import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`."""
    return jobs.toxicity_model(spark, sf_dir).drop_toxic(spread(docs, "doc_id"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest in each group."""
    return exact_dedup.drop_exact_duplicates(docs, exact_dedup.LONGEST_IGNORING_SPACE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, jobs.load(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens` and the `decoded` text a model will see."""
    return tokenization.encode(docs, jobs.load_tokenizer(), and_decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `sf_dir`, saving each stage's output as Parquet under the stage name."""
    workspace = Workspace(spark, output_dir)
    docs = jobs.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.save(name, stage(spark, docs, sf_dir))
    return docs
