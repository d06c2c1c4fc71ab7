"""Helpers for building small test corpora. All texts in this directory are synthetic."""

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hyphae.sources.tables import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """row row_no text_hash digest content variant kept keep_id group_size count group
    fingerprint score threshold rejected toxic draw block lines cut matches features host path
    payload sha1 n_chars _key_doc_id _hash _salt odd.name""".split()
)


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from an id-to-text mapping or (id, text) pairs."""
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    return create_small_df(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which an operator must neither read nor modify."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def generate_random_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate `n_words` random tokens separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def id_sort_key(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def reference_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the graph's connected components as sets of nodes."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))
