"""Extract the main text of web pages, using a decision tree to filter out boilerplate blocks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length, col, get

from hyphae.llm.batches import null_to_empty, apply_text_udf
from hyphae.llm.html_blocks import block_features, split_blocks
from hyphae.session import materialize, new_checkpoint_path

BLOCK_SEPARATOR = "\n\n"
MAX_DEPTH = 10


@dataclass(frozen=True)
class BlockTree:
    """Decision tree as node arrays. Values <= `threshold` go `left`; leaves have no children."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    is_main: np.ndarray

    def classify(self, features: np.ndarray) -> np.ndarray:
        """Predict whether each block is main text."""
        nodes = np.zeros(len(features), int)
        while len(active_rows := np.flatnonzero(self.left[nodes] >= 0)):
            active_nodes = nodes[active_rows]
            goes_left = (
                features[active_rows, self.feature[active_nodes]]
                <= self.threshold[active_nodes]
            )
            nodes[active_rows] = np.where(
                goes_left, self.left[active_nodes], self.right[active_nodes]
            )
        return self.is_main[nodes]

    def main_texts(self, pages: pa.Array) -> pa.Array:
        """Return each page's main text blocks in order, separated by blank lines."""
        blocks_by_page = [split_blocks(html) for html in pages.to_pylist()]
        is_main = iter(
            self.classify(np.vstack(list(map(block_features, blocks_by_page)))).tolist()
        )
        main_blocks = (
            [block.text for block in page_blocks if next(is_main)]
            for page_blocks in blocks_by_page
        )
        return pa.array(map(BLOCK_SEPARATOR.join, main_blocks), pa.string())


def fit_block_tree(labelled_pages: DataFrame, max_depth: int = MAX_DEPTH) -> BlockTree:
    """Fit a decision tree on pages with `html` and `main_text` (blocks separated by blank lines).

    Nulls are treated as empty strings. Raises `ValueError` if the pages contain no text.
    """
    spark = labelled_pages.sparkSession
    pages = labelled_pages.select(
        *(null_to_empty(name).alias(name) for name in ("html", "main_text"))
    )
    blocks = materialize(
        pages.mapInArrow(_label_blocks, "features array<double>, label double")
    )
    if blocks.isEmpty():
        raise ValueError("the labelled pages have no text to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=2, seed=0
    )
    model = classifier.fit(
        blocks.withColumn("features", array_to_vector(col("features")))
    )

    # Export the tree so it can be applied per page during the scan, without shuffling blocks.
    model_path = new_checkpoint_path(spark)
    model.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "id",
        "split.featureIndex",
        get("split.leftCategoriesOrThreshold", 0),
        "leftChild",
        "rightChild",
        col("prediction") == 1,
    )
    return BlockTree(
        *(column.to_numpy() for column in nodes.toArrow().sort_by("id").columns[1:])
    )


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.to_pylist():
            main_blocks = {
                " ".join(text.split())
                for text in page["main_text"].split(BLOCK_SEPARATOR)
            }
            if blocks := split_blocks(page["html"]):
                features = block_features(blocks).tolist()
                labels = [float(block.text in main_blocks) for block in blocks]
                yield pa.record_batch({"features": features, "label": labels})


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` from its full `html`, and `n_chars`.

    The text is empty if the HTML is null, empty or all boilerplate. Malformed markup is parsed as
    in a browser: unmatched end tags are ignored and unclosed elements end with their parent.
    Null ids and URLs pass through, duplicate rows are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    text = apply_text_udf(tree.main_texts, col("html"), "string").alias("text")
    extracted = pages.select("page_id", "url", text)
    return extracted.withColumn("n_chars", char_length("text").cast("long"))
