"""Export fitted boosted trees to the node table used by the scoring jobs."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

from hyphae.learning.models import Model
from hyphae.learning.saved_model import collect_model
from hyphae.session import new_checkpoint_path


def export_nodes(
    spark: SparkSession, model: Model, feature_names: Sequence[str]
) -> list[dict]:
    """Return the nodes of a boosted tree model fitted on the numeric inputs `feature_names`.

    Each node has the fields of `model_nodes` except id and stage. Spark ML only exposes nodes to
    Python through a saved model, so the model is written to shared storage and read back.
    """
    path = new_checkpoint_path(spark)
    model.classifier.save(path)
    node_rows = collect_model(spark.read.parquet(f"{path}/data"))
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    weights = model.classifier.treeWeights

    def traverse(tree_no: int, spark_node_id: int, node_no: int) -> Iterator[dict]:
        node = nodes[tree_no, spark_node_id]
        node_key = dict(tree_no=tree_no, node_no=node_no)
        if node.leftChild < 0:
            # Spark ML's weighted leaf values sum to half the log odds.
            value = 2 * weights[tree_no] * node.prediction
            yield dict(
                node_key, is_leaf=True, feature_name="", threshold=0.0, leaf_value=value
            )
            return
        # Spark ML branches left on `<= threshold`, but the serving model uses `< threshold`.
        threshold = math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf)
        name = feature_names[node.split.featureIndex]
        yield dict(
            node_key,
            is_leaf=False,
            feature_name=name,
            threshold=threshold,
            leaf_value=0.0,
        )
        yield from traverse(tree_no, node.leftChild, 2 * node_no)
        yield from traverse(tree_no, node.rightChild, 2 * node_no + 1)

    return [node for tree_no in range(len(weights)) for node in traverse(tree_no, 0, 1)]
