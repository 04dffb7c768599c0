"""Inspection of fitted trees: their structure and per-node training statistics."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from motecast.domain import FEATURES, LABEL
from motecast.ml.classifiers import Forecaster
from motecast.ml.ensembles import Ensemble, Node
from motecast.ml.preparation import TrainingSet
from motecast.operators.reshape import alias_columns
from motecast.scratch import scratch_location


def read_trees(spark: SparkSession, model: Forecaster) -> list[Node]:
    """Return the root nodes of a fitted tree or forest. Tree size is bounded by depth, not by data volume.

    MLlib exposes the nodes only in a saved model, so MLlib models are saved and their node table is read back.
    """
    if isinstance(model.classifier, Ensemble):
        return list(model.classifier.trees)
    model_path = scratch_location(spark, "trees")
    model.classifier.save(model_path)
    model_df = spark.read.parquet(f"{model_path}/data")
    is_forest = "treeID" in model_df.columns
    nodes_df = (
        model_df.select("treeID", "nodeData.*")
        if is_forest
        else model_df.withColumn("treeID", lit(0))
    )
    nodes = {(row["treeID"], row["id"]): row for row in nodes_df.collect()}

    def build_node(tree_id: int, node_id: int) -> Node:
        row = nodes[tree_id, node_id]
        weight = sum(row["impurityStats"])
        node = Node(weight, row["impurityStats"][1] / weight if weight else 0.0)
        if row["leftChild"] < 0:
            return node
        return node._replace(
            feature=FEATURES[row["split"]["featureIndex"]],
            threshold=row["split"]["leftCategoriesOrThreshold"][0],
            children=(
                build_node(tree_id, row["leftChild"]),
                build_node(tree_id, row["rightChild"]),
            ),
        )

    return [
        build_node(tree_id, node_id)
        for tree_id, node_id in sorted(nodes)
        if node_id == 0
    ]


def node_profile(training: TrainingSet, tree: Forecaster | None) -> DataFrame:
    """Return the split rule, training row count, class distribution and prediction for each node of a single tree.

    The root is node 1, and node i has the children 2i and 2i + 1. The result is empty if ``tree`` is None.
    """
    train_df = training.rows if tree else training.rows.limit(0)
    root = read_trees(train_df.sparkSession, tree)[0] if tree else Node(0.0, 0.0)
    class_sizes = training.class_sizes
    positives = F.sum(LABEL)
    negatives = F.sum(1 - col(LABEL))
    # Equivalent to the weighted fraction of class 1, but exactly 0.5 when the weighted classes are balanced.
    score = (
        positives
        * float(class_sizes.get(0, 0))
        / (
            positives * float(class_sizes.get(0, 0))
            + negatives * float(class_sizes.get(1, 0))
        )
    )
    return (
        train_df.select(LABEL, inline(array(*_node_visit_columns(root, 1, lit(True)))))
        .where(col("node_id").isNotNull())
        .groupBy("node_id", "depth", "feature", "threshold")
        .agg(
            count("*").alias("n_rows"),
            positives.alias("n_positive"),
            score.alias("score"),
        )
        .withColumn("y_pred", (col("score") > 0.5).cast("int"))
    )


def _node_visit_columns(
    node: Node, node_id: int, reaches_node: Column
) -> Iterator[Column]:
    """Yield one struct column per node, holding its metadata for rows that reach it and null otherwise."""
    node_fields = {
        "node_id": lit(node_id),
        "depth": lit(node_id.bit_length() - 1),
        "feature": lit(node.feature).cast("string"),
        "threshold": lit(node.threshold).cast("double"),
    }
    yield when(reaches_node, struct(*alias_columns(node_fields)))
    if node.children:
        goes_left = col(node.feature) <= node.threshold
        yield from _node_visit_columns(
            node.children[0], 2 * node_id, reaches_node & goes_left
        )
        yield from _node_visit_columns(
            node.children[1], 2 * node_id + 1, reaches_node & ~goes_left
        )
