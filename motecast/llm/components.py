"""Connected components of a graph given as edges between integer ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from motecast.llm.keys import join_skewed_groups
from motecast.scratch import materialize, materialize_columns, materialize_with_metrics

LINKS_PER_TASK = 500_000
LINK_SCHEMA = "id long, other long"


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``id`` with its ``component``, the smallest id reachable through the (``id``, ``other``) edges.

    The smallest id of a component has no row. In each iteration, every task contracts its partition of the
    edges into stars. Leaf nodes are then pruned, to inherit their parent's component at the end, and the
    other nodes are redirected to their grandparent. Later iterations therefore process only the edges that
    still connect stars. Edges are partitioned by their larger endpoint, so even a component that contains
    most ids causes no skew. No task holds much more than ``links_per_task`` edges; once at most that many
    remain, a single final task resolves them.
    """

    def contract_partitions(partitioned_edges: DataFrame) -> DataFrame:
        return materialize(partitioned_edges.mapInArrow(_contract_edges, LINK_SCHEMA))

    edges, metrics = materialize_with_metrics(
        edges.select("id", "other"), count=count("*")
    )
    nodes_by_iteration = []
    while metrics["count"] > links_per_task:
        partition_cols = ["id"] if nodes_by_iteration else ["id", "other"]
        stars = contract_partitions(
            edges.repartition(
                math.ceil(metrics["count"] / links_per_task), *partition_cols
            )
        )
        nodes_by_iteration.append(nodes := materialize_columns(_summarize_nodes(stars)))
        inner_nodes = nodes.where("parent IS NOT NULL AND size > 1")
        edges, metrics = materialize_with_metrics(
            _redirect_edges_to_parents(
                stars.join(inner_nodes, "id", "left_semi"), inner_nodes
            ),
            count=count("*"),
        )
    labels = contract_partitions(edges.coalesce(1))
    for nodes in reversed(nodes_by_iteration):
        leaves = nodes.where("parent IS NOT NULL AND size = 1").select(
            "id", col("parent").alias("other")
        )
        labelled_nodes = materialize_columns(
            labels.toDF("id", "parent").join(nodes.select("id", "size"), "id")
        )
        labels = materialize_columns(
            labels.union(_redirect_edges_to_parents(leaves, labelled_nodes))
        )
    return labels.toDF("id", "component")


def with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` label from ``connected_components`` for each ``id``, defaulting to the id itself."""
    return df.join(labels, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return the smallest index in each element's set (union-find)."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["id"], batch["other"]]) for batch in batches]:
        ids, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        root_ids = ids[union_roots(np.arange(len(ids)), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"id": ids[ids != root_ids], "other": root_ids[ids != root_ids]}
        )


def _summarize_nodes(stars: DataFrame) -> DataFrame:
    """Return each ``id`` with its smallest ``parent``, if any, and its degree as ``size``."""
    nodes = stars.toDF("id", "parent").unionByName(
        stars.select(col("other").alias("id")), allowMissingColumns=True
    )
    return nodes.groupBy("id").agg(
        F.min("parent").alias("parent"), count("*").alias("size")
    )


def _redirect_edges_to_parents(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Redirect each edge that points to one of ``nodes`` to that node's ``parent``."""
    joined = join_skewed_groups(
        edges, nodes.withColumnRenamed("id", "other"), "other", "left"
    )
    return joined.select("id", coalesce("parent", "other").alias("other"))
