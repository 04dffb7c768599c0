"""Fitted tree ensembles as plain Python values, with vectorised scoring of Arrow batches."""

import functools
import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pandas_udf, struct, when

from motecast.domain import FEATURES

# A single tree of up to this many leaves is scored by a SQL expression, without sending rows to Python.
_MAX_SQL_LEAVES = 32


class Node(NamedTuple):
    """A tree node. Rows whose ``feature`` is at most ``threshold`` go to the first (left) child."""

    weight: float
    score: float
    feature: str | None = None
    threshold: float | None = None
    children: tuple["Node", ...] = ()


class Ensemble(NamedTuple):
    """An ensemble of one or more trees, stored as their root nodes."""

    trees: tuple[Node, ...]

    def score(self) -> Column:
        """Return each row's mean leaf score across all trees, computed from its ``FEATURES``."""
        if (
            len(self.trees) == 1
            and len(_number_leaves(self.trees[0])[1]) <= _MAX_SQL_LEAVES
        ):
            return _leaf_score(self.trees[0])
        score_batch = self.scorer()

        @pandas_udf("double")
        def mean_score(features: pd.DataFrame) -> pd.Series:
            return pd.Series(
                score_batch(np.ascontiguousarray(features.to_numpy(float).T))
            )

        return mean_score(struct(*FEATURES))

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes ``score`` for an array of shape (n_features, n_rows)."""
        indexed_trees = [_number_leaves(tree) for tree in self.trees]

        def score_batch(features: np.ndarray) -> np.ndarray:
            right_mask = functools.cache(
                lambda feature, threshold: ~(features[feature] <= threshold)
            )
            total = np.zeros(features.shape[1])
            for rule, leaf_scores in indexed_trees:
                total += leaf_scores.take(_leaf_numbers(rule, right_mask))
            return total / len(indexed_trees)

        return score_batch

    def to_json(self) -> str:
        """Serialise the trees to JSON that ``from_json`` reads back without loss of precision."""
        return json.dumps(self.trees)

    @classmethod
    def from_json(cls, json_str: str) -> "Ensemble":
        """Deserialise an ensemble from the output of ``to_json``."""

        def parse_node(fields: list) -> Node:
            return Node(*fields[:-1], tuple(map(parse_node, fields[-1])))

        return cls(tuple(map(parse_node, json.loads(json_str))))


def _leaf_score(node: Node) -> Column:
    if not node.children:
        return lit(float(node.score))
    left, right = map(_leaf_score, node.children)
    return when(col(node.feature) <= node.threshold, left).otherwise(right)


def _number_leaves(root: Node) -> tuple[tuple | np.integer, np.ndarray]:
    """Return a tree's nested split rules, with leaves indexed from left to right, and the score of each leaf."""
    leaf_scores = []

    def build_rule(node: Node) -> tuple | np.integer:
        if node.children:
            return (
                FEATURES.index(node.feature),
                node.threshold,
                *map(build_rule, node.children),
            )
        leaf_scores.append(node.score)
        return np.min_scalar_type(len(leaf_scores)).type(len(leaf_scores) - 1)

    return build_rule(root), np.array(leaf_scores)


def _leaf_numbers(
    rule: tuple | np.integer, right_mask: Callable[[int, float], np.ndarray]
) -> np.ndarray:
    """Return the leaf index of each row.

    Indices increase from left to right, so ``maximum`` can select the branch, which is faster than ``where``.
    """
    if not isinstance(rule, tuple):
        return np.array([rule])
    feature, threshold, left, right = rule
    right_indices = right_mask(feature, threshold).view(np.uint8) * _leaf_numbers(
        right, right_mask
    )
    return np.maximum(_leaf_numbers(left, right_mask), right_indices)
