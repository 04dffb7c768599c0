"""Exact Shapley values of a forest's score (path-dependent Tree SHAP, Lundberg et al. 2020).

A leaf's contribution to a row's attribution depends only on which of the few conditions on the leaf's
path the row satisfies. Contributions are precomputed for every combination, and executors look them up
for whole Arrow batches. No shuffle or background dataset is required.
"""

import functools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pandas_udf, struct

from motecast.domain import FEATURES
from motecast.ml.ensembles import Ensemble, Node

CONTRIBUTIONS = tuple(f"contribution_{name}" for name in FEATURES)

# A leaf's condition on one feature: exclusive lower bound, inclusive upper bound, and cover (the
# fraction of training weight that passes the path's splits on that feature).
_Condition = tuple[float, float, float]


def add_attributions(
    df: DataFrame, trees: Sequence[Node], with_score: bool = False
) -> DataFrame:
    """Add ``base_value`` (the forest's mean score) and the ``CONTRIBUTIONS``, which together sum to the row's score.

    If ``with_score`` is set, the same UDF also adds ``score``, avoiding a second round trip to Python.
    """
    leaves = [
        (score / len(trees), path)
        for tree in trees
        for score, path in _iter_leaf_paths(tree, {})
    ]
    base_value = sum(
        value * math.prod(cover for *_, cover in path.values())
        for value, path in leaves
    )
    tables = [_build_shapley_table(value, path) for value, path in leaves if path]
    output_cols = [*CONTRIBUTIONS, "score"] if with_score else list(CONTRIBUTIONS)
    scorer = Ensemble(tuple(trees)).scorer()

    @pandas_udf(", ".join(f"{name} double" for name in output_cols))
    def explain(features: pd.DataFrame) -> pd.DataFrame:
        values = np.ascontiguousarray(features.to_numpy(float).T)
        columns = dict(zip(output_cols, _lookup_contributions(tables, values)))
        return pd.DataFrame(
            columns | {"score": scorer(values)} if with_score else columns
        )

    explained = df.withColumn("_contributions", explain(struct(*FEATURES)))
    return explained.select(
        *df.columns, lit(float(base_value)).alias("base_value"), "_contributions.*"
    )


def _lookup_contributions(tables: Sequence[tuple], values: np.ndarray) -> np.ndarray:
    """Sum leaf contributions by feature and row. Comparisons are cached because leaves share thresholds."""
    is_above = functools.cache(lambda index, bound: values[index] > bound)
    totals = np.zeros(values.shape)
    for indices, lower, upper, contributions in tables:
        bitmask = np.zeros(values.shape[1], np.min_scalar_type(2 ** len(indices) - 1))
        for index, low, high in zip(indices, lower, upper):
            bitmask += bitmask
            bitmask += (is_above(index, low) & ~is_above(index, high)).view(np.uint8)
        lookup_indices = bitmask.astype(np.intp)
        for index, feature_contributions in zip(indices, contributions):
            totals[index] += feature_contributions.take(lookup_indices, mode="clip")
    return totals


def _iter_leaf_paths(
    node: Node, path: Mapping[str, _Condition]
) -> Iterator[tuple[float, Mapping[str, _Condition]]]:
    if not node.children:
        yield node.score, path
        return
    lower, upper, cover = path.get(node.feature, (-math.inf, math.inf, 1.0))
    bounds = ((lower, min(upper, node.threshold)), (max(lower, node.threshold), upper))
    for child, (low, high) in zip(node.children, bounds):
        yield from _iter_leaf_paths(
            child,
            {**path, node.feature: (low, high, cover * child.weight / node.weight)},
        )


def _build_shapley_table(leaf_value: float, path: Mapping[str, _Condition]) -> tuple:
    """Return a leaf's feature indices, bounds, and Shapley values indexed by feature and condition bitmask.

    The leaf's value function is a product of one factor per feature: an indicator of whether the row
    satisfies the condition if the feature is in the coalition, or its cover otherwise. A Shapley value is
    the integral of that function's partial derivative along the line from the empty to the full coalition,
    which Gauss-Legendre quadrature computes exactly.
    """
    lower, upper, covers = np.array(list(path.values())).T
    indicators = np.array(list(np.ndindex((2,) * len(path))))
    nodes, weights = np.polynomial.legendre.leggauss(len(path))
    factors = covers + (nodes[:, None, None] + 1) / 2 * (indicators - covers)
    leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
    contributions = (
        leaf_value
        * (indicators - covers)
        * np.tensordot(weights / 2, leave_one_out_products, axes=1)
    )
    return (
        [FEATURES.index(name) for name in path],
        lower,
        upper,
        np.ascontiguousarray(contributions.T),
    )
