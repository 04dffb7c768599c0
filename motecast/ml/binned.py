"""Histogram-based training of Gini decision trees and random forests on datasets of any size.

MLlib caches every training row with a counter for each tree, and once that exceeds executor memory
it deserializes the rows from disk at every level. Here a row is stored as one byte per feature plus a
hash of its ids, from which its bootstrap counts are derived. One Spark job per level computes class
counts by node and bin, and a task holds only the blocks it is reading. The counts are integers, so
the trees are independent of data partitioning and cluster configuration.
"""

import functools
import math
import random
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from motecast.domain import FEATURES, LABEL
from motecast.ml.ensembles import Ensemble, Node
from motecast.ml.packed import BatchFunction, keyed
from motecast.scratch import materialize

# The bin index and the label are packed into one byte.
MAX_BINS = 128
BLOCK_ROWS = 120_000

_TASK_ROWS = 2_000_000
_NODES_PER_PASS = 4096
# As in MLlib, candidate thresholds come from a sample of about this size. Histograms still use all rows.
_THRESHOLD_SAMPLE_ROWS = 20_000


class _Site(NamedTuple):
    """A candidate node for splitting. Equal instances cover the same rows, regardless of hyperparameters.

    ``draw`` is the tree's bootstrap seed, or 0 to use every row exactly once. Each step of ``path`` is a
    feature, the last bin that goes left, and whether the path takes the right branch.
    """

    draw: int
    path: tuple[tuple[int, int, bool], ...]
    features: tuple[int, ...]

    @classmethod
    def at(cls, seed: int, path: tuple, feature_count: int) -> "_Site":
        """Create a node with a random feature subset, seeded by the tree and the node's position in it."""
        rng = random.Random(f"{seed}{[is_right for *_, is_right in path]}")
        return cls(
            seed, path, tuple(sorted(rng.sample(range(len(FEATURES)), feature_count)))
        )


def sample_by_id_hash(
    df: DataFrame, id_cols: Sequence[str], row_count: int
) -> pa.Table:
    """Collect a deterministic, bounded-size sample by hashing ``id_cols``. ``row_count`` is the size of ``df``."""
    return (
        keyed(df, id_cols)
        .where(col("key") % max(1, row_count // _THRESHOLD_SAMPLE_ROWS) == 0)
        .toArrow()
    )


class BinnedRows:
    """Training data containing both classes, binned once and reused across class-balanced fits.

    Node histograms are cached across fits. A forest with fewer or shallower trees than an earlier one
    therefore needs no scan, and a different minimum leaf size needs one only for the nodes that change.
    """

    def __init__(
        self,
        map_rows: Callable[[BatchFunction, str], DataFrame],
        class_counts: Mapping[int, int],
        bins: int,
        sample: pa.Table,
    ) -> None:
        if not 2 <= bins <= MAX_BINS:
            raise ValueError(f"There must be 2 to {MAX_BINS} bins.")
        row_count = sum(class_counts.values())
        self._bins = bins
        self._class_weights = np.array(
            [row_count / 2 / class_counts[label] for label in (0, 1)]
        )
        self._thresholds = [
            self._candidates(sample[name].to_numpy(), sample[LABEL].to_numpy())
            for name in FEATURES
        ]
        blocks = map_rows(
            functools.partial(_pack_binned_blocks, self._thresholds),
            "keys binary, codes binary",
        )
        cores = blocks.sparkSession.sparkContext.defaultParallelism
        self._blocks = materialize(
            blocks.repartition(cores * math.ceil(row_count / (cores * _TASK_ROWS)))
        )
        self._counts: dict[_Site, np.ndarray] = {}
        self._lock = threading.Lock()

    def grow_tree(self, max_depth: int, min_leaf_rows: int) -> Ensemble:
        """Train one tree on all rows, considering every feature at each split."""
        return self._grow([_Site.at(0, (), len(FEATURES))], max_depth, min_leaf_rows)

    def grow_forest(
        self,
        trees: int,
        max_depth: int,
        min_leaf_rows: int,
        feature_count: int,
        seed: int,
    ) -> Ensemble:
        """Train each tree on a bootstrap sample, considering ``feature_count`` random features at each split."""
        rng = random.Random(seed)
        roots = [
            _Site.at(rng.getrandbits(64) | 1, (), feature_count) for _ in range(trees)
        ]
        return self._grow(roots, max_depth, min_leaf_rows)

    def _grow(
        self, roots: Sequence[_Site], max_depth: int, min_leaf_rows: int
    ) -> Ensemble:
        self._count(roots)
        counts = {root: self._counts[root][0].sum(axis=0) for root in roots}
        splits, level = {}, roots
        for _ in range(max_depth):
            splittable = [
                node
                for node in level
                if counts[node].all() and counts[node].sum() >= 2 * min_leaf_rows
            ]
            self._count(splittable)
            level = []
            for node in splittable:
                if best_split := self._best_split(node, min_leaf_rows):
                    feature, last_bin, left_counts = best_split
                    paths = (
                        (*node.path, (feature, last_bin, is_right))
                        for is_right in (False, True)
                    )
                    children = [
                        _Site.at(node.draw, path, len(node.features)) for path in paths
                    ]
                    splits[node] = (
                        FEATURES[feature],
                        float(self._thresholds[feature][last_bin]),
                        children,
                    )
                    counts.update(
                        zip(children, (left_counts, counts[node] - left_counts))
                    )
                    level += children

        def build_subtree(node: _Site) -> Node:
            weights = counts[node] * self._class_weights
            leaf = Node(
                float(weights.sum()),
                float(weights[1] / weights.sum()) if weights.any() else 0.0,
            )
            if node not in splits:
                return leaf
            feature, threshold, children = splits[node]
            left, right = map(build_subtree, children)
            # Like MLlib, prune sibling leaves that predict the same class.
            if not (left.children or right.children) and (left.score > 0.5) == (
                right.score > 0.5
            ):
                return leaf
            return leaf._replace(
                feature=feature, threshold=threshold, children=(left, right)
            )

        return Ensemble(tuple(map(build_subtree, roots)))

    def _candidates(self, values: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return candidate thresholds: midpoints between adjacent values that give bins of roughly equal weight."""
        distinct, inverse = np.unique(values, return_inverse=True)
        midpoints = distinct[:-1] / 2 + distinct[1:] / 2
        if len(distinct) <= self._bins:
            return midpoints
        counts = np.bincount(2 * inverse + labels, minlength=2 * len(distinct)).reshape(
            -1, 2
        )
        weight = (counts.cumsum(axis=0) * self._class_weights).sum(axis=1)
        return midpoints[
            np.unique(
                np.searchsorted(
                    weight[:-2], weight[-1] * np.arange(1, self._bins) / self._bins
                )
            )
        ]

    def _best_split(
        self, node: _Site, min_leaf_rows: int
    ) -> tuple[int, int, np.ndarray] | None:
        """Return the best valid split's feature, last left bin and left class counts, or None if there is no gain."""

        def impurity(class_counts: np.ndarray) -> np.ndarray:
            weights = class_counts * self._class_weights
            return weights.prod(axis=-1) / weights.sum(axis=-1)

        left_counts = self._counts[node].cumsum(axis=1)
        totals = left_counts[0, -1]
        is_valid = np.minimum(
            left_counts.sum(axis=2), (totals - left_counts).sum(axis=2)
        ) >= max(1, min_leaf_rows)
        split_impurity = impurity(left_counts[is_valid]) + impurity(
            totals - left_counts[is_valid]
        )
        if not (split_impurity < impurity(totals) * (1 - 1e-12)).any():
            return None
        candidate, last_bin = np.argwhere(is_valid)[split_impurity.argmin()]
        return (
            node.features[candidate],
            int(last_bin),
            left_counts[candidate, last_bin].copy(),
        )

    def _count(self, nodes: Sequence[_Site]) -> None:
        """Compute and cache histograms (row counts by candidate feature, bin and class) for uncached nodes."""
        schema = "tree long, counts binary"
        with self._lock:
            uncached = [node for node in nodes if node not in self._counts]
            for start in range(0, len(uncached), _NODES_PER_PASS):
                nodes_by_seed = {}
                for node in uncached[start : start + _NODES_PER_PASS]:
                    nodes_by_seed.setdefault(node.draw, []).append(node)
                trees = list(nodes_by_seed.values())
                partial_counts = self._blocks.mapInArrow(
                    functools.partial(_count_blocks, trees, self._bins), schema
                )
                for tree, counts in (
                    partial_counts.groupBy("tree")
                    .applyInArrow(_sum_partial_counts, schema)
                    .collect()
                ):
                    histograms = np.frombuffer(counts, np.int64).reshape(
                        len(trees[tree]), -1, self._bins, 2
                    )
                    self._counts.update(zip(trees[tree], histograms))


def _pack_binned_blocks(
    thresholds: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks holding their keys and their ``2 * bin + label`` codes in feature-major order."""
    keys, codes = [], []

    def build_block() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "keys": [np.concatenate(keys).tobytes()],
                "codes": [np.hstack(codes).tobytes()],
            }
        )

    for batch in batches:
        bins = [
            np.searchsorted(bin_edges, batch[name].to_numpy())
            for name, bin_edges in zip(FEATURES, thresholds)
        ]
        keys.append(batch["key"].to_numpy().copy())
        codes.append(
            2 * np.array(bins, np.uint8) + batch[LABEL].to_numpy().astype(np.uint8)
        )
        if sum(map(len, keys)) >= BLOCK_ROWS:
            yield build_block()
            keys, codes = [], []
    if keys:
        yield build_block()


def _count_blocks(
    trees: Sequence[Sequence[_Site]], bins: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial histograms for the given nodes of each tree."""
    # Each row's bootstrap count is Poisson(1). Precompute 2^16 quantiles for inverse transform sampling.
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    quantiles = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    totals = [
        np.zeros((len(nodes), len(nodes[0].features), 2 * bins)) for nodes in trees
    ]
    for batch in batches:
        for packed_keys, packed_codes in zip(batch["keys"], batch["codes"]):
            keys = np.frombuffer(packed_keys.as_buffer(), np.uint64)
            codes = np.frombuffer(packed_codes.as_buffer(), np.uint8).reshape(
                len(FEATURES), -1
            )
            for nodes, counts in zip(trees, totals):
                if seed := nodes[0].draw:
                    sample_counts = quantiles.take(
                        (keys * np.uint64(seed) >> np.uint64(48)).view(np.int64)
                    )
                else:
                    sample_counts = np.ones(len(keys), np.uint8)
                _count_block(codes, sample_counts, nodes, counts)
    yield pa.record_batch(
        {
            "tree": range(len(trees)),
            "counts": [part.astype(np.int64).tobytes() for part in totals],
        }
    )


def _count_block(
    codes: np.ndarray,
    sample_counts: np.ndarray,
    nodes: Sequence[_Site],
    counts: np.ndarray,
) -> None:
    """Add a block's rows to one tree's histograms. Consecutive nodes reuse the masks of their common path prefix."""
    row_masks, prefix = [sample_counts > 0], ()
    for node, node_counts in zip(nodes, counts):
        while node.path[: len(prefix)] != prefix:
            row_masks, prefix = row_masks[:-1], prefix[:-1]
        for feature, last_bin, is_right in node.path[len(prefix) :]:
            compare = np.greater if is_right else np.less_equal
            row_masks.append(row_masks[-1] & compare(codes[feature], 2 * last_bin + 1))
        prefix = node.path
        row_indices = np.flatnonzero(row_masks[-1])
        weights = sample_counts.take(row_indices).astype(float)
        for feature, histogram in zip(node.features, node_counts):
            histogram += np.bincount(
                codes[feature].take(row_indices), weights, len(histogram)
            )


def _sum_partial_counts(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part.as_buffer(), np.int64) for part in parts["counts"])
    return pa.table({"tree": parts["tree"][:1], "counts": [total.tobytes()]})
