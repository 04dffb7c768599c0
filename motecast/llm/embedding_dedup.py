"""Near-duplicate detection for embeddings, using a subspace pigeonhole join with no false negatives.

Unit vectors with a cosine similarity of at least ``t`` lie within a squared distance of ``2 - 2t``. After a
random rotation their coordinates are split into low-dimensional blocks, and each block gets an equal share
of that distance budget. By the pigeonhole principle, a similar pair is within budget in at least one block.

Each block is range-joined on a grid: a vector is assigned to one anchor cell and replicated to the
higher-numbered cells within range. Candidate pairs are verified against the original vectors in the same
task, and an edge is counted only in the first block that finds it. A task returns edge counts and a
spanning forest, never the pairs themselves.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exists, forall, size, zeroifnull

from motecast.llm.components import connected_components, union_roots, with_component
from motecast.llm.keys import select_id_and_content, join_skewed_groups
from motecast.llm.tiles import map_tiles, assign_tiles
from motecast.scratch import materialize, materialize_with_metrics

CELL_VECTORS = 8192
TILE_VALUES = 1 << 21

# A group id packs the vector dimension, block and cell into bit fields of this width.
_FIELD_BITS = 20
# Dot products of values quantised to this step are exact, so rotations are bit-identical across tasks.
_GRID = 2.0**-24
# Added to squared distances to allow for quantisation error and the range join's single precision.
_TOLERANCE = 1e-4
_LEFT_STEP = 256
_RIGHT_STEP = 2048
_VALUES_PER_STEP = 1 << 18


@dataclass(frozen=True)
class Subspaces:
    """The blocks into which vectors of a given dimension are split, and the grid on each block."""

    length: int
    block_size: int
    min_cosine: float
    grid_bits: int

    @property
    def blocks(self) -> int:
        """The number of blocks; vectors are zero-padded to fill the last one."""
        return math.ceil(self.length / self.block_size)

    @property
    def budget(self) -> float:
        """The squared distance threshold per block."""
        return (2 - 2 * self.min_cosine + _TOLERANCE) / self.blocks

    @functools.cached_property
    def _rotation(self) -> np.ndarray:
        padded_dim = self.blocks * self.block_size
        return _quantize(
            np.linalg.qr(
                np.random.default_rng(0).normal(size=(padded_dim, padded_dim))
            )[0][: self.length]
        )

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and rotate vectors, returning an array indexed by vector, block and coordinate."""
        unit_vectors = _quantize(
            vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        )
        return (unit_vectors @ self._rotation).reshape(
            len(vectors), self.blocks, self.block_size
        )

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each point of a block to its anchor cell and every higher-numbered cell within range.

        Return the point indices, the cell ids, and a mask that marks the anchor cells.
        """
        point_idx = np.arange(len(points))
        sq_distances = np.zeros(len(points))
        cell_ids = anchor_cells = np.zeros(len(points), np.int64)
        normal = NormalDist(0, (self.blocks * self.block_size) ** -0.5)
        for axis in range(self.block_size):
            num_bins = 2 ** len(range(axis, self.grid_bits, self.block_size))
            bin_edges = np.array(
                [
                    -np.inf,
                    *(normal.inv_cdf(i / num_bins) for i in range(1, num_bins)),
                    np.inf,
                ]
            )
            anchor_cells = (
                anchor_cells * num_bins
                + np.searchsorted(bin_edges, points[:, axis])
                - 1
            )
            coords = points[point_idx, axis, None]
            next_sq_distances = (
                sq_distances[:, None]
                + (coords - np.clip(coords, bin_edges[:-1], bin_edges[1:])) ** 2
            )
            subcells = cell_ids[:, None] * num_bins + np.arange(num_bins)
            mask = (next_sq_distances <= self.budget) & (
                subcells >= anchor_cells[point_idx, None]
            )
            point_idx = point_idx[np.nonzero(mask)[0]]
            cell_ids = subcells[mask]
            sq_distances = next_sq_distances[mask]
        return point_idx, cell_ids, cell_ids == anchor_cells[point_idx]


def find_embedding_duplicates(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.9,
    block_size: int = 16,
    cell_vectors: int = CELL_VECTORS,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Find near-duplicate embeddings and return each vector's id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal dimension share an edge if their double-precision cosine similarity is at least
    ``min_cosine``. Each connected component is labelled with its smallest id, and that row is kept. Null,
    empty and zero vectors, and those with a null or non-finite value, have no edges. Rows with a null id are
    dropped, duplicate ids resolve to the row with the greatest vector, other columns are ignored, and empty
    input returns no rows. The last three arguments control partitioning and never affect the result.
    """
    vectors = select_id_and_content(rows, id_col, vector_col)
    is_finite = forall("content", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.where(is_finite & exists("content", lambda value: value != 0))
    distinct_df, metrics = materialize_with_metrics(
        valid_df.groupBy("content").agg(
            F.min("id").alias("first"), count("*").alias("size")
        ),
        count=count("*"),
    )
    grid_bits = min(
        _FIELD_BITS, max(1, metrics["count"] // cell_vectors).bit_length() - 1
    )
    subspaces = functools.partial(
        Subspaces, block_size=block_size, min_cosine=min_cosine, grid_bits=grid_bits
    )

    points = distinct_df.withColumnRenamed("first", "id")
    schema = f"{points.schema.toDDL()}, group long, anchor boolean"
    cell_assignments = points.mapInArrow(
        functools.partial(_assign_to_cells, subspaces), schema
    )
    tiles = assign_tiles(
        cell_assignments.withColumn("weight", size("content")), tile_values
    )
    edges = materialize(
        map_tiles(
            tiles,
            functools.partial(_join_tile, subspaces),
            "id long, other long, links long",
        )
    )

    edge_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    labels = with_component(edge_counts, connected_components(edges)).withColumnRenamed(
        "id", "first"
    )
    duplicate_vectors = distinct_df.join(labels, "first", "left").where(
        "size > 1 OR links > 0"
    )
    matched_df = join_skewed_groups(
        valid_df, materialize(duplicate_vectors), "content"
    ).drop("content")
    component = coalesce("component", "first", "id")
    return (
        vectors.select("id")
        .join(matched_df, "id", "left")
        .select(
            col("id").alias(id_col),
            (zeroifnull("links") + zeroifnull(col("size") - 1)).alias("n_links"),
            component.alias("component_id"),
            (component == col("id")).alias("kept"),
        )
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _GRID) * _GRID


def _to_scaled_matrix(column: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each by a power of two so no square overflows."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _assign_to_cells(
    subspaces: Callable[[int], Subspaces], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each vector to the ``group`` of its ``anchor`` cell and of every higher-numbered cell in range."""
    for batch in batches:
        dims = pc.list_value_length(batch["content"])
        for dim in dims.unique().to_pylist():
            space = subspaces(dim)
            same_dim_batch = batch.filter(pc.equal(dims, dim))
            chunk_size = max(
                1, _VALUES_PER_STEP >> max(space.grid_bits, dim.bit_length())
            )
            for start in range(0, same_dim_batch.num_rows, chunk_size):
                rows = same_dim_batch.slice(start, chunk_size)
                rotated = space.rotate(_to_scaled_matrix(rows["content"]))
                for block in range(space.blocks):
                    point_idx, cell_ids, is_anchor = space.cells(rotated[:, block])
                    group_ids = (dim << _FIELD_BITS | block) << _FIELD_BITS | cell_ids
                    replicas = rows.take(point_idx).append_column(
                        "group", pa.array(group_ids)
                    )
                    yield replicas.append_column("anchor", pa.array(is_anchor))


def _join_tile(
    subspaces: Callable[[int], Subspaces], tile: pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Return each matched vector in a tile with its count of matching rows and its union-find root as ``other``."""
    dim, block = divmod(tile["group"][0].as_py() >> _FIELD_BITS, 1 << _FIELD_BITS)
    space = subspaces(dim)
    vectors = _to_scaled_matrix(tile["content"])
    rotated = space.rotate(vectors)
    sq_norms = (vectors * vectors).sum(axis=1)
    ids, row_counts, is_anchor, is_left, is_right = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("id", "size", "anchor", "left", "right")
    )
    edge_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for pairs in _range_join(rotated[:, block], is_left, is_right, space.budget):
        # Pairs anchored in the same cell appear in both orders, so keep only one.
        pairs = pairs[:, ~is_anchor[pairs[1]] | (ids[pairs[0]] < ids[pairs[1]])]
        for left, right in np.array_split(
            pairs, 1 + pairs.shape[1] * dim // _VALUES_PER_STEP, axis=1
        ):
            for block_idx in range(block + 1):
                in_range = (
                    (rotated[left, block_idx] - rotated[right, block_idx]) ** 2
                ).sum(axis=1) <= space.budget
                left, right = (
                    side[in_range == (block_idx == block)] for side in (left, right)
                )
            cosines = (vectors[left] * vectors[right]).sum(axis=1) / np.sqrt(
                sq_norms[left] * sq_norms[right]
            )
            left, right = (side[cosines >= space.min_cosine] for side in (left, right))
            np.add.at(edge_counts, left, row_counts[right])
            np.add.at(edge_counts, right, row_counts[left])
            roots = union_roots(roots, left, right)
    return {
        "id": ids[edge_counts > 0],
        "other": ids[roots][edge_counts > 0],
        "links": edge_counts[edge_counts > 0],
    }


def _range_join(
    points: np.ndarray, is_left: np.ndarray, is_right: np.ndarray, budget: float
) -> Iterator[np.ndarray]:
    """Yield bounded-size chunks of the (left, right) index pairs within a squared distance of ``budget``.

    A sweep along the last coordinate prunes the search. Points are augmented with two extra coordinates
    so that a single matrix product gives squared distances.
    """
    order = np.argsort(points[:, -1])
    left_idx = order[is_left[order]]
    right_idx = order[is_right[order]]
    sq_norms = (points * points).sum(axis=1)
    ones = np.ones(len(points))
    left_terms = np.column_stack([-2 * points, sq_norms, ones])[left_idx].astype(
        np.float32
    )
    right_terms = np.column_stack([points, ones, sq_norms])[right_idx].astype(
        np.float32
    )
    sweep_coords = points[right_idx, -1]
    radius = math.sqrt(budget + _TOLERANCE)
    for left_start in range(0, len(left_idx), _LEFT_STEP):
        left_slice = slice(left_start, left_start + _LEFT_STEP)
        low, high = np.searchsorted(
            sweep_coords, points[left_idx[left_slice][[0, -1]], -1] + [-radius, radius]
        )
        for right_start in range(low, high, _RIGHT_STEP):
            sq_distances = (
                left_terms[left_slice]
                @ right_terms[right_start : min(right_start + _RIGHT_STEP, high)].T
            )
            left, right = np.divmod(
                np.flatnonzero(sq_distances <= budget + _TOLERANCE),
                sq_distances.shape[1],
            )
            if len(left):
                yield np.stack(
                    [left_idx[left_start + left], right_idx[right_start + right]]
                )
