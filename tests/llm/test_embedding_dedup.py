"""Tests for the pigeonhole similarity join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from motecast.llm.embedding_dedup import Subspaces, find_embedding_duplicates
from motecast.scratch import create_local_table
from tests.llm.corpus import (
    collect_by_id,
    label_connected_components,
    with_clashing_columns,
)


def embeddings(spark, rows, element_type="double"):
    return create_local_table(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def generate_clustered_vectors(dim, count=300):
    """Return clustered vectors with many pairwise cosine similarities on either side of 0.9."""
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(6, dim))[np.minimum(rng.integers(9, size=count), 5)]
    vectors = (
        centroids + rng.normal(size=(count, dim)) * rng.uniform(0.2, 0.5, (count, 1))
    ).astype(np.float32)
    return np.concatenate([vectors, vectors[[0] * 40], 2 * vectors[:5]])


@pytest.mark.parametrize(
    ("length", "division"), [(64, {}), (21, {"cell_vectors": 8, "tile_values": 600})]
)
def test_neighbor_counts_and_components_match_brute_force(spark, length, division):
    vectors = generate_clustered_vectors(length)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = label_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = {
        vec_id: (adjacency[vec_id].sum() - 1, min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    }
    assert (
        collect_by_id(
            find_embedding_duplicates(
                embeddings(spark, enumerate(vectors.tolist()), "float"), **division
            )
        )
        == expected
    )


@pytest.mark.parametrize("grid_bits", [3, 11])
def test_points_within_range_are_colocated_in_higher_home_cell(grid_bits):
    subspaces = Subspaces(length=64, block_size=8, min_cosine=0.9, grid_bits=grid_bits)
    points = subspaces.rotate(generate_clustered_vectors(64).astype(float))[:, 0]
    point_ids, cell_ids, is_home = subspaces.cells(points)
    assert point_ids[is_home].tolist() == list(range(len(points)))
    home_cells = cell_ids[is_home]
    assignments = set(zip(point_ids, cell_ids))
    for left, right in zip(
        *np.nonzero(((points[:, None] - points) ** 2).sum(axis=2) <= subspaces.budget)
    ):
        assert (left, max(home_cells[left], home_cells[right])) in assignments
    assert len(assignments) < len(points) * 2**grid_bits / 2


def test_handles_edge_case_vectors_ties_duplicate_ids_and_extra_columns(
    spark, no_broadcast
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [math.inf, 1.0, 0.0],
    ]
    rows = [*enumerate(invalid_vectors * 2, 10), (None, [3.0, 1.0, 0.0])]
    # Vectors 1 and 2 have a cosine similarity of exactly 0.9.
    rows += [
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 0.0, 1.0]),
        (2, [3.0, 0.0, 1.0]),
        (3, [3.0, 1.0]),
    ]
    rows += [
        (4, [0.0, 1e300, 1e300]),
        (5, [0.0, 1e-300, 1e-300]),
        (6, [-1.0]),
        (7, [-1.0]),
    ]
    expected = {vec_id: (0, vec_id, True) for vec_id in [3, *range(10, 22)]}
    expected |= {1: (1, 1, True), 2: (1, 1, False), 4: (1, 4, True), 5: (1, 4, False)}
    expected |= {6: (1, 6, True), 7: (1, 6, False)}
    assert (
        collect_by_id(
            find_embedding_duplicates(with_clashing_columns(embeddings(spark, rows)))
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
