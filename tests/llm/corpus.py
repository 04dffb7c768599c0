"""Synthetic text generators and brute-force reference helpers shared across tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from motecast.scratch import create_local_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id content row key size group other digest score weight kept probability topic length".split()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate random words that are unique with high probability."""
    rng = random.Random(str(seed))
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    return create_local_table(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns."""
    names = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in rows.columns
    ]
    return rows.withColumns(dict.fromkeys(names, lit("extra")))


def collect_by_id(rows: DataFrame) -> dict:
    """Collect a dict mapping the first column, which must be unique, to a tuple of the remaining columns."""
    collected = rows.collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {row[0]: tuple(row[1:]) for row in collected}


def label_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}
