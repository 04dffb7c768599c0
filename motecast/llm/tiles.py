"""Tiled pairwise comparison of rows within groups that may be too large for one task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from motecast.llm.batches import groups
from motecast.llm.keys import get_shuffle_partitions
from motecast.operators.joins import lookup_join

_TILES_PER_BATCH = 256


def assign_tiles(df: DataFrame, capacity: int) -> DataFrame:
    """Replicate rows across tiles so each ``anchor`` row is paired with every row in its ``group`` exactly once.

    ``df`` must have ``id``, ``group``, ``weight`` and ``anchor`` columns. Each replica gets a ``tile`` index
    and flags for whether it is on the tile's ``left`` (anchor) and ``right`` (candidate) sides. The total
    weight of each side is roughly bounded by ``capacity``. Groups without anchors are dropped.
    """
    block_counts_df = df.groupBy("group").agg(
        ceil(F.sum(when(col("anchor"), col("weight"))) / capacity).alias("_lefts"),
        ceil(F.sum("weight") / capacity).alias("_rights"),
    )
    num_left_blocks = col("_lefts")
    num_right_blocks = col("_rights")
    first_left_tile = pmod(xxhash64("id"), num_left_blocks) * num_right_blocks
    first_right_tile = pmod(xxhash64("id"), num_right_blocks)
    last_left_tile = first_left_tile + num_right_blocks - 1
    right_tiles = sequence(
        first_right_tile, num_left_blocks * num_right_blocks - 1, num_right_blocks
    )
    left_and_right_tiles = array_union(
        sequence(first_left_tile, last_left_tile), right_tiles
    )
    return (
        lookup_join(df, block_counts_df.where(num_left_blocks > 0), ["group"])
        .withColumn(
            "tile",
            explode(when(col("anchor"), left_and_right_tiles).otherwise(right_tiles)),
        )
        .withColumn(
            "left", col("anchor") & col("tile").between(first_left_tile, last_left_tile)
        )
        .withColumn("right", col("tile") % num_right_blocks == first_right_tile)
        .drop("_lefts", "_rights")
    )


def map_tiles(
    tiles_df: DataFrame,
    tile_fn: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to the rows of each ``group`` and ``tile``.

    Unlike ``applyInArrow``, this transfers many small tiles to and from Python in a single batch.
    """

    def concat_results(results: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for tile in groups(batches, ["group", "tile"]):
            results.append(tile_fn(tile))
            if len(results) == _TILES_PER_BATCH:
                yield concat_results(results)
                results = []
        if results:
            yield concat_results(results)

    partitioned_df = tiles_df.repartition(
        get_shuffle_partitions(tiles_df), "group", "tile"
    )
    return partitioned_df.sortWithinPartitions("group", "tile").mapInArrow(
        process_partition, schema
    )
