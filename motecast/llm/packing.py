"""Packing pieces of documents into as few fixed-length training sequences as possible.

Pieces are hashed into shards of bounded size, each a fair sample of all lengths. Several islands, each a
group of its own, breed packings of a shard. Between epochs every island sends its best packing to the
next in a ring, and in the end the best of all islands is used.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from motecast.llm.bin_evolution import GeneticBinPacker
from motecast.llm.keys import get_shuffle_partitions
from motecast.scratch import materialize, materialize_columns

# An island is one row that holds its shard's sizes and one row for each packing; rank 0 is its best.
_ISLAND_SCHEMA = "shard long, island int, sizes array<int>, packing array<int>, cost double, rank int"


@dataclass(frozen=True)
class EvolutionSettings:
    """How much search to spend. A shard wastes about half a sequence on average, so shards should not be small."""

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children_per_epoch: int = 60
    seed: int = 0


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    id_col: str = "doc_id",
    evolution: EvolutionSettings = EvolutionSettings(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with an id, ``piece`` and ``length``, replacing such columns.

    The pieces of a sequence follow each other from offset 0 without gaps, and hold ``capacity`` tokens at
    most. Every row is placed, repeats too; pieces of equal length are taken by id and number, so reruns
    agree. A piece whose length is null, below 1 or above ``capacity`` keeps its row with nulls, and an
    empty table gives no rows.
    """
    length = col("length")
    rows = materialize_columns(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), struct(id_col, "piece").alias("key"), length
        )
    )
    fits = coalesce(length.between(1, capacity), lit(False))
    shards = max(1, math.ceil(rows.count() / evolution.shard_pieces))
    sharded = rows.where(fits).withColumn("shard", pmod(xxhash64("key"), lit(shards)))

    sizes = sharded.groupBy("shard").agg(
        sort_array(collect_list(length.cast("int")), asc=False).alias("sizes")
    )
    best = _best_packings(sizes, shards, capacity, evolution)
    bins = best.select("shard", posexplode("packing").alias("item", "bin"))
    item = (
        row_number().over(Window.partitionBy("shard").orderBy(length.desc(), "key")) - 1
    )
    filled = F.sum(length).over(Window.partitionBy("shard", "bin").orderBy("item"))
    placed = sharded.withColumn("item", item).join(bins, ["shard", "item"])
    sequence_id = col("bin").cast("long") * shards + col("shard")
    packed = placed.select(
        "row.*", sequence_id.alias("sequence_id"), (filled - length).alias("offset")
    )
    return packed.unionByName(
        rows.where(~fits).select("row.*"), allowMissingColumns=True
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return each sequence's ``sequence_id``, its ``pieces`` in order, and their ``token_ids`` joined up.

    ``pieces`` gives the offsets at which attention and positions should start anew.
    """
    member = struct(
        "offset",
        struct("offset", "length", id_col, "piece").alias("place"),
        "token_ids",
    )
    members = sort_array(collect_list(member))
    token_ids = aggregate(
        members["token_ids"], lit(b""), lambda joined, ids: concat(joined, ids)
    )
    placed = packed.dropna(subset="sequence_id")
    return placed.groupBy("sequence_id").agg(
        members["place"].alias("pieces"), token_ids.alias("token_ids")
    )


def _best_packings(
    sizes: DataFrame, shards: int, capacity: int, evolution: EvolutionSettings
) -> DataFrame:
    """Return the best ``packing`` that the islands find for the ``sizes`` of each ``shard``."""
    tasks = min(shards * evolution.islands, get_shuffle_partitions(sizes))
    island = col("island")
    islands = sizes.withColumn("island", explode(lit(list(range(evolution.islands)))))
    islands = islands.withColumn("packing", lit(None).cast("array<int>"))
    for epoch in range(evolution.epochs):
        if epoch:
            homes = when(
                col("rank") == 0, array(island, (island + 1) % evolution.islands)
            )
            islands = islands.withColumn(
                "island", explode(homes.otherwise(array(island)))
            )
        islands = _run_epoch(
            islands.repartition(tasks, "shard", "island"), capacity, evolution, epoch
        )
    best = min_by("packing", struct("cost", "island")).alias("packing")
    return materialize(islands.where("rank = 0").groupBy("shard").agg(best))


def _run_epoch(
    islands: DataFrame, capacity: int, evolution: EvolutionSettings, epoch: int
) -> DataFrame:
    def evolve(island: pa.Table) -> pa.Table:
        return _evolve_island(island, capacity, evolution, epoch)

    return islands.groupBy("shard", "island").applyInArrow(evolve, _ISLAND_SCHEMA)


def _evolve_island(
    island: pa.Table, capacity: int, evolution: EvolutionSettings, epoch: int
) -> pa.Table:
    shard = island["shard"][0].as_py()
    number = island["island"][0].as_py()
    sizes = island["sizes"].drop_null()[0].values.to_numpy().astype(np.int64)
    breeder = GeneticBinPacker(
        sizes, capacity, np.random.default_rng([evolution.seed, shard, number, epoch])
    )
    # Sorting makes the outcome independent of the order in which the shuffle delivers rows.
    ancestors = sorted(
        (
            row.values.to_numpy().astype(np.int64)
            for row in island["packing"].drop_null()
        ),
        key=bytes,
    )
    packings = breeder.evolve(
        ancestors, evolution.population, evolution.children_per_epoch
    )
    numbers = pa.list_(pa.int32())
    return pa.table(
        {
            "shard": pa.repeat(pa.scalar(shard, pa.int64()), len(packings) + 1),
            "island": pa.repeat(pa.scalar(number, pa.int32()), len(packings) + 1),
            "sizes": pa.array(
                [sizes.astype(np.int32), *[None] * len(packings)], numbers
            ),
            "packing": pa.array(
                [None, *(packing.astype(np.int32) for packing in packings)], numbers
            ),
            "cost": pa.array([None, *map(breeder.cost, packings)], pa.float64()),
            "rank": pa.array([None, *range(len(packings))], pa.int32()),
        }
    )
