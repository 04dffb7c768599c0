"""Equi-joins with size-checked broadcasting and salting of skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from motecast.functions.numbers import sum_or_zero
from motecast.operators.reshape import union_all
from motecast.operators.slicing import rows_per_slice, sample_for_sizing
from motecast.scratch import materialize_with_metrics, materialize_as_literal

BROADCAST_BYTES_SETTING = "spark.motecast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


class Lookup:
    """The smaller side of one or more joins, materialized once and checked against the broadcast limit."""

    def __init__(self, table: DataFrame) -> None:
        self.table, metrics = materialize_with_metrics(
            table, count=count("*"), bytes=sum_or_zero(_row_bytes(table))
        )
        max_bytes = table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.count = metrics["count"]
        self.fits_broadcast = metrics["bytes"] <= int(max_bytes)

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast hint if it fits. Sufficient when the join key cannot be skewed."""
        return broadcast(self.table) if self.fits_broadcast else self.table

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        subset_df: DataFrame | None = None,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table, or to a ``subset_df`` selected from that table.

        ``sizes`` optionally provides precomputed key sizes for ``df`` (see ``estimate_key_sizes``).
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be joined as {how!r}.")
        if self.fits_broadcast:
            return df.join(
                broadcast(self.table if subset_df is None else subset_df), list(on), how
            )
        if subset_df is not None:
            return Lookup(subset_df).join_to(df, on, how, sizes=sizes)
        return salted_join(df, self.table, on, how, left_sizes=sizes)


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``table`` if its measured size allows, otherwise fall back to ``salted_join``."""
    return Lookup(table).join_to(df, on, how)


def estimate_key_sizes(
    df: DataFrame, on: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return sampled join keys with a sampling weight ``size``. Its sum per key estimates that key's row count."""
    sample_df, stride = sample_for_sizing(df, id_columns)
    return sample_df.select(*on, lit(stride).alias("size"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    id_columns: Sequence[str] = (),
    left_sizes: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join, salting hot keys on either side to spread them across tasks in proportion to their size.

    Each side splits a hot key's rows into shards and replicates them to every shard of the other
    side. A key is hot if it has more rows than one slice, so at most ``MAX_SLICES`` keys are broadcast.
    ``id_columns`` identify the rows of either side, which makes hot key detection cheaper. If
    ``left_sizes`` is given (see ``estimate_key_sizes``), detection does not evaluate the left side.
    """
    right = right.withColumns(
        {name: col(name).cast(left.schema[name].dataType) for name in on}
    )
    if how in ("left_semi", "left_anti"):
        right = right.select(*on).distinct()
    sides = {"_left": left, "_right": right.dropna(subset=list(on))}
    side_ids = {
        name: [column for column in id_columns if column in df.columns]
        for name, df in sides.items()
    }
    sizes = {
        name: estimate_key_sizes(df, on, side_ids[name]) for name, df in sides.items()
    }
    hot_keys_df = _hot_key_shard_counts(
        sizes if left_sizes is None else {**sizes, "_left": left_sizes}, on
    )
    if hot_keys_df is None:
        return left.join(right, list(on), how)

    def add_salt(side: str, other_side: str) -> DataFrame:
        shard_counts_df = hot_keys_df.withColumnsRenamed(
            {side: "_own_shards", other_side: "_other_shards"}
        )
        df = sides[side].join(
            broadcast(shard_counts_df), struct(*on) == col("_key"), "left"
        )
        return df.fillna(1, ["_own_shards", "_other_shards"]).select(
            *sides[side].columns,
            pmod(_salt(sides[side], side_ids[side]), "_own_shards").alias(side),
            explode(sequence(lit(0), col("_other_shards") - 1)).alias(other_side),
            (col("_other_shards") > 1).alias(f"{side}_is_copy"),
        )

    joined_df = add_salt("_left", "_right").join(
        add_salt("_right", "_left"), [*on, *sides], how
    )
    if how == "left":
        # A replicated row always matches in at least one shard, so drop its unmatched replicas.
        joined_df = joined_df.where(
            ~col("_left_is_copy") | col("_right_is_copy").isNotNull()
        )
    return joined_df.drop(*sides, "_left_is_copy", "_right_is_copy")


def _salt(df: DataFrame, id_columns: Sequence[str]) -> Column:
    """Return a deterministic, hash-based salt so that a retried task assigns each row to the same shard.

    Without ID columns there may be many duplicate rows, so the input partition ID is added to spread them out.
    """
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return (
        xxhash64(*id_columns)
        if id_columns
        else F.hash(*atomic_columns).cast("long") + spark_partition_id()
    )


def _hot_key_shard_counts(
    sizes: Mapping[str, DataFrame], on: Sequence[str]
) -> DataFrame | None:
    """Return each hot ``_key`` with one shard-count column per join side, or ``None`` if there are no hot keys."""
    key = struct(*on).alias("_key")
    max_size = greatest(*sizes)
    union_df = union_all(
        df.select(key, col("size").alias(name)) for name, df in sizes.items()
    )
    totals_df, metrics = materialize_with_metrics(
        union_df.groupBy("_key").agg(
            *(sum_or_zero(name).alias(name) for name in sizes)
        ),
        total=sum(map(sum_or_zero, sizes)),
        largest=zeroifnull(F.max(max_size)),
    )
    limit = rows_per_slice(totals_df.sparkSession, metrics["total"])
    shard_counts = (
        greatest(ceil(col(name) / limit), lit(1)).alias(name) for name in sizes
    )
    return (
        materialize_as_literal(
            totals_df.where(max_size > limit).select("_key", *shard_counts)
        )
        if metrics["largest"] > limit
        else None
    )


def _row_bytes(table: DataFrame) -> Column:
    row_bytes = lit(8 * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += zeroifnull(octet_length(to_json(field.name)))
    return row_bytes
