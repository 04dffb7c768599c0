"""Helpers for row ids and joins on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from motecast.operators.joins import Lookup
from motecast.scratch import materialize

# Only the largest groups are salted. Any other group holds less than 0.1% of the rows.
MAX_HOT_GROUPS = 1024
_ROWS_PER_SHARD = 128


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def semi_join_ids(df: DataFrame, id_col: str, ids: Lookup) -> DataFrame:
    """Keep the rows whose id is in the ``id`` column of ``ids``."""
    return _filter_by_id(df, id_col, ids, "left_semi")


def anti_join_ids(df: DataFrame, id_col: str, ids: Lookup) -> DataFrame:
    """Keep the rows whose id is not in the ``id`` column of ``ids``."""
    return _filter_by_id(df, id_col, ids, "left_anti") if ids.count else df


def _filter_by_id(df: DataFrame, id_col: str, ids: Lookup, how: str) -> DataFrame:
    return df.alias("rows").join(
        ids.hinted.alias("ids"), col(f"rows.{id_col}") == col("ids.id"), how
    )


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop null ids and keep one row per id, so that the id can serve as a unique key.

    The row with the greatest content is kept. If ids are already unique, the check reads only the id column.
    """
    non_null_rows = df.where(col(id_col).isNotNull())
    duplicate_ids = Lookup(
        non_null_rows.groupBy(col(id_col).alias("id")).count().where("count > 1")
    )
    if not duplicate_ids.count:
        return non_null_rows
    duplicate_rows = semi_join_ids(non_null_rows, id_col, duplicate_ids).select(
        col(id_col).alias("id"),
        col(content_col).alias("content"),
        struct("*").alias("row"),
    )
    canonical_rows = duplicate_rows.groupBy("id").agg(
        max_by("row", struct("content", to_json("row"))).alias("row")
    )
    return anti_join_ids(non_null_rows, id_col, duplicate_ids).union(
        canonical_rows.select("row.*")
    )


def select_id_and_content(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Return only ``id`` and ``content``, deduplicated by id."""
    projected = df.select(
        col(id_col).cast("long").alias("id"), col(content_col).alias("content")
    )
    return deduplicate_by_id(projected, "id", "content")


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups`` on ``key``, salting hot keys to spread large groups across tasks.

    ``groups`` has one row per key, with the key's row count in ``size``. Rows with a hot key are salted
    by ``id``, and the matching row in ``groups`` is replicated for every salt.
    """
    shards_per_key = least(
        ceil(col("size") / _ROWS_PER_SHARD), lit(get_shuffle_partitions(df))
    )
    largest_groups = (
        groups.where(col("size") > _ROWS_PER_SHARD)
        .orderBy(desc("size"), key)
        .limit(MAX_HOT_GROUPS)
    )
    hot_keys = broadcast(largest_groups.select(key, shards_per_key.alias("_shards")))
    num_salts = coalesce("_shards", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64("id"), num_salts)
    )
    replicated = groups.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [key, "_salt"], how)
        .drop("_salt")
    )


def filter_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows with a duplicate key, adding the key's row count as ``size`` and its smallest id as ``first``.

    ``df`` is scanned twice.
    """
    groups = df.groupBy(key).agg(F.min("id").alias("first"), count("*").alias("size"))
    return join_skewed_groups(df, materialize(groups.where("size > 1")), key)


def build_star_edges(df: DataFrame, key: str) -> DataFrame:
    """Link each ``id`` to its key's smallest id (``other``), forming a star graph per group instead of all pairs."""
    return (
        filter_repeated_keys(df.select("id", key), key)
        .where("id > first")
        .select("id", col("first").alias("other"))
    )
