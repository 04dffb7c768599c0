"""Pearson and Spearman correlation with pairwise deletion of nulls.

Results contain ``var_x``, ``var_y``, the number of complete rows ``n``, and the coefficient ``r``,
which is null if either column is constant.
"""

import itertools
import math
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    signum,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from motecast.operators.joins import Lookup, salted_join
from motecast.operators.reshape import VALUE, numeric_columns, require_columns
from motecast.operators.running import add_surrounding_totals
from motecast.operators.slicing import SeriesSpec
from motecast.scratch import materialize

Pair = tuple[str, str]

# Log-scale buckets for approximate ranks. The offset keeps the bucket index positive for any double's magnitude.
_BUCKETS_PER_LOG_UNIT = 1024
_BUCKET_OFFSET = 1_000_000


def pearson_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the Pearson correlation of every ordered pair of ``columns`` (default: all numeric columns)."""
    columns = list(columns or numeric_columns(df))
    require_columns(df, columns)
    packed_df = df.select(
        array(*(col(name).cast("double") for name in columns)).alias("_values")
    )
    return _correlate(
        packed_df, columns, _ordered_pairs(columns), lambda i, _: col("_values")[i]
    )


def spearman_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the exact Spearman correlation of every ordered pair of ``columns`` (default: all numeric columns)."""
    return spearman(df, _ordered_pairs(columns or numeric_columns(df)))


def spearman(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return the exact Spearman correlation of the given column pairs, using average ranks for ties.

    Only distinct values are sorted. Their ranks are then joined back to the input rows.
    """
    columns = list(dict.fromkeys(itertools.chain(*pairs)))
    require_columns(df, columns)
    return _correlate_ranks(
        df, columns, pairs, _build_rank_table(df, columns, coarse=()), coarse=()
    )


def approximate_spearman_matrix(
    df: DataFrame, columns: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Approximate ``spearman_matrix`` to within ``tolerance``, without shuffling continuous values.

    Values within about 0.1% of each other are bucketed into one rank, which keeps the rank table
    small enough to broadcast. An error bound is computed from the bucket sizes, and any column
    whose bound is too large falls back to exact ranking.
    """
    require_columns(df, columns)
    coarse = set(columns)
    ranks = _build_rank_table(df, columns, coarse)
    fallback_columns = _columns_exceeding_tolerance(ranks.table, columns, tolerance / 2)
    if fallback_columns:
        coarse -= fallback_columns
        ranks = _build_rank_table(df, columns, coarse)
    return _correlate_ranks(df, columns, _ordered_pairs(columns), ranks, coarse)


def pearson(x: Column, y: Column) -> Column:
    """Return a Pearson aggregate of two non-null columns that yields null instead of failing if one is constant."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, when(F.abs(r) > 1, signum(r)).otherwise(r))


def _ordered_pairs(columns: Sequence[str]) -> list[Pair]:
    return list(itertools.product(columns, repeat=2))


def _correlate(
    packed_df: DataFrame,
    columns: Sequence[str],
    pairs: Sequence[Pair],
    get_value: Callable[[Column, Column], Column],
) -> DataFrame:
    """Correlate each unordered pair once. ``get_value(i, j)`` returns column i's value when paired with column j."""
    pair_indices = [(columns.index(x), columns.index(y)) for x, y in pairs]
    i, j, x, y = map(col, "ijxy")
    r = pearson(x, y)
    correlations_df = (
        packed_df.select(
            "*", _index_pairs(sorted({(min(pair), max(pair)) for pair in pair_indices}))
        )
        .select("i", "j", get_value(i, j).alias("x"), get_value(j, i).alias("y"))
        .where(x.isNotNull() & y.isNotNull())
        .groupBy("i", "j")
        .agg(count("*").alias("n"), when(i == j, signum(r)).otherwise(r).alias("r"))
    )
    names = lit(list(columns))
    return (
        packed_df.sparkSession.range(0, 1, numPartitions=1)
        .select(_index_pairs(pair_indices))
        .withColumns(
            {
                "var_x": names[i],
                "var_y": names[j],
                "i": least(i, j),
                "j": greatest(i, j),
            }
        )
        .join(correlations_df, ["i", "j"], "left")
        .select("var_x", "var_y", zeroifnull("n").alias("n"), "r")
    )


def _index_pairs(pairs: Sequence[tuple[int, int]]) -> Column:
    records = ", ".join(f"struct({i} AS i, {j} AS j)" for i, j in pairs)
    return expr(f"inline(array({records}))")


def _rank_bucket(name: str, coarse: Collection[str]) -> Column:
    """Return the ranking key: a log-scale bucket for ``coarse`` columns, otherwise the value itself."""
    value = col(name).cast("double")
    if name not in coarse:
        return value
    magnitude = floor(log(F.abs(value)) * _BUCKETS_PER_LOG_UNIT) + _BUCKET_OFFSET
    return signum(value) * zeroifnull(magnitude)


def _build_rank_table(
    df: DataFrame, columns: Sequence[str], coarse: Collection[str]
) -> Lookup:
    """Build a lookup keyed by column and bucket, with a row count and centred average rank per paired column."""
    pair_columns = [f"_with{index}" for index in range(len(columns))]
    buckets = array(*(_rank_bucket(name, coarse) for name in columns))
    values = array(*(col(name).cast("double") for name in columns))
    not_null_flags = (
        col(name).isNotNull().alias(pair_column)
        for name, pair_column in zip(columns, pair_columns)
    )
    counts_df = (
        df.select(values.alias("_values"), buckets.alias("_cells"), *not_null_flags)
        .select("*", posexplode("_cells").alias("_column", "_cell"))
        .withColumn(VALUE, col("_values")[col("_column")])
        .groupBy("_column", "_cell")
        .agg(
            count("*").alias("_rows"),
            (F.min(VALUE) < F.max(VALUE)).alias("_mixed"),
            *(
                count_if(col(name) & col("_cell").isNotNull()).alias(name)
                for name in pair_columns
            ),
        )
    )
    totals_df = add_surrounding_totals(
        materialize(counts_df), SeriesSpec(["_column"], ["_cell"]), pair_columns
    )
    ranks = (
        expr(f"({name}_before - {name}_after) / 2 AS _rank{name}")
        for name in pair_columns
    )
    return Lookup(totals_df.select(*counts_df.columns, *ranks))


def _correlate_ranks(
    df: DataFrame,
    columns: Sequence[str],
    pairs: Sequence[Pair],
    ranks: Lookup,
    coarse: Collection[str],
) -> DataFrame:
    """Join each column to its ranks and correlate them.

    Only columns with too many buckets to broadcast need a shuffle join, and those are joined first.
    """
    indices = range(len(columns))
    rank_tables = [ranks.table.where(col("_column") == i) for i in indices]
    lookups = [
        ranks if ranks.fits_broadcast else Lookup(table) for table in rank_tables
    ]
    for i in sorted(indices, key=lambda i: lookups[i].fits_broadcast):
        column_ranks_df = rank_tables[i].selectExpr(
            "_cell", *(f"_rank_with{j} AS _rank{i}_with{j}" for j in indices)
        )
        df = df.withColumn("_cell", _rank_bucket(columns[i], coarse)).drop(columns[i])
        if lookups[i].fits_broadcast:
            df = df.join(broadcast(column_ranks_df), "_cell", "left")
        else:
            # Reuse the rank table's bucket counts to avoid sampling the input for hot keys.
            sizes_df = rank_tables[i].select("_cell", col("_rows").alias("size"))
            df = salted_join(
                df, column_ranks_df, ["_cell"], "left", left_sizes=sizes_df
            )
    rank_array = array(*(f"_rank{i}_with{j}" for i in indices for j in indices))
    packed_df = df.select(rank_array.alias("_ranks"))
    return _correlate(
        packed_df, columns, pairs, lambda i, j: col("_ranks")[i * len(columns) + j]
    )


def _columns_exceeding_tolerance(
    ranks_df: DataFrame, columns: Sequence[str], max_angle: float
) -> set[str]:
    """Return the columns whose bucketed rank vector may be more than ``max_angle`` from the exact one.

    Bucketing is an orthogonal projection of the exact ranks, and a bucket of c rows contributes a
    squared error of at most (c^3 - c) / 12. Correlation is the cosine of the angle between two
    vectors, so its error is bounded by the sum of their angular errors.
    """

    def exceeds_tolerance(j: int) -> Column:
        size = col(f"_with{j}").cast("double")
        rank = col(f"_rank_with{j}")
        max_squared_error = F.sum(when(col("_mixed"), (size**3 - size) / 12))
        return max_squared_error > F.sum(size * rank**2) * math.tan(max_angle) ** 2

    flags = array(*map(exceeds_tolerance, range(len(columns))))
    exceeding_df = (
        ranks_df.groupBy("_column")
        .agg(array_contains(flags, True).alias("rough"))
        .where("rough")
    )
    return {columns[row["_column"]] for row in exceeding_df.collect()}
