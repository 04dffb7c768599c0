"""Exact quantiles and box plot statistics.

Spark's ``percentile`` holds all distinct values of a group in one task. This module instead
computes cumulative value counts in slices and selects the values at the quantile positions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    percentile_approx,
    when,
    zeroifnull,
)

from motecast.operators.joins import lookup_join
from motecast.operators.reshape import VALUE, VARIABLE, alias_columns
from motecast.operators.running import add_surrounding_totals
from motecast.operators.slicing import SeriesSpec
from motecast.operators.tallies import (
    ROW_WEIGHT,
    WeightedAggregates,
    to_weighted_long_format,
)
from motecast.scratch import materialize, create_local_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_WHISKER_IQR_FACTOR = 1.5
# Prevents floating-point error in the quartiles from flagging a value exactly on a Tukey fence as an outlier.
_FENCE_TOLERANCE = 1e-9


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return ``n`` and the named quantiles for each group and ``variable`` with non-null values.

    Quantile p is linearly interpolated at position p * (n - 1) of the sorted values.
    """
    return _quantiles_from_counts(
        _value_counts(df, columns, by), [*by, VARIABLE], probabilities
    )


def approximate_quartiles(
    df: DataFrame, column: str, by: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles from a mergeable sketch, in one pass."""
    sketch = percentile_approx(column, list(QUARTILES.values()), round(1 / rank_error))
    estimates = {name: sketch[index] for index, name in enumerate(QUARTILES)}
    return (
        df.groupBy(*by)
        .agg(
            count(column).alias("n"),
            F.min(column).alias("min_value"),
            *alias_columns(estimates),
            F.max(column).alias("max_value"),
        )
        .where(col("n") > 0)
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    counts_df = _value_counts(df, columns, by=())
    values_df = counts_df.withColumnRenamed("count", ROW_WEIGHT)
    aggs = WeightedAggregates(values_df)
    agg_funcs = {
        "mean": aggs.mean,
        "std": aggs.deviation,
        "min_value": aggs.least,
        "max_value": aggs.greatest,
    }
    stats_df = values_df.groupBy(VARIABLE).agg(
        *(func(VALUE).alias(name) for name, func in agg_funcs.items())
    )
    return (
        create_local_table(
            df.sparkSession, [(name,) for name in columns], f"{VARIABLE} string"
        )
        .join(
            stats_df.join(
                _quantiles_from_counts(counts_df, [VARIABLE], QUARTILES), VARIABLE
            ),
            VARIABLE,
            "left",
        )
        .select(
            VARIABLE,
            zeroifnull("n").alias("n"),
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def box_stats(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the quartiles, whiskers and outlier count for each group.

    A whisker ends at the furthest value within 1.5 * IQR of the box, but never inside the box.
    """
    keys = [*by, VARIABLE]
    counts_df = _value_counts(df, [column], by)
    value = col(VALUE)
    is_inlier = _outlier_side(value).isNull()
    return (
        lookup_join(counts_df, _quantiles_from_counts(counts_df, keys, QUARTILES), keys)
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            least(F.min(when(is_inlier, value)), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), "q3").alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("outliers"),
        )
    )


def outliers(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's Tukey fences, with the ``side`` and the ``fence`` value crossed."""
    side = _outlier_side(col(column))
    low, high = _fences()
    return (
        lookup_join(df, quantiles(df, [column], by).select(*by, "q1", "q3"), by)
        .where(side.isNotNull())
        .select(
            *df.columns,
            side.alias("side"),
            when(side == "low", low).otherwise(high).alias("fence"),
        )
    )


def _fences() -> tuple[Column, Column]:
    margin = _WHISKER_IQR_FACTOR * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def _outlier_side(value: Column) -> Column:
    low, high = _fences()
    return when(value < low - _FENCE_TOLERANCE, "low").when(
        value > high + _FENCE_TOLERANCE, "high"
    )


def _value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    values_df = to_weighted_long_format(df, columns, by)
    return materialize(
        values_df.groupBy(*by, VARIABLE, VALUE).agg(F.sum(ROW_WEIGHT).alias("count"))
    )


def _quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    first_idx = col("count_before")
    last_idx = first_idx + col("count") - 1

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (last_idx + col("count_after"))
        lower = F.max(when(first_idx <= floor(position), col(VALUE)))
        upper = F.min(when(last_idx >= ceil(position), col(VALUE)))
        return lower + (upper - lower) * F.max(position - floor(position))

    quantile_exprs = {
        name: interpolate_quantile(probability)
        for name, probability in probabilities.items()
    }
    return (
        add_surrounding_totals(counts_df, SeriesSpec(keys, [VALUE]), ["count"])
        .groupBy(*keys)
        .agg(F.sum("count").alias("n"), *alias_columns(quantile_exprs))
    )
