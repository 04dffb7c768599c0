"""Pre-aggregated tables with row weights, and statistics that work on both raw and pre-aggregated tables.

Several reports can then share one scan of a large table while using the same code as when run alone.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from motecast.functions.numbers import sum_or_zero
from motecast.operators.reshape import VALUE, VARIABLE, explode_records, to_long_format
from motecast.scratch import materialize

ROW_WEIGHT = "_tally"


class WeightedAggregates:
    """Aggregate expressions for one table, weighted by its ``ROW_WEIGHT`` column if present."""

    def __init__(self, table: DataFrame) -> None:
        self._columns = table.columns
        self.weight = self._column(ROW_WEIGHT, lit(1).cast("long"))

    def count(self, value: Column | str | None = None) -> Column:
        """Return the weighted count of all rows, or of those in which ``value`` is not null."""
        return sum_or_zero(
            self.weight if value is None else when(isnotnull(value), self.weight)
        )

    def total(self, value: Column) -> Column:
        """Return the weighted sum."""
        return F.sum(value * self.weight)

    def mean(self, column: str) -> Column:
        """Return the weighted mean, or null if there are no non-null values."""
        return try_divide(self.total(col(column).cast("double")), self.count(column))

    def deviation(self, column: str) -> Column:
        """Return the weighted sample standard deviation, using covariances to avoid catastrophic cancellation."""
        value, weight = col(column), self.weight
        ss_between = F.count(value) * (
            covar_pop(weight * value, value)
            - self.mean(column) * covar_pop(weight, value)
        )
        ss_within = F.sum(self._column(f"_squares_{column}", lit(0.0)))
        return sqrt(F.abs(try_divide(ss_between + ss_within, self.count(column) - 1)))

    def least(self, column: str) -> Column:
        """Return the minimum."""
        return F.min(self._column(f"_least_{column}", col(column)))

    def greatest(self, column: str) -> Column:
        """Return the maximum."""
        return F.max(self._column(f"_greatest_{column}", col(column)))

    def _column(self, name: str, default: Column) -> Column:
        return col(name) if name in self._columns else default


def to_weighted_long_format(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Unpivot a raw or pre-aggregated table to long format, with a ``ROW_WEIGHT`` column."""
    return to_long_format(
        df.withColumn(ROW_WEIGHT, WeightedAggregates(df).weight),
        columns,
        [*group_cols, ROW_WEIGHT],
    )


def preaggregate(
    df: DataFrame, column: str, views: Sequence[Mapping[str, Column]]
) -> list[DataFrame]:
    """Aggregate by each view's grouping keys in a single scan, returning one DataFrame per view.

    The results hold what ``WeightedAggregates`` needs for the count, mean, stddev, min and max of ``column``.
    """
    keys = list(dict.fromkeys(key for view in views for key in view))
    records = (
        {"_view": lit(view_id), **{key: view.get(key, lit(None)) for key in keys}}
        for view_id, view in enumerate(views)
    )
    aggregated_df = materialize(
        df.select(column, explode_records(records))
        .groupBy("_view", *keys, col(column).isNull().alias("_is_missing"))
        .agg(
            F.count("*").alias(ROW_WEIGHT),
            when(F.min(column) == F.max(column), F.min(column))
            .otherwise(avg(column))
            .alias(column),
            (var_pop(column) * F.count(column)).alias(f"_squares_{column}"),
            F.min(column).alias(f"_least_{column}"),
            F.max(column).alias(f"_greatest_{column}"),
        )
    )
    return [
        aggregated_df.where(col("_view") == view_id) for view_id in range(len(views))
    ]


def preaggregate_columns(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute each column's value counts per group, preserving marginal but not joint distributions."""
    counts = materialize(
        to_long_format(df, columns, group_cols)
        .groupBy(*group_cols, VARIABLE, VALUE)
        .agg(F.count("*").alias(ROW_WEIGHT))
    )
    return counts.select(
        *group_cols,
        ROW_WEIGHT,
        *(when(col(VARIABLE) == name, col(VALUE)).alias(name) for name in columns),
    )
