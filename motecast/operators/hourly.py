"""Aggregations and windows aligned to clock hours.

Readings are first aggregated to one row per key and hour. This bounds the size of downstream
windows (at most 8,784 rows per key and year) regardless of how often a sensor reports.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, struct, when

from motecast.functions.calendar import to_epoch_hour, from_epoch_hour
from motecast.operators.reshape import alias_columns

HOUR = "_hour"


def aggregate_by_hour(
    df: DataFrame, keys: Sequence[str], time_col: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by ``keys`` and epoch hour, which is returned in the ``HOUR`` column."""
    return df.groupBy(*keys, to_epoch_hour(col(time_col)).alias(HOUR)).agg(
        *alias_columns(aggregates)
    )


def hour_range_window(keys: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a range window over ``aggregate_by_hour`` output, ``start`` to ``end`` hours from the current row."""
    return _hourly_window(keys).rangeBetween(start, end)


def find_outages(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one row per gap of consecutive hours without a value, excluding leading and trailing gaps."""
    hour, window = col(HOUR), _hourly_window(keys)
    hourly_df = aggregate_by_hour(
        df, keys, time_col, {"_covered": count(value_col) > 0, "_rows": count("*")}
    )
    cumulative_null_rows = F.sum(when(col("_covered"), 0).otherwise(col("_rows"))).over(
        window
    )
    prev_hour = lag(hour).over(window)
    return (
        hourly_df.withColumn("_blanks_so_far", cumulative_null_rows)
        .where("_covered")
        .select(
            *keys,
            from_epoch_hour(prev_hour + 1).alias("gap_start"),
            from_epoch_hour(hour - 1).alias("gap_end"),
            (hour - prev_hour - 1).cast("long").alias("missing_hours"),
            (col("_blanks_so_far") - lag("_blanks_so_far").over(window)).alias(
                "blank_rows"
            ),
        )
        .where(col("missing_hours") > 0)
    )


def find_exceedance_episodes(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, threshold: float
) -> DataFrame:
    """Return one row per run of consecutive hours with a value above ``threshold``, with its earliest peak."""
    peak_sort_key = struct(
        (-col(value_col)).alias("negated"), col(time_col).alias("time")
    )
    exceedances_df = df.where(col(value_col) > threshold)
    return (
        aggregate_by_hour(
            exceedances_df, keys, time_col, {"_peak": F.min(peak_sort_key)}
        )
        .withColumn("_run", col(HOUR) - row_number().over(_hourly_window(keys)))
        .groupBy(*keys, "_run")
        .agg(
            from_epoch_hour(F.min(HOUR)).alias("first_hour"),
            from_epoch_hour(F.max(HOUR)).alias("last_hour"),
            count("*").alias("n_hours"),
            (-F.min("_peak")["negated"]).alias("peak"),
            F.min("_peak")["time"].alias("peak_time"),
        )
        .drop("_run")
    )


def _hourly_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(HOUR)
