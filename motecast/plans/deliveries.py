"""Incrementally merge a new batch of readings into a stored table.

Incoming and stored rows both include the ``PARTITION`` columns. A merge returns the full new contents of
each affected partition and reads no other partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    percentile_approx,
    when,
)

from motecast.domain import LABEL, PM25, STATION, THRESHOLD, TIME
from motecast.operators.joins import Lookup
from motecast.operators.windows import add_row_features, required_window_extent
from motecast.plans.cleaning import (
    filter_complete_readings,
    filter_with_station_and_time,
)
from motecast.plans.features import READING_SERIES, label_feature, lag_features
from motecast.plans.periods import BUCKET, PARTITION, PERIOD
from motecast.scratch import materialize_columns

_STATION_PERIOD = [STATION, PERIOD]

# Reads the stored partitions listed in a DataFrame of ``PARTITION`` columns; returns None if nothing is stored.
Fetch = Callable[[DataFrame], DataFrame | None]


def split_into_batches(readings: DataFrame, num_batches: int) -> dict[str, DataFrame]:
    """Split readings into named batches by ``line_id`` range, with roughly equal numbers of valid rows."""
    fractions = [i / num_batches for i in range(1, num_batches)]
    bounds = filter_with_station_and_time(readings).agg(
        percentile_approx("line_id", fractions)
    ).first()[0] or [0] * len(fractions)
    above_bound = [lit(True), *(col("line_id") > bound for bound in bounds), lit(False)]
    return {
        f"{i + 1} of {num_batches}": readings.where(
            above_bound[i] & ~above_bound[i + 1]
        )
        for i in range(num_batches)
    }


def merge_revisions(incoming: DataFrame, fetch: Fetch) -> DataFrame:
    """Upsert readings by station and time, keeping the highest ``line_id`` even if its value is null."""
    versions = incoming.withColumn("first_line_id", col("line_id"))
    return (
        _union_with_stored_rows(versions, fetch)
        .groupBy(STATION, TIME, *PARTITION)
        .agg(
            F.max("line_id").alias("line_id"),
            F.min("first_line_id").alias("first_line_id"),
            max_by(PM25, "line_id").alias(PM25),
        )
    )


def aggregate_daily(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compute partial aggregates by station and day that ``merge_daily_aggregates`` can combine."""
    exceeds_threshold = col(PM25) > threshold
    return (
        filter_complete_readings(readings)
        .groupBy(STATION, col(TIME).cast("date").alias("day"))
        .agg(
            count("*").alias("n_readings"),
            F.sum(PM25).alias("sum_pm25"),
            F.max(PM25).alias("max_pm25"),
            count_if(exceeds_threshold).alias("readings_above"),
            F.min(when(exceeds_threshold, col(TIME))).alias("first_exceedance"),
        )
    )


def merge_daily_aggregates(incoming: DataFrame, fetch: Fetch) -> DataFrame:
    """Merge new ``aggregate_daily`` results into the stored daily aggregates."""
    return (
        _union_with_stored_rows(incoming, fetch)
        .groupBy(STATION, "day", *PARTITION)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("sum_pm25").alias("sum_pm25"),
            (F.sum("sum_pm25") / F.sum("n_readings")).alias("mean_pm25"),
            F.max("max_pm25").alias("max_pm25"),
            F.sum("readings_above").alias("readings_above"),
            F.min("first_exceedance").alias("first_exceedance"),
        )
    )


def series_lengths(df: DataFrame) -> DataFrame:
    """Count the rows per station and period."""
    return df.groupBy(STATION, *PARTITION).agg(count("*").alias("rows"))


def merge_features(
    incoming: DataFrame, fetch: Fetch, stored_counts: DataFrame | None
) -> DataFrame:
    """Compute lags and the forward label for new rows, and recompute them for neighbouring stored rows.

    ``stored_counts``, the ``series_lengths`` of the stored table, determines which station-periods have
    windows that may include a new row; only those are recomputed. Merging an already stored row is a no-op.
    """
    features = {**lag_features(), LABEL: label_feature("forward")}
    if stored_counts is None:
        return add_row_features(incoming, READING_SERIES, features)
    affected = Lookup(
        _affected_station_periods(
            incoming, stored_counts, *required_window_extent(features)
        )
    )
    stale = affected.table.where("is_stale")
    context = affected.join_to(
        fetch(affected.table.select(*PARTITION)), _STATION_PERIOD, "left_semi"
    )
    series = materialize_columns(
        context.select(*incoming.columns).unionByName(incoming).distinct()
    )
    recomputed = affected.join_to(
        add_row_features(series, READING_SERIES, features),
        _STATION_PERIOD,
        "left_semi",
        stale,
    )
    unchanged = affected.join_to(
        fetch(stale.select(*PARTITION)), _STATION_PERIOD, "left_anti", stale
    )
    return recomputed.unionByName(unchanged).select(*incoming.columns, *features)


def _union_with_stored_rows(incoming: DataFrame, fetch: Fetch) -> DataFrame:
    stored = fetch(incoming.select(*PARTITION))
    return (
        incoming
        if stored is None
        else incoming.unionByName(stored.select(*incoming.columns))
    )


def _affected_station_periods(
    incoming: DataFrame, stored_counts: DataFrame, lookback: int, lookahead: int
) -> DataFrame:
    """Return the station-periods whose features may change, flagged ``is_stale``, and those they depend on.

    A new row affects the next ``lookback`` and the previous ``lookahead`` rows. Distances count stored rows
    only, so the affected range may be overestimated but is never underestimated.
    """
    asc_window = Window.partitionBy(STATION).orderBy(PERIOD)
    desc_window = Window.partitionBy(STATION).orderBy(desc(PERIOD))
    end = col("rows_so_far")
    start = end - col("rows")

    def is_near_flagged(flag: Column, rows_after: int, rows_before: int) -> Column:
        follows = start - F.max(when(flag, end)).over(asc_window) < rows_after
        precedes = F.min(when(flag, start)).over(desc_window) - end < rows_before
        return flag | follows | precedes

    return (
        stored_counts.unionByName(
            incoming.select(STATION, *PARTITION, lit(0).alias("rows"))
        )
        .groupBy(STATION, *PARTITION)
        .agg(F.sum("rows").alias("rows"), (F.min("rows") == 0).alias("has_new_rows"))
        .withColumn("rows_so_far", F.sum("rows").over(asc_window))
        .withColumn(
            "is_stale", is_near_flagged(col("has_new_rows"), lookback, lookahead)
        )
        .withColumn("is_read", is_near_flagged(col("is_stale"), lookahead, lookback))
        .where("is_read")
        .select(*_STATION_PERIOD, BUCKET, "is_stale")
    )
