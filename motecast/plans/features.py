"""PM2.5 lag features and the exceedance label used to train the models.

Lags and labels use row offsets, which equal hours only in a gap-free hourly series; ``clock_hour_features``
uses time-based windows. The label has two horizons:

* ``forward`` covers the next 24 rows and is the forecast target;
* ``trailing`` spans 22 rows back to one row ahead. It overlaps the lag features, so target leakage
  inflates model scores. It exists to reproduce datasets that were labelled this way.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from motecast.domain import HORIZON, LABEL, LAG_FEATURES, PM25, STATION, THRESHOLD, TIME
from motecast.functions.calendar import from_epoch_hour
from motecast.operators import windows
from motecast.operators.gaps import DEFAULT_LIMIT, interpolate
from motecast.operators.hourly import HOUR, hour_range_window, aggregate_by_hour
from motecast.operators.profiling import fill_rate
from motecast.operators.reshape import alias_columns
from motecast.operators.slicing import SeriesSpec
from motecast.operators.windows import RowFeature, add_row_features
from motecast.plans.cleaning import (
    filter_complete_readings,
    filter_with_station_and_time,
)

READING_SERIES = SeriesSpec([STATION], [TIME], ["line_id"])
HISTORY_SERIES = SeriesSpec([STATION], [TIME], ["row_id"])

HORIZONS = {"forward": windows.forward_max, "trailing": windows.shifted_trailing_max}

# Offset for each lag; (window size, minimum non-null count) for each rolling mean.
LAGS = {"pm25_lag1h": 1, "pm25_lag6h": 6, "pm25_lag24h": 24}
ROLLING_MEANS = {"pm25_roll24h": (24, 12), "pm25_roll72h": (72, 36)}


def lag_features(column: str = PM25) -> dict[str, RowFeature]:
    """Return the three lags and two rolling means, all excluding the current row."""
    return {
        **{name: windows.lagged(column, offset) for name, offset in LAGS.items()},
        **{
            name: windows.trailing_mean(column, *params)
            for name, params in ROLLING_MEANS.items()
        },
    }


def horizon_max(horizon: str, column: str = PM25) -> RowFeature:
    """Return the maximum value within the given horizon."""
    if horizon not in HORIZONS:
        raise ValueError(f"Unknown horizon {horizon!r}; choose from {list(HORIZONS)}.")
    return HORIZONS[horizon](column, HORIZON)


def label_feature(
    horizon: str, column: str = PM25, threshold: float = THRESHOLD
) -> RowFeature:
    """Return 1 if a value within the horizon is above ``threshold``, 0 if not, null if unknown."""
    max_feature = horizon_max(horizon, column)
    max_on_runs = max_feature.on_runs
    return max_feature._replace(
        over=lambda window: _exceedance_flag(max_feature.over(window), threshold),
        on_runs=lambda runs: pc.greater(max_on_runs(runs), float(threshold)),
    )


def select_series_rows(readings: DataFrame) -> DataFrame:
    """Select the ID, station, timestamp and value of readings with a non-null station and timestamp."""
    return filter_with_station_and_time(readings).select("line_id", STATION, TIME, PM25)


def add_lag_features(readings: DataFrame) -> DataFrame:
    """Add ``lag_features`` to the output of ``select_series_rows``."""
    return add_row_features(
        select_series_rows(readings), READING_SERIES, lag_features()
    )


def lag_fill_rates(readings: DataFrame) -> DataFrame:
    """Return the per-station non-null rate of each lag feature, and of all lag features together."""
    lagged = add_lag_features(readings).withColumn(
        "all_lags", sum(map(col, LAG_FEATURES))
    )
    rates = (
        fill_rate(name).alias(f"{name}_rate") for name in (*LAG_FEATURES, "all_lags")
    )
    return lagged.groupBy(STATION).agg(count("*").alias("n_rows"), *rates)


def exceedance_labels(
    readings: DataFrame, horizon: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the maximum value within each reading's horizon and the label derived from it."""
    with_max = add_row_features(
        select_series_rows(readings),
        READING_SERIES,
        {"pm25_max_24h": horizon_max(horizon)},
    )
    return with_max.withColumn(
        LABEL, _exceedance_flag(col("pm25_max_24h"), threshold)
    ).drop(PM25)


def label_agreement(readings: DataFrame) -> DataFrame:
    """Cross-tabulate the forward and trailing labels for each station."""
    labels = {
        "label_forward": label_feature("forward"),
        "label_as_coded": label_feature("trailing"),
    }
    station_row_count = F.sum("n_rows").over(Window.partitionBy(STATION))
    return (
        add_row_features(select_series_rows(readings), READING_SERIES, labels)
        .groupBy(STATION, *labels)
        .agg(count("*").alias("n_rows"))
        .withColumn("share", col("n_rows") / station_row_count)
    )


def interpolated_readings(readings: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Add an interpolated ``pm25_filled`` column to the output of ``select_series_rows``."""
    series = select_series_rows(readings).withColumn("pm25_filled", col(PM25))
    return interpolate(series, READING_SERIES, ["pm25_filled"], limit)


def clock_hour_features(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return one row per station and clock hour, with lags, rolling means and label over time-based windows."""

    def rolling_mean(hours: int, min_values: int) -> Column:
        window = hour_range_window([STATION], -hours, -1)
        return when(
            count("pm25_hour").over(window) >= min_values, avg("pm25_hour").over(window)
        )

    aggregations = {
        "n_readings": count("*"),
        "pm25_hour": avg(PM25),
        "peak": F.max(PM25),
    }
    lags = {
        name: F.max("pm25_hour").over(hour_range_window([STATION], -h, -h))
        for name, h in LAGS.items()
    }
    forward_max = F.max("peak").over(hour_range_window([STATION], 1, HORIZON))
    return aggregate_by_hour(
        filter_complete_readings(readings), [STATION], TIME, aggregations
    ).select(
        STATION,
        from_epoch_hour(col(HOUR)).alias("hour_start"),
        "n_readings",
        "pm25_hour",
        *alias_columns(lags),
        *(rolling_mean(*params).alias(name) for name, params in ROLLING_MEANS.items()),
        _exceedance_flag(forward_max, threshold).alias(LABEL),
    )


def _exceedance_flag(max_value: Column, threshold: float) -> Column:
    return (max_value > threshold).cast("int")
