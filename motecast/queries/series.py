"""Queries for features, labels and imputation on each station's time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motecast.domain import PM25, STATION, THRESHOLD, TIME, WEATHER
from motecast.functions.calendar import calendar_columns
from motecast.operators import gaps, hourly
from motecast.plans import cleaning, features
from motecast.queries import inputs


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, weekday, month, year, weekend flag and season of every reading."""
    return (
        inputs.readings(spark, data_dir)
        .select("line_id", TIME)
        .withColumns(calendar_columns(col(TIME)))
    )


def lag_and_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lags of 1, 6 and 24 rows and rolling means over the previous 24 and 72 rows."""
    return features.add_lag_features(inputs.readings(spark, data_dir))


def lag_fill_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's fill rates for lags and rolling means before imputation."""
    return features.lag_fill_rates(inputs.readings(spark, data_dir))


def clock_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling means and the label over clock hours, for series with gaps or bursts."""
    return features.clock_hour_features(inputs.readings(spark, data_dir))


def exceedance_label_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading by whether PM2.5 exceeds the threshold in the station's next 24 rows."""
    return features.exceedance_labels(inputs.readings(spark, data_dir), "forward")


def exceedance_label_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading by whether PM2.5 exceeds the threshold between 22 rows preceding and 1 following."""
    return features.exceedance_labels(inputs.readings(spark, data_dir), "trailing")


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the forward and trailing labels agree and disagree per station."""
    return features.label_agreement(inputs.readings(spark, data_dir))


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing PM2.5 values up to six rows from a known value."""
    return features.interpolated_readings(inputs.readings(spark, data_dir))


def impute_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the history's PM2.5 and weather values by interpolation, falling back to the station median."""
    df = inputs.history(spark, data_dir).dropna(subset=[STATION, TIME])
    value_cols = [PM25, *WEATHER]
    return gaps.impute(
        df.select("row_id", STATION, TIME, *value_cols),
        features.HISTORY_SERIES,
        value_cols,
    )


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's runs of consecutive hours above the threshold, with their peak values."""
    return hourly.find_exceedance_episodes(
        cleaning.filter_complete_readings(inputs.readings(spark, data_dir)),
        [STATION],
        TIME,
        PM25,
        THRESHOLD,
    )
