"""Queries for the cleaned sources and their data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from motecast.domain import PM25, STATION, TIME
from motecast.operators import hourly, quantiles
from motecast.plans import cleaning, quality
from motecast.queries import inputs
from motecast.sources.tables import read_table


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with typed columns; unparseable and negative values become null."""
    return inputs.readings(spark, data_dir)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all weather observations with typed columns, in degrees Celsius and hectopascals."""
    return inputs.weather(spark, data_dir)


def regional_air_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region's industrial air emissions with each plant's coordinates for that year."""
    return inputs.emissions(spark, data_dir).drop("quantite")


def reading_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid timestamps, missing and invalid values, duplicates and late rows per station."""
    return quality.audit_readings(read_table(spark, data_dir, "air_readings"))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct station or plant count, time range and years of each source."""
    return quality.source_summary(
        inputs.readings(spark, data_dir),
        inputs.weather(spark, data_dir),
        inputs.emissions(spark, data_dir),
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the measurement, weather and history tables by missing value count."""
    table_names = ("air_readings", "weather_hours", "station_hours")
    return quality.missing_values(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def negative_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative values in columns that cannot physically be negative."""
    tables = {
        "air_readings": cleaning.cast_readings(
            read_table(spark, data_dir, "air_readings")
        ),
        "weather_hours": inputs.weather(spark, data_dir),
        "station_hours": inputs.history(spark, data_dir),
    }
    return quality.negative_values(tables)


def emission_censoring_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count censored particulate emission records per year to assess whether the quantities are usable."""
    return quality.emission_censoring(inputs.emissions(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of missing hours, which make row-based lags span more time."""
    return hourly.find_outages(
        cleaning.filter_with_station_and_time(inputs.readings(spark, data_dir)),
        [STATION],
        TIME,
        PM25,
    )


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stations and station-hours with a value in each month."""
    return quality.approximate_monthly_coverage(inputs.readings(spark, data_dir))


def approx_station_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's PM2.5 quartiles in a single pass over the raw readings."""
    readings = inputs.readings(spark, data_dir).dropna(subset=STATION)
    return quantiles.approximate_quartiles(readings, PM25, [STATION])
