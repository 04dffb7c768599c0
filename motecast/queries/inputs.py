"""Shared query inputs, loaded and prepared from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from motecast.plans import cleaning, descriptive
from motecast.scratch import scratch_location
from motecast.sources.store import Store
from motecast.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the air quality readings."""
    return cleaning.clean_readings(read_table(spark, data_dir, "air_readings"))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the weather observations."""
    return cleaning.clean_weather(read_table(spark, data_dir, "weather_hours"))


def emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the region's air emissions with plant coordinates."""
    return cleaning.regional_air_emissions(
        read_table(spark, data_dir, "plant_emissions"),
        read_table(spark, data_dir, "plant_sites"),
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled history, replacing NaN and infinite values with null."""
    return descriptive.prepare_history(read_table(spark, data_dir, "station_hours"))


def scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, scratch_location(spark, "store"))
