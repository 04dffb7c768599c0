"""Queries linking air quality stations to nearby weather stations and industrial plants."""

from pyspark.sql import DataFrame, SparkSession

from motecast.domain import PLANT_COUNT, PM25, STATION, TIME, WEATHER, WEATHER_STATION
from motecast.operators.spatial import DISTANCE
from motecast.plans import industry, stations, weather
from motecast.queries import inputs


def air_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air quality stations with their first known name, type and coordinates."""
    return stations.air_stations(inputs.readings(spark, data_dir))


def complete_weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather stations with sufficient temperature, wind, rain and humidity coverage."""
    return stations.complete_weather_stations(inputs.weather(spark, data_dir))


def nearest_weather_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each air quality station to its nearest complete weather station."""
    return stations.map_to_weather(
        air_stations(spark, data_dir), complete_weather_stations(spark, data_dir)
    )


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the same hour's weather at the nearest complete weather station."""
    mapping = weather.WeatherMapping(nearest_weather_station(spark, data_dir))
    joined_df = weather.add_weather(
        inputs.readings(spark, data_dir), inputs.weather(spark, data_dir), mapping
    )
    return joined_df.select(
        "line_id",
        "weather_line_id",
        STATION,
        TIME,
        PM25,
        WEATHER_STATION,
        DISTANCE,
        *WEATHER
    )


def weather_fill_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather fill rate of each air quality station's readings."""
    return weather.weather_coverage(readings_with_weather(spark, data_dir))


def plants_near_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the particulate-emitting plants within 5 km of each station, by year."""
    return industry.plants_near_stations(
        air_stations(spark, data_dir), inputs.emissions(spark, data_dir)
    )


def industrial_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and emissions of nearby particulate-emitting plants per station and register year."""
    return industry.industrial_density(
        air_stations(spark, data_dir), inputs.emissions(spark, data_dir)
    )


def readings_with_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the industrial density for its station and year."""
    readings_df = inputs.readings(spark, data_dir).select(
        "line_id", STATION, TIME, PM25
    )
    joined_df = industry.add_density(readings_df, industrial_density(spark, data_dir))
    return joined_df.select(
        "line_id", STATION, "annee", PM25, PLANT_COUNT, industry.EMITTED_KG
    )


def density_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of readings matched to an industrial density, revealing years missing from the register."""
    return industry.density_coverage(readings_with_density(spark, data_dir))


def pollution_vs_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's PM2.5 level with its number of nearby plants, by year."""
    return industry.pollution_vs_industry(
        inputs.readings(spark, data_dir), industrial_density(spark, data_dir)
    )
