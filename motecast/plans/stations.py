"""Monitoring and weather station tables derived from observations, and the mapping between them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, least

from motecast.domain import STATION, STATION_NAME, WEATHER_STATION
from motecast.operators.profiling import first_non_null_by_key
from motecast.operators.spatial import DISTANCE, join_nearest

MIN_WEATHER_VALUES = 1000

# A weather station is complete if it has enough non-null values for each of these variables.
_REQUIRED_VARIABLES = {
    "n_temperature": "temperature_c",
    "n_wind": "vent_vitesse_ms",
    "n_rain": "pluie_mm",
    "n_humidity": "humidite_pct",
}


def air_stations(readings: DataFrame) -> DataFrame:
    """Return each monitoring station with its first non-null name, type and coordinates."""
    attributes = [STATION_NAME, "type_station", "lat", "lon"]
    return first_non_null_by_key(
        readings, STATION, "line_id", attributes, {"n_rows": count("*")}
    )


def complete_weather_stations(
    weather: DataFrame, min_values: int = MIN_WEATHER_VALUES
) -> DataFrame:
    """Return weather stations with at least ``min_values`` values each for temperature, wind, rain and humidity.

    Short-lived stations and those missing a sensor would leave nearby monitoring stations without weather data.
    """
    count_exprs = {
        name: count(variable) for name, variable in _REQUIRED_VARIABLES.items()
    }
    attributes = ["nom_station_meteo", "lat_meteo", "lon_meteo"]
    stations = first_non_null_by_key(
        weather, WEATHER_STATION, "line_id", attributes, count_exprs
    )
    return stations.where(least(*count_exprs) >= min_values)


def map_to_weather(stations: DataFrame, weather_stations: DataFrame) -> DataFrame:
    """Map each monitoring station to the nearest weather station, breaking ties by lowest station code."""
    coord_cols = ("lat", "lon")
    weather_coord_cols = ("lat_meteo", "lon_meteo")
    origins = stations.select(STATION, *coord_cols)
    targets = weather_stations.select(
        WEATHER_STATION, "nom_station_meteo", *weather_coord_cols
    )
    matches = join_nearest(
        origins, [STATION], coord_cols, targets, WEATHER_STATION, weather_coord_cols
    )
    return matches.select(STATION, WEATHER_STATION, "nom_station_meteo", DISTANCE)
