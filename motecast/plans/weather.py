"""Enrich readings with same-hour observations from their mapped weather station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from motecast.domain import STATION, TIME, WEATHER, WEATHER_STATION
from motecast.functions.calendar import to_epoch_hour
from motecast.operators.joins import Lookup, estimate_key_sizes, salted_join
from motecast.operators.profiling import fill_rate
from motecast.operators.reshape import drop_unparsed
from motecast.scratch import materialize

HOUR_NUMBER = "hour_number"
JOIN_KEY = (WEATHER_STATION, HOUR_NUMBER)
ROW_IDS = ("line_id", "weather_line_id")
OBSERVATION_COLUMNS = ("line_id", WEATHER_STATION, "datetime_meteo", *WEATHER)


class WeatherMapping:
    """Lookup from monitoring station to weather station that prepares both sides for a join on ``JOIN_KEY``."""

    def __init__(self, nearest_stations: DataFrame) -> None:
        self._stations = Lookup(nearest_stations.drop("nom_station_meteo"))

    def key_readings(self, readings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add the epoch hour and the station mapping columns to every reading.

        Also return the result's key sizes from ``estimate_key_sizes``. The lookup join reuses the same sample.
        """
        with_hour = readings.withColumn(HOUR_NUMBER, to_epoch_hour(col(TIME)))
        key_sizes = estimate_key_sizes(with_hour, [STATION, HOUR_NUMBER], ["line_id"])
        if not self._stations.fits_broadcast:
            key_sizes = materialize(
                key_sizes.groupBy(STATION, HOUR_NUMBER).agg(F.sum("size").alias("size"))
            )
        keyed = self._stations.join_to(with_hour, [STATION], "left", sizes=key_sizes)
        return keyed, key_sizes.join(self._stations.hinted, STATION, "left")

    def key_weather(self, weather: DataFrame) -> DataFrame:
        """Key observations with a valid timestamp, dropping unmapped stations if the mapping can be broadcast."""
        observations = weather.select(*OBSERVATION_COLUMNS)
        if self._stations.fits_broadcast:
            observations = self._stations.join_to(
                observations, [WEATHER_STATION], "left_semi"
            )
        return drop_unparsed(observations, "datetime_meteo").select(
            col("line_id").alias("weather_line_id"),
            WEATHER_STATION,
            to_epoch_hour(col("datetime_meteo")).alias(HOUR_NUMBER),
            *WEATHER,
        )


def add_weather(
    readings: DataFrame, weather: DataFrame, mapping: WeatherMapping
) -> DataFrame:
    """Left join readings to weather observations from the same clock hour, with no fallback to other hours.

    Unmatched readings appear once, and duplicate weather hours produce duplicate readings. Both sides are
    large, so this is a shuffle join. Including the hour in the join key reduces skew from busy stations;
    remaining hot keys (a burst within one hour, or many rows with null station and time) are salted.
    """
    keyed, key_sizes = mapping.key_readings(readings)
    return salted_join(
        keyed, mapping.key_weather(weather), JOIN_KEY, "left", ROW_IDS, key_sizes
    ).drop(HOUR_NUMBER)


def weather_coverage(with_weather: DataFrame) -> DataFrame:
    """Return the matched row count and weather variable fill rates for each monitoring station."""
    return (
        with_weather.where(col(STATION).isNotNull())
        .groupBy(STATION, WEATHER_STATION)
        .agg(
            count("*").alias("n_rows"),
            count("weather_line_id").alias("matched_rows"),
            fill_rate("temperature_c").alias("temperature_rate"),
            fill_rate("vent_vitesse_ms").alias("wind_rate"),
            fill_rate("humidite_pct").alias("humidity_rate"),
            fill_rate("pluie_mm").alias("rain_rate"),
        )
    )
