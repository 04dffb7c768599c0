"""Clean raw source rows into typed readings, weather observations and geolocated emissions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim
from pyspark.sql.types import StringType

from motecast.domain import (
    DEPARTMENTS,
    PLANT_COUNT,
    PM25,
    REGION_PREFIX,
    STATION,
    STATION_NAME,
    TIME,
    WEATHER_STATION,
)
from motecast.functions.numbers import finite_or_null, non_negative_or_null
from motecast.functions.parsing import (
    parse_compact_hour,
    parse_export_time,
    parse_number,
)
from motecast.operators.joins import lookup_join
from motecast.operators.reshape import drop_unparsed

# Quantities that cannot physically be negative.
NON_NEGATIVE = (PM25, "vent_vitesse_ms", "humidite_pct", "pluie_mm", PLANT_COUNT)


def cast_readings(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Rename and cast raw measurement columns. Unparseable values become null; no row is dropped."""
    return raw_df.select(
        *passthrough_cols,
        parse_export_time(col("date_de_debut")).alias(TIME),
        col("code_site").alias(STATION),
        col("nom_site").alias(STATION_NAME),
        col("type_d_implantation").alias("type_station"),
        parse_number(col("valeur_brute"), decimal_comma=True).alias(PM25),
        _parse_numeric(raw_df, "latitude").alias("lat"),
        _parse_numeric(raw_df, "longitude").alias("lon"),
    )


def clean_readings(raw_df: DataFrame) -> DataFrame:
    """Cast raw measurements and replace negative values with null, flagging them in ``was_negative``."""
    was_negative = coalesce(col(PM25) < 0, lit(False))
    flagged_df = cast_readings(raw_df, "line_id").withColumn(
        "was_negative", was_negative
    )
    return nullify_negatives(flagged_df).select(
        "line_id",
        TIME,
        STATION,
        STATION_NAME,
        "type_station",
        PM25,
        "was_negative",
        "lat",
        "lon",
    )


def nullify_negatives(
    df: DataFrame, columns: Sequence[str] = NON_NEGATIVE
) -> DataFrame:
    """Replace negative values in ``columns`` with null, ignoring columns that are missing from ``df``."""
    return df.withColumns(
        {
            name: non_negative_or_null(col(name))
            for name in columns
            if name in df.columns
        }
    )


def filter_with_station_and_time(readings: DataFrame) -> DataFrame:
    """Keep the readings that have the station and timestamp needed to order them in a series."""
    return drop_unparsed(readings.where(col(STATION).isNotNull()), TIME)


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a station, a timestamp and a PM2.5 value."""
    return drop_unparsed(filter_with_station_and_time(readings), PM25)


def filter_to_region(raw_df: DataFrame, prefix: str = REGION_PREFIX) -> DataFrame:
    """Keep the raw measurement rows whose station code starts with the region's ``prefix``."""
    return raw_df.where(col("code_site").startswith(prefix))


def clean_weather(
    raw_df: DataFrame, id_col: str = "line_id", divisor: float = 10
) -> DataFrame:
    """Rename and cast raw weather columns. Temperature and pressure are reported in tenths, hence ``divisor``."""
    return raw_df.select(
        id_col,
        col("num_poste").alias(WEATHER_STATION),
        col("nom_usuel").alias("nom_station_meteo"),
        parse_compact_hour(col("aaaammjjhh")).alias("datetime_meteo"),
        _parse_numeric(raw_df, "lat").alias("lat_meteo"),
        _parse_numeric(raw_df, "lon").alias("lon_meteo"),
        _parse_numeric(raw_df, "alti").alias("altitude"),
        _parse_numeric(raw_df, "ff").alias("vent_vitesse_ms"),
        _parse_numeric(raw_df, "dd").alias("vent_direction_deg"),
        (_parse_numeric(raw_df, "t") / divisor).alias("temperature_c"),
        _parse_numeric(raw_df, "u").alias("humidite_pct"),
        _parse_numeric(raw_df, "rr1").alias("pluie_mm"),
        (_parse_numeric(raw_df, "pres") / divisor).alias("pression_hpa"),
    )


def regional_air_emissions(
    emissions: DataFrame,
    sites: DataFrame,
    edition_col: str = "annee",
    is_air_emission: Column | None = None,
    departments: Sequence[str] = DEPARTMENTS,
) -> DataFrame:
    """Filter to the region's air emissions and add ``emission_kg`` and the plant's coordinates.

    Emissions are left joined to sites on plant id and register edition (``edition_col``). Unmatched rows
    are kept, and a plant listed twice duplicates its emissions. A censored quantity (``< seuil``) is null.
    """
    is_in_region = trim("code_departement").isin(*departments)
    air_emissions = emissions.where(
        is_in_region & (is_air_medium() if is_air_emission is None else is_air_emission)
    )
    site_locations = sites.where(is_in_region).select(
        "identifiant",
        edition_col,
        _parse_numeric(sites, "coordonnees_x").alias("lon"),
        _parse_numeric(sites, "coordonnees_y").alias("lat"),
        "code_epsg",
    )
    return lookup_join(
        air_emissions, site_locations, ["identifiant", edition_col], "left"
    ).select(
        *emissions.columns,
        _parse_numeric(emissions, "quantite").alias("emission_kg"),
        "lon",
        "lat",
        "code_epsg",
    )


def is_air_medium() -> Column:
    """Return whether the free-text receiving medium in ``milieu`` contains "air" (case-insensitive)."""
    return col("milieu").rlike("(?iu)AIR")


def _parse_numeric(df: DataFrame, column: str) -> Column:
    """Parse a column that is a string in file sources but already numeric in tables."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    return parse_number(col(column)) if is_string else finite_or_null(col(column))
