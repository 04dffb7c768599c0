"""Particulate-emitting industrial plants near the monitoring stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
    year,
)

from motecast.domain import PLANT_COUNT, PM25, STATION, TIME
from motecast.functions.numbers import rounded_ratio, sum_or_zero
from motecast.operators.correlation import pearson
from motecast.operators.joins import lookup_join
from motecast.operators.reshape import alias_columns
from motecast.operators.spatial import DISTANCE, join_within_radius
from motecast.plans.cleaning import filter_complete_readings
from motecast.scratch import materialize

RADIUS_KM = 5.0
EMITTED_KG = "densite_emission_pm_kg"

# Keywords that identify particulate matter in the register's free-text pollutant names.
_PARTICULATE_PATTERN = "PM|Poussi|particule"

_POSITION_COLUMNS = ("lat", "lon")


def is_particulate() -> Column:
    """Return whether ``polluant`` refers to particulate matter (case-insensitive)."""
    return col("polluant").rlike(f"(?i){_PARTICULATE_PATTERN}")


def plants_near_stations(
    stations: DataFrame, emissions: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return the particulate-emitting plants within the radius and their emissions, per station and year."""
    return (
        _join_nearby_plants(
            stations.select(STATION, *_POSITION_COLUMNS), emissions, radius_km
        )
        .groupBy(STATION, "annee", "identifiant")
        .agg(
            F.min(DISTANCE).alias(DISTANCE),
            F.sum("emission_rows").alias("emission_rows"),
            F.sum("emission_kg").alias("emission_kg"),
        )
    )


def industrial_density(
    stations: DataFrame, emissions: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Count plants and sum particulate emissions within the radius for every station and register year.

    Station coordinates are deduplicated before the spatial join, so a placeholder such as (0, 0)
    shared by many stations and plants does not produce a Cartesian product.
    """
    station_positions = materialize(stations.select(STATION, *_POSITION_COLUMNS))
    density_by_position = (
        _join_nearby_plants(
            station_positions.select(*_POSITION_COLUMNS).distinct(),
            emissions,
            radius_km,
        )
        .groupBy(*_POSITION_COLUMNS, "annee")
        .agg(
            count_distinct("identifiant").alias(PLANT_COUNT),
            F.sum("emission_kg").alias(EMITTED_KG),
        )
    )
    years = emissions.where(is_particulate()).agg(collect_set("annee")).scalar()
    station_years = station_positions.withColumn("annee", years).withColumn(
        "annee", explode("annee")
    )
    joined = lookup_join(
        station_years, density_by_position, [*_POSITION_COLUMNS, "annee"], "left"
    )
    return joined.select(STATION, "annee", PLANT_COUNT, EMITTED_KG).fillna(
        0, [PLANT_COUNT, EMITTED_KG]
    )


def add_density(readings: DataFrame, density: DataFrame) -> DataFrame:
    """Add ``annee`` and that year's industrial density, which is null for years missing from the register."""
    return lookup_join(
        readings.withColumn("annee", year(TIME)), density, [STATION, "annee"], "left"
    )


def density_coverage(with_density: DataFrame) -> DataFrame:
    """Return the density fill rate of the ``add_density`` output, per year and overall (period ``all``)."""
    count_exprs = {
        "n_rows": count("*"),
        "filled_rows": count(PLANT_COUNT),
        "rows_near_plants": count_if(col(PLANT_COUNT) > 0),
    }
    period = coalesce(col("annee").cast("string"), lit("unknown")).alias("period")
    yearly = materialize(with_density.groupBy(period).agg(*alias_columns(count_exprs)))
    overall = yearly.select(
        lit("all").alias("period"),
        *(sum_or_zero(name).alias(name) for name in count_exprs),
    )
    fill_percent = rounded_ratio(100 * col("filled_rows"), col("n_rows"), 1)
    return overall.union(yearly).withColumn("fill_percent", fill_percent)


def pollution_vs_industry(readings: DataFrame, density: DataFrame) -> DataFrame:
    """Compare yearly mean PM2.5 at stations with and without nearby plants, weighting stations equally."""
    # Avoid floating-point error in the mean of a stuck sensor, so identical stations have zero variance.
    mean = when(F.min(PM25) == F.max(PM25), F.min(PM25)).otherwise(avg(PM25))
    levels = (
        filter_complete_readings(readings)
        .groupBy(STATION, year(TIME).alias("annee"))
        .agg(mean.alias("level"))
    )
    level = col("level")
    has_nearby_plants = col(PLANT_COUNT) > 0
    return (
        levels.join(density, [STATION, "annee"])
        .groupBy("annee")
        .agg(
            count("*").alias("stations"),
            count_if(has_nearby_plants).alias("stations_near_plants"),
            avg(when(has_nearby_plants, level)).alias("mean_near_plants"),
            avg(when(~has_nearby_plants, level)).alias("mean_elsewhere"),
            pearson(level, col(PLANT_COUNT)).alias("pearson_r"),
        )
    )


def _join_nearby_plants(
    positions: DataFrame, emissions: DataFrame, radius_km: float
) -> DataFrame:
    """Sum particulate emissions by plant, year and location, then join to ``positions`` within the radius."""
    # Materialize because a floating-point sum could differ on a retry, which would change the row's salt.
    plants = materialize(
        emissions.where(is_particulate())
        .groupBy(
            "annee",
            "identifiant",
            col("lat").alias("plant_lat"),
            col("lon").alias("plant_lon"),
        )
        .agg(
            count("*").alias("emission_rows"),
            sum_or_zero("emission_kg").alias("emission_kg"),
        )
    )
    return join_within_radius(
        positions, _POSITION_COLUMNS, plants, ("plant_lat", "plant_lon"), radius_km
    )
