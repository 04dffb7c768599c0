"""Data quality audits of the sources: invalid or missing values and time coverage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    trim,
    when,
    xxhash64,
    year,
)

from motecast.domain import PM25, STATION, TIME, WEATHER_STATION
from motecast.functions.calendar import to_epoch_hour, month_start
from motecast.functions.geo import has_valid_coordinates
from motecast.functions.numbers import sum_or_zero
from motecast.functions.parsing import parse_export_time, parse_number
from motecast.operators.profiling import missing_profile, table_summary
from motecast.operators.reshape import explode_records, alias_columns, union_all
from motecast.operators.running import running_max_by_slice
from motecast.operators.slicing import LONG_SERIES, SLICE, SeriesSpec
from motecast.plans.cleaning import NON_NEGATIVE, filter_complete_readings
from motecast.plans.industry import is_particulate

# Placeholder the register uses for quantities below its reporting threshold.
CENSORED = "< seuil"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def audit_readings(raw_readings: DataFrame) -> DataFrame:
    """Count invalid timestamps, invalid values, duplicates and late rows per station, including null codes.

    A row is late if a row that arrived before it has a later timestamp.
    """
    raw_value = col("valeur_brute")
    timestamp = col(TIME)
    value = col(PM25)
    parsed = raw_readings.select(
        col("code_site").alias(STATION),
        "line_id",
        parse_export_time(col("date_de_debut")).alias(TIME),
        parse_number(raw_value, decimal_comma=True).alias(PM25),
        (raw_value.isNull() | (trim(raw_value) == "")).alias("is_blank"),
    )
    count_exprs = {
        "n_rows": count("*"),
        "bad_times": count_if(timestamp.isNull()),
        "missing_values": count_if("is_blank"),
        "unreadable_values": count_if(value.isNull() & ~col("is_blank")),
        "negative_values": count_if(value < 0),
        "good_values": count_if(value >= 0),
    }
    slices = SeriesSpec([STATION], ["line_id"]).sliced(parsed)
    # Pre-aggregate by timestamp within each slice so a heavily duplicated timestamp does not skew one task.
    counts_by_time = (
        running_max_by_slice(parsed, slices, TIME, "latest_so_far")
        .groupBy(STATION, LONG_SERIES, SLICE, TIME)
        .agg(
            *alias_columns(count_exprs),
            count_if(timestamp < col("latest_so_far")).alias("late_rows"),
        )
    )
    return (
        slices.spread(slices.release(counts_by_time), STATION, TIME)
        .groupBy(STATION)
        .agg(
            *(sum_or_zero(name).alias(name) for name in count_exprs),
            (
                sum_or_zero("n_rows")
                - sum_or_zero("bad_times")
                - count_distinct(timestamp)
            ).alias("repeated_rows"),
            sum_or_zero("late_rows").alias("late_rows"),
        )
    )


def source_summary(
    readings: DataFrame, weather: DataFrame, emissions: DataFrame
) -> DataFrame:
    """Return the row count, distinct station or plant count, time range and years of each cleaned source."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    summaries = {
        "air": table_summary(readings, STATION, col(TIME), year(TIME)),
        "weather": table_summary(
            weather, WEATHER_STATION, col("datetime_meteo"), year("datetime_meteo")
        ),
        "register": table_summary(
            emissions, "identifiant", null_timestamp, col("annee")
        ),
    }
    return union_all(
        df.select(lit(name).alias("source"), "*") for name, df in summaries.items()
    )


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rank the columns of each table by missing value count."""
    return union_all(
        missing_profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def negative_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the negative values in each table's ``NON_NEGATIVE`` columns."""

    def build_audit_exprs(table_name: str, column: str) -> dict[str, Column]:
        return {
            "table_name": lit(table_name),
            "column_name": lit(column),
            "n_values": count(column),
            "negatives": count_if(col(column) < 0),
            "min_value": F.min(column).cast("double"),
        }

    return union_all(
        df.select(
            explode_records(
                build_audit_exprs(name, column)
                for column in NON_NEGATIVE
                if column in df.columns
            )
        )
        for name, df in tables.items()
    )


def emission_censoring(emissions: DataFrame) -> DataFrame:
    """Count particulate emission records that are censored, quantified or lack valid coordinates, per year."""
    is_pm = col("is_particle")
    return (
        emissions.withColumn("is_particle", is_particulate())
        .groupBy("annee")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_pm).alias("pm_rows"),
            count_distinct(when(is_pm, col("identifiant"))).alias("pm_plants"),
            count_if(is_pm & (trim("quantite") == CENSORED)).alias("censored_rows"),
            count_if(is_pm & col("emission_kg").isNotNull()).alias("quantified_rows"),
            count_if(is_pm & ~has_valid_coordinates(col("lat"), col("lon"))).alias(
                "unplaced_rows"
            ),
            sum_or_zero(when(is_pm, col("emission_kg"))).alias("pm_kg"),
        )
    )


def approximate_monthly_coverage(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct stations and station-hours with a value in each month.

    HyperLogLog sketches shuffle a few kilobytes per task and month instead of every station-hour.
    """
    key_hashes = {
        "stations": xxhash64(STATION),
        "station_hours_covered": xxhash64(STATION, to_epoch_hour(col(TIME))),
    }
    return (
        filter_complete_readings(readings)
        .groupBy(month_start(col(TIME)).alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_sketch_agg(key_hash, _SKETCH_BITS)).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
    )
