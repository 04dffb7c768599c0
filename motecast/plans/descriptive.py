"""Build the tables of the descriptive report.

Each function takes the labelled history from ``prepare_history``, or the ``PreaggregatedHistory`` view
that contains the columns it needs.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count_distinct,
    date_add,
    expr,
    lit,
    make_date,
    month,
    pmod,
    posexplode,
    sort_array,
    struct,
    timestamp_add,
    weekday,
    when,
    zeroifnull,
)

from motecast.domain import (
    LABEL,
    PLANT_COUNT,
    PM25,
    STATION,
    STATION_NAME,
    THRESHOLD,
    TIME,
    WEATHER,
)
from motecast.functions.calendar import (
    DAY_NAMES,
    MONTH_NAMES,
    SEASON_NAMES,
    lookup_name,
    season_number,
)
from motecast.functions.numbers import binary_or_null, round_half_even, rounded_ratio
from motecast.operators import correlation, distributions, quantiles
from motecast.operators.autocorrelation import autocorrelation
from motecast.operators.profiling import class_balance
from motecast.operators.reshape import (
    VALUE,
    VARIABLE,
    explode_records,
    nullify_non_finite,
    to_long_format,
)
from motecast.operators.running import add_rank, add_row_number
from motecast.operators.slicing import SeriesSpec
from motecast.operators.tallies import (
    WeightedAggregates,
    preaggregate,
    preaggregate_columns,
)
from motecast.plans.features import HISTORY_SERIES
from motecast.scratch import materialize

MEASURES = (PM25, *WEATHER)
QUANTITIES = (*MEASURES, PLANT_COUNT)
CLASS_VARIABLES = (
    "vent_vitesse_ms",
    "vent_direction_deg",
    "temperature_c",
    "humidite_pct",
)
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
HIGHLIGHT_PERCENT = 20
MAX_LAG = 48
MAP_YEAR = 2024

# All stations in a single time-ordered series; null stations sort last within each timestamp.
_POOLED_SERIES = SeriesSpec([], [TIME, "no_station", STATION], ["row_id"])


def prepare_history(station_hours: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the labelled history with null."""
    return nullify_non_finite(station_hours)


class PreaggregatedHistory(NamedTuple):
    """Views of the history, pre-aggregated to the coarsest grain each group of report tables allows."""

    hours: DataFrame
    station_days: DataFrame
    period_values: DataFrame
    station_values: DataFrame
    class_values: DataFrame


def preaggregate_history(history: DataFrame) -> PreaggregatedHistory:
    """Pre-aggregate the history in two scans."""
    day = col(TIME).cast("date")
    value_key = {"_value": col(PM25)}
    # Map all days with the same month and weekday to one canonical date.
    month_start = make_date(lit(2001), month(TIME), lit(1))
    canonical_date = date_add(
        month_start, pmod(weekday(TIME) - weekday(month_start), lit(7))
    )
    station_keys = {
        name: col(name) for name in (STATION_NAME, "lat", "lon", PLANT_COUNT, LABEL)
    }
    groupings = [
        {TIME: timestamp_add("HOUR", F.hour(TIME), day.cast("timestamp_ntz"))},
        {TIME: day.cast("timestamp_ntz"), **station_keys},
        {TIME: canonical_date.cast("timestamp_ntz"), **value_key},
        {STATION_NAME: col(STATION_NAME), **value_key},
    ]
    return PreaggregatedHistory(
        *preaggregate(history, PM25, groupings),
        preaggregate_columns(history, QUANTITIES, [LABEL]),
    )


def describe_variables(history: DataFrame) -> DataFrame:
    """Return count, mean, standard deviation, min, max and quartiles of PM2.5, weather and plant count."""
    return quantiles.describe(history, QUANTITIES)


def label_balance(history: DataFrame) -> DataFrame:
    """Return row counts and proportions of the non-exceedance, exceedance and unlabelled classes."""
    return class_balance(
        history.groupBy(LABEL).agg(WeightedAggregates(history).count().alias("count")),
        LABEL,
    )


def pm25_histogram(history: DataFrame, bins: int = 30) -> DataFrame:
    """Return counts and densities of PM2.5 in equal-width bins."""
    return distributions.histograms(history, [PM25], bins=bins).drop(VARIABLE)


def pm25_density_curve(history: DataFrame) -> DataFrame:
    """Return the kernel density estimate of PM2.5."""
    return distributions.density_curves(history, [PM25]).drop(VARIABLE)


def class_histograms(
    history: DataFrame, columns: Sequence[str] = CLASS_VARIABLES
) -> DataFrame:
    """Return a histogram of each variable by exceedance label."""
    return distributions.histograms(_filter_labelled(history), columns, [LABEL])


def class_density_curves(
    history: DataFrame, columns: Sequence[str] = CLASS_VARIABLES
) -> DataFrame:
    """Return a kernel density estimate of each variable by exceedance label."""
    return distributions.density_curves(_filter_labelled(history), columns, [LABEL])


def box_stats_by_period(history: DataFrame) -> DataFrame:
    """Compute PM2.5 box plot statistics overall, per calendar month and per weekday in one scan."""
    periods = {"all": lit(0), "month": month(TIME), "weekday": weekday(TIME)}
    scopes = explode_records(
        {"scope": lit(scope), "period": period} for scope, period in periods.items()
    )
    return quantiles.box_stats(
        history.select("*", scopes).dropna(subset="period"), PM25, ["scope", "period"]
    )


def box_stats_by_station(history: DataFrame) -> DataFrame:
    """Compute PM2.5 box plot statistics for each station name."""
    return quantiles.box_stats(_filter_with_station_name(history), PM25, [STATION_NAME])


def station_outlier_readings(history: DataFrame) -> DataFrame:
    """Return the readings outside the whiskers of ``box_stats_by_station``."""
    readings = _filter_with_station_name(history).select(
        "row_id", STATION_NAME, TIME, PM25
    )
    return quantiles.outliers(readings, PM25, [STATION_NAME])


def monthly_stats(history: DataFrame) -> DataFrame:
    """Return mean, standard deviation, min and max of PM2.5 per calendar month, across all years."""
    weighted = WeightedAggregates(history)
    agg_funcs = {
        "mean": weighted.mean,
        "std": weighted.deviation,
        "min_value": weighted.least,
        "max_value": weighted.greatest,
    }
    return (
        _filter_with_time_and_value(history)
        .groupBy(month(TIME).alias("mois"))
        .agg(
            *(
                round_half_even(agg_func(PM25), 2).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )
        .select(
            "mois",
            lookup_name(col("mois"), MONTH_NAMES).alias("month_name"),
            *agg_funcs,
        )
    )


def seasonal_means(history: DataFrame) -> DataFrame:
    """Return mean PM2.5 per season."""
    weighted = WeightedAggregates(history)
    return (
        _filter_with_time_and_value(history)
        .groupBy(season_number(col(TIME)).alias("season_no"))
        .agg(
            round_half_even(weighted.mean(PM25), 2).alias("mean"),
            weighted.count().alias("n"),
        )
        .select(lookup_name(col("season_no"), SEASON_NAMES).alias("saison"), "*")
    )


def weekday_stats(history: DataFrame) -> DataFrame:
    """Return mean, standard deviation and count of PM2.5 per weekday."""
    weighted = WeightedAggregates(history)
    return _aggregate_by_weekday(
        _filter_with_time_and_value(history).withColumn("jour_semaine", weekday(TIME)),
        round_half_even(weighted.mean(PM25), 2).alias("mean"),
        round_half_even(weighted.deviation(PM25), 2).alias("std"),
        weighted.count().alias("n"),
    )


def diurnal_cycle(history: DataFrame) -> DataFrame:
    """Return mean PM2.5 per hour of day, with a rush hour flag."""
    weighted = WeightedAggregates(history)
    return (
        _filter_with_time_and_value(history)
        .groupBy(F.hour(TIME).alias("heure"))
        .agg(weighted.mean(PM25).alias("mean"), weighted.count().alias("n"))
        .withColumn("is_rush_hour", col("heure").isin(*RUSH_HOURS))
    )


def weekday_hour_matrix(history: DataFrame) -> DataFrame:
    """Pivot mean PM2.5 to one row per weekday, with hour columns ``h00`` to ``h23``."""
    hourly_means = (
        _filter_with_time_and_value(history)
        .groupBy(weekday(TIME).alias("jour_semaine"), F.hour(TIME).alias("heure"))
        .agg(WeightedAggregates(history).mean(PM25).alias("mean"))
    )
    hour_columns = (
        expr(f"max(mean) FILTER (WHERE heure = {hour}) AS h{hour:02d}")
        for hour in range(24)
    )
    return _aggregate_by_weekday(hourly_means, *hour_columns)


def ordered_series(history: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Number all timestamped readings in global time order and flag those above the threshold."""
    numbered = add_row_number(_to_pooled_series(history), _POOLED_SERIES, "seq")
    exceeds_threshold = (col(PM25) > threshold).alias("above_threshold")
    return numbered.select("row_id", "seq", TIME, STATION, PM25, exceeds_threshold)


def station_comparison(history: DataFrame) -> DataFrame:
    """Rank stations by mean PM2.5, including their exceedance rate and a flag for high rates."""
    weighted = WeightedAggregates(history)
    stations = (
        _filter_with_station_name(history)
        .withColumn(LABEL, binary_or_null(col(LABEL)))
        .groupBy(STATION_NAME)
        .agg(
            weighted.mean(PM25).alias("mean"),
            weighted.deviation(PM25).alias("std"),
            weighted.count(TIME).alias("nb_obs"),
            weighted.mean(LABEL).alias("exceedance_rate"),
            rounded_ratio(100 * weighted.total(col(LABEL)), weighted.count(LABEL), 0)
            .cast("int")
            .alias("exceedance_pct"),
        )
        .withColumn("highlighted", zeroifnull("exceedance_pct") > HIGHLIGHT_PERCENT)
    )
    return add_rank(stations, round_half_even(col("mean"), 2), STATION_NAME)


def station_exceedance_counts(history: DataFrame) -> DataFrame:
    """Rank stations by the number of rows labelled as exceedances, and count the distinct days of those rows."""
    is_exceedance = col(LABEL) == 1
    stations = (
        _filter_with_station_name(history)
        .groupBy(STATION_NAME)
        .agg(
            WeightedAggregates(history)
            .count(when(is_exceedance, True))
            .alias("exceedance_rows"),
            count_distinct(when(is_exceedance, col(TIME).cast("date"))).alias(
                "exceedance_days"
            ),
        )
    )
    return add_rank(stations, col("exceedance_rows"), STATION_NAME)


def top_bottom_stations(history: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` most and least polluted stations, by mean rounded to two decimals, then name."""
    weighted = WeightedAggregates(history)
    stations = materialize(
        _filter_with_station_name(history)
        .dropna(subset=PM25)
        .groupBy(STATION_NAME)
        .agg(
            weighted.mean(PM25).alias("mean"),
            weighted.deviation(PM25).alias("std"),
            weighted.count().alias("n"),
        )
        .select(
            struct((-round_half_even(col("mean"), 2)).alias("order"), "*").alias(
                "station"
            )
        )
    )

    def rank_first_n(side: str, ascending: bool) -> DataFrame:
        selected = stations.orderBy("station", ascending=ascending).limit(count)
        ranked = posexplode(sort_array(collect_list("station"), ascending))
        return selected.select(ranked).select(
            lit(side).alias("side"), (col("pos") + 1).alias("rank"), "col.*"
        )

    return (
        rank_first_n("top", True)
        .unionByName(rank_first_n("bottom", False))
        .drop("order")
    )


def station_year_map(history: DataFrame, year: int = MAP_YEAR) -> DataFrame:
    """Return one map point per station name and location in ``year``, with the centroid of those points."""
    start, end = (expr(f"TIMESTAMP_NTZ '{y:04d}-01-01'") for y in (year, year + 1))
    weighted = WeightedAggregates(history)
    points = materialize(
        history.where((col(TIME) >= start) & (col(TIME) < end))
        .dropna(subset=[STATION_NAME, "lat", "lon"])
        .groupBy(STATION_NAME, "lat", "lon")
        .agg(
            weighted.mean(PM25).alias("mean_pm25"),
            weighted.mean(PLANT_COUNT).alias("mean_installations"),
        )
    )
    return points.withColumns(
        {f"centre_{axis}": points.agg(avg(axis)).scalar() for axis in ("lat", "lon")}
    )


def pearson_matrix(history: DataFrame) -> DataFrame:
    """Return pairwise Pearson correlations of the numeric columns, treating labels other than 0 or 1 as null."""
    return correlation.pearson_matrix(
        history.drop("row_id").withColumn(LABEL, binary_or_null(col(LABEL)))
    )


def spearman_matrix(history: DataFrame) -> DataFrame:
    """Return pairwise Spearman correlations of PM2.5 and the weather variables."""
    return correlation.spearman_matrix(history, MEASURES)


def pm25_weather_scatter(
    history: DataFrame,
    columns: Sequence[str] = WEATHER,
    correlations: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct scatter points of each variable against PM2.5, with its Spearman correlation.

    Pass a precomputed ``spearman_matrix`` as ``correlations`` if one is available.
    """
    points = (
        to_long_format(history.dropna(subset=PM25), columns, [PM25])
        .groupBy(VARIABLE, VALUE, PM25)
        .count()
    )
    if correlations is None:
        correlations = correlation.spearman(history, [(name, PM25) for name in columns])
    # Safe to broadcast: there is only one row per variable.
    pm25_correlations = broadcast(correlations.where(col("var_y") == PM25))
    return points.join(pm25_correlations, col(VARIABLE) == col("var_x")).select(
        VARIABLE,
        col(VALUE).alias("x"),
        PM25,
        col("count").alias("n_rows"),
        col("r").alias("spearman_r"),
    )


def acf_by_station(history: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Return the PM2.5 autocorrelation for each station, with its 95% confidence band."""
    lags = autocorrelation(history.dropna(subset=TIME), HISTORY_SERIES, PM25, max_lag)
    return lags.select(STATION, "lag", "n", "acf", col("acf_band").alias("band"))


def pacf_by_station(history: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Return the PM2.5 partial autocorrelation for each station with a long enough series."""
    lags = _filter_by_min_length(
        autocorrelation(history.dropna(subset=TIME), HISTORY_SERIES, PM25, max_lag),
        max_lag,
    )
    return lags.select(STATION, "lag", "n", "pacf", col("pacf_band").alias("band"))


def pooled_autocorrelation(history: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Return the ACF and PACF of all stations interleaved in one series. Lags count rows, not hours."""
    return _filter_by_min_length(
        autocorrelation(_to_pooled_series(history), _POOLED_SERIES, PM25, max_lag),
        max_lag,
    )


def ordered_series_autocorrelation(
    series: DataFrame, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the same result as ``pooled_autocorrelation`` from the output of ``ordered_series``."""
    return _filter_by_min_length(
        autocorrelation(series, SeriesSpec([], ["seq"]), PM25, max_lag), max_lag
    )


def _filter_labelled(history: DataFrame) -> DataFrame:
    return history.where(col(LABEL).isin(0, 1))


def _filter_with_station_name(history: DataFrame) -> DataFrame:
    return history.where(col(STATION_NAME).isNotNull())


def _filter_with_time_and_value(history: DataFrame) -> DataFrame:
    return history.where(col(TIME).isNotNull() & col(PM25).isNotNull())


def _to_pooled_series(history: DataFrame) -> DataFrame:
    timestamped = history.where(col(TIME).isNotNull())
    return timestamped.select(
        "row_id", TIME, STATION, PM25, col(STATION).isNull().alias("no_station")
    )


def _aggregate_by_weekday(df: DataFrame, *aggregations: Column) -> DataFrame:
    day_name = lookup_name(col("jour_semaine"), DAY_NAMES, first=0).alias("day_name")
    return df.groupBy("jour_semaine").agg(day_name, *aggregations)


def _filter_by_min_length(lags: DataFrame, max_lag: int) -> DataFrame:
    """Keep only series long enough for every lag to be less than half the series length."""
    return lags.where(col("n") >= 2 * (max_lag + 1))
