"""Build the consolidated dataset: readings with weather, industry, calendar and lag features, and the label."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    year,
)

from motecast.concurrency import run_concurrently
from motecast.domain import (
    LABEL,
    LAG_FEATURES,
    PLANT_COUNT,
    PM25,
    STATION,
    STATION_NAME,
    THRESHOLD,
    TIME,
    WEATHER,
)
from motecast.functions.calendar import calendar_columns
from motecast.functions.numbers import rounded_ratio, sum_or_zero
from motecast.operators.gaps import (
    DEFAULT_LIMIT,
    fill_with_medians,
    imputation_steps,
    interpolate,
)
from motecast.operators.reshape import alias_columns
from motecast.operators.running import add_row_number
from motecast.operators.runs import compute_by_slice
from motecast.operators.slicing import SeriesSpec, Slices
from motecast.operators.spatial import DISTANCE
from motecast.operators.windows import (
    add_row_features,
    feature_steps,
    required_window_extent,
)
from motecast.plans.cleaning import filter_with_station_and_time
from motecast.plans.features import HORIZONS, label_feature, lag_features
from motecast.plans.industry import RADIUS_KM, industrial_density
from motecast.plans.stations import (
    MIN_WEATHER_VALUES,
    air_stations,
    complete_weather_stations,
    map_to_weather,
)
from motecast.plans.weather import ROW_IDS, WeatherMapping, add_weather
from motecast.scratch import materialize, materialize_columns, materialize_with_metrics
from motecast.sources.tables import column_types

IMPUTED_COLUMNS = (PM25, *WEATHER)

_DESCRIPTIVE_COLUMNS = (
    TIME,
    STATION,
    STATION_NAME,
    "type_station",
    "lat",
    "lon",
    DISTANCE,
)
_SERIES = SeriesSpec([STATION], [TIME], ROW_IDS)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatasetSettings:
    """Configuration for building the dataset. See ``plans.features`` for the two horizons."""

    horizon: str = "forward"
    threshold: float = THRESHOLD
    radius_km: float = RADIUS_KM
    min_weather_values: int = MIN_WEATHER_VALUES
    fill_limit: int = DEFAULT_LIMIT

    def __post_init__(self) -> None:
        if self.horizon not in HORIZONS:
            raise ValueError(
                f"horizon must be one of {list(HORIZONS)}, not {self.horizon!r}."
            )
        for name in ("threshold", "radius_km", "min_weather_values", "fill_limit"):
            if not getattr(self, name) >= 0:
                raise ValueError(f"{name} must not be negative.")


def enrich(
    readings: DataFrame,
    weather: DataFrame,
    emissions: DataFrame,
    settings: DatasetSettings,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join the cleaned sources without imputing nulls. ``keep`` lists extra columns to retain from ``readings``."""

    def get_weather_stations() -> DataFrame:
        complete = complete_weather_stations(weather, settings.min_weather_values)
        complete, metrics = materialize_with_metrics(complete, count=count("*"))
        if not metrics["count"]:
            _log.warning(
                "No weather station has %d values of each variable.",
                settings.min_weather_values,
            )
        return complete

    def get_station_coordinates() -> DataFrame:
        return materialize(air_stations(readings).select(STATION, "lat", "lon"))

    def count_plants_by_year() -> DataFrame:
        density = industrial_density(stations, emissions, settings.radius_km)
        by_year = map_from_entries(collect_list(struct("annee", PLANT_COUNT)))
        return density.groupBy(STATION).agg(by_year.alias("plants_by_year"))

    spark = readings.sparkSession
    stations, weather_stations = run_concurrently(
        spark, [get_station_coordinates, get_weather_stations]
    )
    # Combine all station attributes into one lookup table so the readings are joined to it only once.
    plants, nearest = run_concurrently(
        spark,
        [count_plants_by_year, lambda: map_to_weather(stations, weather_stations)],
    )
    mapping = WeatherMapping(nearest.join(plants, STATION, "left"))
    plant_count = try_element_at("plants_by_year", year(TIME)).alias(PLANT_COUNT)
    return add_weather(filter_with_station_and_time(readings), weather, mapping).select(
        *ROW_IDS, *keep, *_DESCRIPTIVE_COLUMNS, *IMPUTED_COLUMNS, plant_count
    )


def impute_and_label(
    enriched: DataFrame, settings: DatasetSettings, number_as: str | None = None
) -> DataFrame:
    """Impute nulls in the output of ``enrich``, add the features and label, and drop unlabelled rows.

    The label uses measured values only, while the lags use imputed values. The plant count is 0 for years
    without a register. Unlabelled rows are dropped last, since dropping them earlier would shift every lag
    and the per-series row number in the ``number_as`` column. ``enriched`` is scanned several times.
    """
    features = {
        **lag_features(),
        LABEL: label_feature(settings.horizon, "unfilled", settings.threshold),
    }

    def impute_and_add_features(df: DataFrame, slices: Slices) -> DataFrame:
        df = add_row_number(df, slices, number_as) if number_as else df
        df = df.withColumn("unfilled", col(PM25))
        if not slices.cut_count:
            steps = imputation_steps(
                IMPUTED_COLUMNS, settings.fill_limit
            ) | feature_steps(df, _SERIES, features)
            return compute_by_slice(df, slices, steps)
        interpolated = interpolate(df, slices, IMPUTED_COLUMNS, settings.fill_limit)
        return add_row_features(
            fill_with_medians(interpolated, slices, IMPUTED_COLUMNS),
            slices,
            features,
            in_memory=True,
        )

    calendar = alias_columns(calendar_columns(col(TIME)))
    return (
        _SERIES.sliced(enriched, *required_window_extent(features), in_memory=True)
        .apply_separately(enriched, impute_and_add_features)
        .select(
            *filter(None, [number_as]),
            *enriched.columns,
            *calendar,
            *LAG_FEATURES,
            LABEL,
        )
        .fillna(0, PLANT_COUNT)
        .where(col(LABEL).isNotNull())
    )


def count_nulls_by_stage(enriched: DataFrame, settings: DatasetSettings) -> DataFrame:
    """Count the nulls in every dataset column after each step of ``impute_and_label``.

    A single pass builds a null bitmask, with one bit per version of each column, and counts the rows per mask.
    """
    unfilled = {
        name: f"unfilled_{name}"
        for name in (*IMPUTED_COLUMNS, *LAG_FEATURES, PLANT_COUNT)
    }
    interpolated = {name: f"interpolated_{name}" for name in IMPUTED_COLUMNS}
    # For each stage, map the final column names to their intermediate versions.
    stages = {
        "unfilled": unfilled,
        "interpolated": unfilled | interpolated,
        "median_filled": {
            name: unfilled[name] for name in (*LAG_FEATURES, PLANT_COUNT)
        },
        "lags_rebuilt": {},
        "final": {},
    }
    features = {
        **{
            unfilled[name]: feature
            for name, feature in lag_features(unfilled[PM25]).items()
        },
        **lag_features(),
        LABEL: label_feature(settings.horizon, unfilled[PM25], settings.threshold),
    }

    calendar = calendar_columns(col(TIME))
    computed_columns = [*IMPUTED_COLUMNS, PLANT_COUNT, *calendar, *LAG_FEATURES, LABEL]
    columns = [*_DESCRIPTIVE_COLUMNS, *computed_columns]
    bits = {
        name: bit
        for bit, name in enumerate(
            [*columns, *unfilled.values(), *interpolated.values()]
        )
    }

    def build_null_mask(names: Sequence[str], aliases: Mapping[str, str]) -> Column:
        return expr(
            " + ".join(
                f"nvl2({name}, 0L, {1 << bits[aliases.get(name, name)]}L)"
                for name in names
            )
        )

    def impute_and_track_nulls(df: DataFrame, slices: Slices) -> DataFrame:
        df = interpolate(
            df.withColumn(unfilled[PM25], col(PM25)),
            slices,
            IMPUTED_COLUMNS,
            settings.fill_limit,
        )
        df = df.withColumn(
            "nulls", col("nulls") + build_null_mask(IMPUTED_COLUMNS, interpolated)
        )
        return add_row_features(
            fill_with_medians(df, slices, IMPUTED_COLUMNS), slices, features
        )

    initial_mask = build_null_mask(
        [*_DESCRIPTIVE_COLUMNS, *IMPUTED_COLUMNS, PLANT_COUNT], unfilled
    ).alias("nulls")
    final_mask = (
        col("nulls")
        + build_null_mask(
            [*computed_columns, *(unfilled[name] for name in LAG_FEATURES)], {}
        )
    ).alias("nulls")
    projected = enriched.select(
        *ROW_IDS, STATION, TIME, *IMPUTED_COLUMNS, PLANT_COUNT, initial_mask
    )
    imputed = _SERIES.sliced(
        projected, *required_window_extent(features)
    ).apply_separately(projected, impute_and_track_nulls)
    mask_counts = (
        imputed.withColumns(calendar).fillna(0, PLANT_COUNT).groupBy(final_mask).count()
    )

    def is_null(bit: Column | int) -> Column:
        return bit_get("nulls", lit(bit)) == 1

    structs_sql = ", ".join(
        f"struct({stage_no} AS stage_no, '{stage}' AS stage, '{name}' AS column_name, {bits[aliases.get(name, name)]} AS bit)"
        for stage_no, (stage, aliases) in enumerate(stages.items(), 1)
        for name in columns
    )
    row_count = when((col("stage") != "final") | ~is_null(bits[LABEL]), col("count"))
    return (
        # A zero-count placeholder keeps every (stage, column) pair in the result when the dataset is empty.
        mask_counts.union(enriched.sparkSession.sql("VALUES (0L, 0L)"))
        .select("*", expr(f"inline(array({structs_sql}))"))
        .groupBy("stage_no", "stage", "column_name")
        .agg(
            sum_or_zero(row_count).alias("n_rows"),
            sum_or_zero(when(is_null(col("bit")), row_count)).alias("missing"),
        )
        .withColumn("percent", rounded_ratio(100 * col("missing"), col("n_rows"), 1))
    )


def as_history(dataset: DataFrame) -> DataFrame:
    """Convert a consolidated dataset to the labelled history schema used by the report."""
    numbered = add_row_number(dataset, SeriesSpec([], ROW_IDS), "row_id")
    return materialize_columns(numbered.select(*column_types("station_hours")))
