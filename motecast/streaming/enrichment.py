"""Stream-stream join of readings and weather observations, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, shiftright, struct
from pyspark.sql.streaming import StreamingQuery

from motecast.concurrency import run_concurrently
from motecast.domain import PM25, STATION, TIME, WEATHER, WEATHER_STATION
from motecast.functions.calendar import from_epoch_hour
from motecast.operators.joins import Lookup, salted_join
from motecast.operators.reshape import union_all
from motecast.plans.cleaning import clean_readings, clean_weather
from motecast.plans.features import select_series_rows
from motecast.plans.periods import PARTITION, PartitionLayout, build_partition_filter
from motecast.plans.weather import (
    HOUR_NUMBER,
    JOIN_KEY,
    OBSERVATION_COLUMNS,
    ROW_IDS,
    WeatherMapping,
)
from motecast.scratch import materialize_columns
from motecast.sources.store import Commit, Store
from motecast.streaming.runner import start


def enrich_with_weather(
    raw_readings: DataFrame,
    raw_weather: DataFrame,
    nearest_stations: DataFrame,
    store: Store,
    every: str | None = None,
    layout: PartitionLayout = PartitionLayout(),
) -> StreamingQuery:
    """Join each reading to all observations for its weather station and hour, and append to ``pairs``.

    Join state is stored in ``readings`` and ``weather``. A pair is written by the micro-batch containing its
    later-arriving row, which reads only the matching partitions of the other side; see ``prefilter_by_station_hour``.
    The first run persists ``nearest_stations`` as ``mapping``, and restarts reuse the stored mapping.
    """
    store.fix_setting("layout", str(layout))
    if "mapping" not in store.tables:
        with store.commit() as initial_commit:
            initial_commit.replace("mapping", nearest_stations)
    mapping = WeatherMapping(store.read("mapping"))

    def join_batch(batch_df: DataFrame, commit: Commit) -> None:
        def append_side(
            table: str, keyed_df: DataFrame, other_table: str
        ) -> tuple[DataFrame, list[DataFrame]]:
            """Append one join side; return its new rows and any stored candidate matches from the other side."""
            new_df = commit.append(
                table,
                layout.place(
                    keyed_df, from_epoch_hour(col(HOUR_NUMBER)), WEATHER_STATION
                ),
                PARTITION,
            )
            if other_table not in store.tables or new_df.isEmpty():
                return new_df, []
            return new_df, [
                prefilter_by_station_hour(
                    store.read(other_table).where(build_partition_filter(new_df)),
                    new_df,
                )
            ]

        batch_df = materialize_columns(batch_df)
        readings = mapping.key_readings(_extract_join_side(batch_df, "reading"))[
            0
        ].dropna(subset=WEATHER_STATION)
        weather = mapping.key_weather(_extract_join_side(batch_df, "weather"))
        (readings, stored_weather), (weather, stored_readings) = run_concurrently(
            store.spark,
            [
                lambda: append_side("readings", readings, "weather"),
                lambda: append_side("weather", weather, "readings"),
            ],
        )
        commit.append(
            "pairs",
            join_readings_with_weather(
                readings, weather, stored_readings, stored_weather
            ),
        )

    readings = select_series_rows(clean_readings(raw_readings)).select(
        struct("*").alias("reading")
    )
    weather = clean_weather(raw_weather).select(
        struct(*OBSERVATION_COLUMNS).alias("weather")
    )
    return start(union_all([readings, weather]), store, join_batch, every)


def prefilter_by_station_hour(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Drop rows whose station and hour are not in ``other_df``, if possible without shuffling ``df``.

    The hours are broadcast as bitmaps, one bit per hour. If the bitmaps are too large to broadcast, ``df``
    is returned unchanged: the downstream join drops the same rows and shuffles them only once.
    """
    hour_bucket = shiftright(HOUR_NUMBER, 6).alias("_span")
    hour_mask = expr(f"shiftleft(1L, int({HOUR_NUMBER} & 63))")
    hour_bitmaps = Lookup(
        other_df.groupBy(WEATHER_STATION, hour_bucket).agg(
            bit_or(hour_mask).alias("_hours")
        )
    )
    if not hour_bitmaps.fits_broadcast:
        return df
    joined_df = hour_bitmaps.join_to(
        df.select("*", hour_bucket), [WEATHER_STATION, "_span"]
    )
    return joined_df.where(hour_mask.bitwiseAND(col("_hours")) != 0).select(*df.columns)


def join_readings_with_weather(
    readings: DataFrame,
    weather: DataFrame,
    stored_readings: Sequence[DataFrame] = (),
    stored_weather: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join keyed readings to keyed observations, salting skewed hours across several tasks.

    Stored rows were already joined to each other, so an extra join key, ``lane``, prevents duplicate pairs:
    lane 0 joins new readings to all weather, and lane 1 joins stored readings to new weather.
    """

    def tag_with_lane(lane: int, *dfs: DataFrame) -> list[DataFrame]:
        return [df.drop(*PARTITION).withColumn("lane", lit(lane)) for df in dfs]

    left_dfs = tag_with_lane(0, readings) + tag_with_lane(1, *stored_readings)
    right_dfs = tag_with_lane(0, weather, *stored_weather)
    if stored_readings:
        right_dfs += tag_with_lane(
            1, prefilter_by_station_hour(weather, union_all(stored_readings))
        )
    joined_df = salted_join(
        union_all(left_dfs), union_all(right_dfs), [*JOIN_KEY, "lane"], "inner", ROW_IDS
    )
    return joined_df.select(*ROW_IDS, STATION, TIME, PM25, WEATHER_STATION, *WEATHER)


def _extract_join_side(batch_df: DataFrame, side: str) -> DataFrame:
    return batch_df.select(f"{side}.*").dropna(subset="line_id")
