"""Streaming jobs that process raw readings."""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.streaming import StreamingQuery

from motecast.domain import PM25, STATION, STATION_NAME, TIME
from motecast.operators.windows import required_window_extent
from motecast.plans.cleaning import clean_readings, filter_to_region
from motecast.plans.deliveries import aggregate_daily, merge_daily_aggregates
from motecast.plans.features import lag_features, select_series_rows
from motecast.plans.periods import PARTITION, QUARTER, PartitionLayout, with_quarter
from motecast.scratch import materialize
from motecast.sources.store import Commit, Store
from motecast.streaming.runner import start


def ingest_readings(
    raw: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the region's cleaned rows to ``readings`` by quarter; quarantine null timestamps in ``set_aside``."""
    cleaned_df = clean_readings(filter_to_region(raw)).select(
        "line_id", TIME, STATION, STATION_NAME, PM25
    )

    def append_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append_or_set_aside("readings", "set_aside", batch_df, QUARTER)

    return start(with_quarter(cleaned_df, TIME), store, append_batch, every)


def track_daily_exceedances(
    raw: DataFrame,
    store: Store,
    every: str | None = None,
    layout: PartitionLayout = PartitionLayout(),
) -> StreamingQuery:
    """Maintain daily aggregates per station in ``days``, updating them when late rows arrive."""
    store.fix_setting("layout", str(layout))

    def upsert_aggregates(batch_df: DataFrame, commit: Commit) -> None:
        updates_df = materialize(layout.place(aggregate_daily(batch_df), col("day")))
        get_stored_partitions = functools.partial(store.get_partitions, "days")
        commit.replace_partitions(
            "days", merge_daily_aggregates(updates_df, get_stored_partitions), PARTITION
        )

    return start(
        clean_readings(raw).select(STATION, TIME, PM25), store, upsert_aggregates, every
    )


def track_station_features(
    raw: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``current`` with each station's latest reading, lag features and rolling means.

    The ``tails`` state table retains only as many recent rows per station as the feature windows need.
    An evicted row can never re-enter those windows, so late data requires no older history.
    """
    features = lag_features()
    lookback_rows, _ = required_window_extent(features)
    station_window = Window.partitionBy(STATION).orderBy(TIME, "line_id")
    recency_rank = row_number().over(
        Window.partitionBy(STATION).orderBy(desc(TIME), desc("line_id"))
    )

    def update_features(batch_df: DataFrame, commit: Commit) -> None:
        if "tails" in store.tables:
            batch_df = batch_df.unionByName(store.read("tails").drop("age"))
        # Spark also applies the ``row_number`` limit before the shuffle, so a skewed station cannot overload a task.
        state_df = commit.replace(
            "tails",
            batch_df.withColumn("age", recency_rank).where(
                col("age") <= lookback_rows + 1
            ),
        )
        features_df = state_df.withColumns(
            {name: feature.over(station_window) for name, feature in features.items()}
        )
        latest_df = features_df.where(col("age") == 1).select(
            STATION, "line_id", TIME, PM25, *features
        )
        commit.replace("current", latest_df)

    return start(select_series_rows(clean_readings(raw)), store, update_features, every)
