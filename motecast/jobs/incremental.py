"""Incremental jobs that merge deliveries of cleaned readings, which may arrive in any order.

Each merge rewrites only the affected partitions and is committed atomically with its delivery name.
If a run is interrupted, the last committed table remains readable, and replaying all deliveries
resumes from the first uncommitted one.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from motecast.domain import PM25, STATION, TIME
from motecast.plans.deliveries import merge_features, merge_revisions, series_lengths
from motecast.plans.features import select_series_rows
from motecast.plans.periods import PARTITION, PartitionLayout
from motecast.scratch import materialize_columns
from motecast.sources.store import Store


def upsert_readings(
    readings: DataFrame,
    store: Store,
    delivery: str,
    layout: PartitionLayout = PartitionLayout(),
) -> None:
    """Upsert readings into ``current``; quarantine rows with a null station or timestamp in ``set_aside``."""
    store.fix_setting("layout", str(layout))
    progress_key = f"upsert {delivery}"
    if progress_key in store.progress:
        return
    incoming = materialize_columns(readings.select(STATION, TIME, "line_id", PM25))
    has_valid_key = col(STATION).isNotNull() & col(TIME).isNotNull()
    read_partitions = functools.partial(store.get_partitions, "current")
    merged = merge_revisions(
        layout.place(incoming.where(has_valid_key), col(TIME)), read_partitions
    )
    with store.commit({progress_key: True}) as commit:
        commit.replace_partitions("current", merged, PARTITION)
        commit.append("set_aside", incoming.where(~has_valid_key))


def refresh_features(
    readings: DataFrame,
    store: Store,
    delivery: str,
    layout: PartitionLayout = PartitionLayout(),
) -> None:
    """Merge readings into ``features`` and recompute the affected lag features and forward-looking labels."""
    store.fix_setting("layout", str(layout))
    progress_key = f"refresh {delivery}"
    if progress_key in store.progress:
        return
    incoming = materialize_columns(
        layout.place(select_series_rows(readings), col(TIME))
    )
    merged = merge_features(
        incoming,
        functools.partial(store.get_partitions, "features"),
        store.get("series_lengths"),
    )
    with store.commit({progress_key: True}) as commit:
        written = commit.replace_partitions("features", merged, PARTITION)
        commit.replace_partitions("series_lengths", series_lengths(written), PARTITION)
