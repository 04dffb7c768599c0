"""Tests that incremental and streaming jobs match a single batch run over all the data."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from motecast.domain import PM25, STATION, TIME, WEATHER
from motecast.jobs import incremental, storage
from motecast.plans.cleaning import clean_readings
from motecast.plans.deliveries import split_into_batches
from motecast.plans.periods import PARTITION, QUARTER, PartitionLayout
from motecast.plans.weather import JOIN_KEY
from motecast.queries.statements import build_statement
from motecast.queries.surroundings import nearest_weather_station
from motecast.sources.filesystem import Folder
from motecast.sources.store import Store
from motecast.sources.tables import SCHEMAS, table_path
from motecast.streaming import enrichment, forecasts, readings
from motecast.streaming.runner import read_parquet_stream
from tests import builders
from tests.builders import (
    create_input_df,
    append_input_file,
    make_reading,
    settings,
    stopped_at,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql
from tests.plans import executed

QUARTER_HOURS = 2200


def create_clean_readings_df(spark, records):
    return clean_readings(create_input_df(spark, "air_readings", records))


def read_input_stream(spark, data_dir, table):
    return read_parquet_stream(
        spark, table_path(str(data_dir), table), SCHEMAS[table], files_per_batch=1
    )


def uncommit_last_batch(store):
    """Delete the last checkpoint commit to simulate a crash just after the store's last commit."""
    commits_dir = Path(store.location.removeprefix("file:")) / "_checkpoint" / "commits"
    batch_id = store.progress["batch"]
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def test_archive_quarantines_rows_with_invalid_timestamps(spark, store):
    records = [
        make_reading(1, "FR04A", 0, 1),
        make_reading(2, "FR04A", None, 1),
        make_reading(3, "FR04A", 20_000, 1),
    ]
    raw_df = create_input_df(
        spark, "air_readings", [*records, make_reading(4, "fr04", 0, 1)]
    )
    for _ in range(2):
        storage.store_readings_by_quarter(raw_df, store)
    assert collect_sorted_tuples(store.read("readings"), "line_id", *QUARTER) == [
        (1, 2024, 1)
    ]
    assert collect_sorted_tuples(
        store.read("set_aside"), "line_id", "date_de_debut"
    ) == [(2, "n/d"), (3, "2026/07/10 08:00:00")]


def test_upserts_are_order_independent_idempotent_and_crash_safe(spark, store):
    revised = [
        make_reading(5, "A", 0, None),
        make_reading(6, "A", QUARTER_HOURS, 7),
        make_reading(7, None, 0, 1),
    ]
    original = [
        make_reading(1, "A", 0, 3),
        make_reading(2, "A", 0.5, 4),
        make_reading(3, "A", 0.5, 5),
    ]
    incremental.upsert_readings(
        create_clean_readings_df(spark, revised), store, "revised"
    )
    with stopped_at(Folder, "create_text"):
        incremental.upsert_readings(
            create_clean_readings_df(spark, original), store, "original"
        )
    reopened_store = Store(spark, store.location)
    assert reopened_store.read("current").count() == 2
    for batch_name, records in [
        ("revised", revised),
        ("original", original),
        ("original again", original),
    ]:
        incremental.upsert_readings(
            create_clean_readings_df(spark, records), reopened_store, batch_name
        )
    current_rows = collect_sorted_tuples(
        reopened_store.read("current"), "line_id", "first_line_id", "pm25_brute"
    )
    assert current_rows == [(3, 2, 5), (5, 1, None), (6, 6, 7)]
    assert collect_sorted_tuples(reopened_store.read("set_aside"), "line_id") == [(7,)]


def test_store_rejects_partition_layout_change(spark, store):
    readings_df = create_clean_readings_df(
        spark, [make_reading(1, "A", 0, 3), make_reading(2, "A", 24, 4)]
    )
    incremental.upsert_readings(readings_df, store, "first", PartitionLayout("day", 1))
    assert [folder[-19:] for folder in store.folders("current")] == [
        "2024-03-29/bucket=0",
        "2024-03-30/bucket=0",
    ]
    with pytest.raises(ValueError, match="written with layout"):
        incremental.upsert_readings(
            readings_df,
            Store(spark, store.location),
            "second",
            PartitionLayout("month", 1),
        )


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (incremental.upsert_readings, "current"),
        (incremental.refresh_features, "features"),
    ],
)
def test_late_row_scans_and_rewrites_only_its_bucket(spark, store, merge, table):
    initial_records = [
        make_reading(line_id, f"S{line_id % 40}", line_id // 40, 1)
        for line_id in range(400)
    ]
    merge(create_clean_readings_df(spark, initial_records), store, "first")
    initial_partitions = set(store.folders(table))
    with executed(spark) as execution:
        merge(
            create_clean_readings_df(spark, [make_reading(999, "S7", 3.5, 2)]),
            store,
            "late",
        )
    [rewritten_partition] = initial_partitions - set(store.folders(table))
    assert (
        len(initial_partitions) == PartitionLayout().buckets
        and store.read(table).count() == 401
    )
    assert (
        execution.rows_scanned(rewritten_partition.rpartition("/")[0])
        == execution.rows_scanned(rewritten_partition)
        != []
    )


def test_sparse_ids_split_into_two_batches_with_valid_rows(spark):
    records = [
        *(make_reading(line_id, "A", line_id, 1) for line_id in range(100)),
        make_reading(1000, None, 0, 1),
    ]
    assert [
        batch_df.count()
        for batch_df in split_into_batches(
            create_clean_readings_df(spark, records), 2
        ).values()
    ] == [50, 51]


def test_weather_join_spreads_skewed_hour_across_partitions(
    spark, tiny_slices, no_broadcast
):
    def create_skewed_df(id_col, row_count, *columns):
        return (
            spark.range(row_count)
            .toDF(id_col)
            .withColumns(dict.fromkeys([*JOIN_KEY, *columns], col(id_col) * 0))
        )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = enrichment.join_readings_with_weather(
            create_skewed_df("line_id", 3000, STATION, TIME, PM25),
            create_skewed_df("weather_line_id", 1, *WEATHER),
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1000


def test_feature_refresh_rewrites_only_affected_partitions_across_quarters(
    spark, store, tmp_path
):
    rng = random.Random(1)
    sparse_records = [
        make_reading(n, "A", n * QUARTER_HOURS / 25, rng.randint(0, 26))
        for n in range(400)
    ]
    late_records = [
        make_reading(1000, "A", 7.5 * QUARTER_HOURS, 99),
        make_reading(1001, "B", 7.5 * QUARTER_HOURS, 1),
    ]
    incremental.refresh_features(
        create_clean_readings_df(spark, sparse_records),
        store,
        "first",
        PartitionLayout("quarter", 1),
    )
    initial_partitions = set(store.folders("features"))
    for batch_name in ("late", "late again"):
        incremental.refresh_features(
            create_clean_readings_df(spark, late_records),
            store,
            batch_name,
            PartitionLayout("quarter", 1),
        )
    append_input_file(tmp_path, "air_readings", sparse_records + late_records)
    expected = run_sql(build_statement("refresh_features_incrementally"), str(tmp_path))
    assert_same_rows(store.read("features").drop(*PARTITION), expected)
    assert len(initial_partitions - set(store.folders("features"))) == 5


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (readings.ingest_readings, "readings", "stream_ingest_readings"),
        (readings.track_daily_exceedances, "days", "stream_daily_exceedances"),
        (readings.track_station_features, "current", "stream_station_features"),
        (
            forecasts.track_forecast_metrics,
            "monthly_metrics",
            "stream_forecast_metrics",
        ),
    ],
)
def test_streams_recover_from_crashes_before_and_after_commit(
    spark, store, tmp_path, job, table, query
):
    is_forecast_job = job is forecasts.track_forecast_metrics
    source = "forecast_log" if is_forecast_job else "air_readings"
    records = (
        builders.make_edge_case_forecasts()
        if is_forecast_job
        else builders.make_edge_case_readings()
    )

    def run_stream():
        reopened_store = Store(spark, store.location)
        job(
            read_input_stream(spark, tmp_path, source), reopened_store
        ).awaitTermination()
        return reopened_store

    append_input_file(tmp_path, source, records[::2])
    uncommit_last_batch(run_stream())
    append_input_file(tmp_path, source, records[1::2])
    with stopped_at(Folder, "create_text"):
        run_stream()
    expected = run_sql(build_statement(query), str(tmp_path))
    assert_same_rows(run_stream().read(table).select(expected.column_names), expected)


def test_ingestion_quarantines_null_timestamps_and_accepts_old_files(
    spark, store, tmp_path
):
    append_input_file(
        tmp_path,
        "air_readings",
        [make_reading(1, "FR04A", None, 1), make_reading(2, "FR05A", None, 1)],
    )
    readings.ingest_readings(
        read_input_stream(spark, tmp_path, "air_readings"), store
    ).awaitTermination()
    assert store.read("readings").isEmpty()
    os.utime(
        append_input_file(tmp_path, "air_readings", [make_reading(3, "FR04A", 0, 1)]),
        (1e9, 1e9),
    )
    streaming_query = readings.ingest_readings(
        read_input_stream(spark, tmp_path, "air_readings"), store, every="1 second"
    )
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert collect_sorted_tuples(store.read("readings"), "line_id") == [(3,)]
    assert collect_sorted_tuples(
        store.read("set_aside"), "line_id", "datetime_debut"
    ) == [(1, None)]
    with pytest.raises(ValueError, match="use a new location"):
        readings.track_station_features(
            read_input_stream(spark, tmp_path, "air_readings"), store
        )


def test_readings_join_weather_regardless_of_arrival_order(spark, store, tmp_path):
    full_data_dir = builders.write_edge_case_tables(tmp_path / "whole")
    nearest_station_df = nearest_weather_station(spark, full_data_dir)
    air_records = builders.make_edge_case_readings()
    weather_records = builders.make_edge_case_weather()
    batches = [
        {"air_readings": air_records[::2], "weather_hours": weather_records[::2]},
        {"weather_hours": weather_records[1::2]},
        {"air_readings": air_records[1::2]},
    ]
    for batch in batches:
        for table, records in batch.items():
            append_input_file(tmp_path, table, records)
        streams = read_input_stream(spark, tmp_path, "air_readings"), read_input_stream(
            spark, tmp_path, "weather_hours"
        )
        enrichment.enrich_with_weather(
            *streams, nearest_station_df, store
        ).awaitTermination()
        uncommit_last_batch(store)
    assert_same_rows(
        store.read("pairs"),
        run_sql(build_statement("stream_weather_enrichment"), full_data_dir),
    )
