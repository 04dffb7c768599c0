"""Resource usage tests for expensive jobs: comparisons, shuffle volume and rows per task."""

from pyspark.sql.functions import col, explode, lit, when

from motecast.domain import STATION_NAME, WEATHER_STATION
from motecast.jobs import storage
from motecast.operators.gaps import interpolate
from motecast.operators.joins import BROADCAST_BYTES_SETTING
from motecast.operators.slicing import MIN_SLICE_ROWS_SETTING, SeriesSpec
from motecast.plans import dataset
from motecast.plans.quality import audit_readings
from motecast.plans.weather import HOUR_NUMBER
from motecast.queries.datasets import consolidation_missing_values
from motecast.streaming.enrichment import prefilter_by_station_hour
from tests.builders import (
    create_input_df,
    make_reading,
    settings,
    collect_sorted_tuples,
    write_edge_case_tables,
)
from tests.plans import executed


def test_short_series_are_separated_without_slice_boundary_lookup(
    spark, tiny_slices, capsys
):
    df = spark.range(205).withColumn(
        "key", when(col("id") < 5, "short").when(col("id") < 105, "long")
    )
    slices = SeriesSpec(["key"], ["id"]).sliced(df)
    flagged_df = slices.apply_separately(
        df,
        lambda subset_df, slicing: subset_df.withColumn(
            "is_cut", lit(slicing.cut_count > 0)
        ),
    )
    flagged_df.explain()
    assert "Subquery" not in capsys.readouterr().out
    counts_df = flagged_df.fillna("").groupBy("key", "is_cut").count()
    assert collect_sorted_tuples(counts_df) == [
        ("", True, 100),
        ("long", True, 100),
        ("short", False, 5),
    ]


def test_audit_bounds_rows_per_task_with_skewed_timestamps(spark, monkeypatch):
    monkeypatch.setattr("motecast.operators.slicing.TASK_ROWS", 200)
    raw_df = create_input_df(
        spark,
        "air_readings",
        [make_reading(n, "A", n if n < 2000 else 0, 1) for n in range(4000)],
    )
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "50"}), executed(spark) as execution:
        assert collect_sorted_tuples(audit_readings(raw_df)) == [
            ("A", 4000, 0, 0, 0, 0, 4000, 2000, 2000)
        ]
    shuffle_metrics = (
        event["Task Metrics"]["Shuffle Read Metrics"]
        for event in execution.of_kind("TaskEnd")
    )
    # Ignore the largest task: at this size, the slice boundary sample contains every row and one task sorts it.
    assert (
        sorted(metrics["Total Records Read"] for metrics in shuffle_metrics)[-2] < 1000
    )


def test_prefilter_handles_many_hours_within_small_broadcast_limit(spark):
    hours_df = spark.range(-500, 1500).toDF(HOUR_NUMBER)
    stored_df = hours_df.withColumn(WEATHER_STATION, explode(lit(["A", "B"])))
    incoming_df = stored_df.where(
        (col(WEATHER_STATION) == "A") & (col(HOUR_NUMBER) % 3 == 0)
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        assert collect_sorted_tuples(
            prefilter_by_station_hour(stored_df, incoming_df.union(incoming_df))
        ) == collect_sorted_tuples(incoming_df)
    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        assert prefilter_by_station_hour(stored_df, incoming_df) is stored_df


def test_archive_is_written_without_sort_or_shuffle(spark, store):
    records = [make_reading(n, "FR04A", 500 * (n - 60), 1) for n in range(100)]
    with executed(spark) as execution:
        storage.store_readings_by_quarter(
            create_input_df(spark, "air_readings", records), store
        )
    assert not {"Sort", "Exchange"} & {node["nodeName"] for node in execution.nodes()}
    assert storage.quarter_summary(store.read("readings")).count() == 20
    assert store.read("readings").count() + store.read("set_aside").count() == 100
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_missing_value_counts_prune_station_metadata_before_interpolation(
    spark, tmp_path, monkeypatch
):
    input_columns = []

    def interpolate_spy(df, *args):
        input_columns.extend(df.columns)
        return interpolate(df, *args)

    monkeypatch.setattr(dataset, "interpolate", interpolate_spy)
    assert (
        consolidation_missing_values(spark, write_edge_case_tables(tmp_path)).count()
        == 130
    )
    assert input_columns and not {STATION_NAME, "type_station", "lat", "lon"} & set(
        input_columns
    )
