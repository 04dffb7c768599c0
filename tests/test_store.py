"""Tests for atomic commits, lossless CSV round trips and intermediate result storage."""

import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from motecast.jobs import storage
from motecast.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_columns,
    scratch_location,
    shared_folder,
    create_local_table,
)
from motecast.sources.delimited import csv_reader
from motecast.sources.store import Store
from motecast.sources.tables import validate_schema
from tests.builders import create_input_df, collect_sorted_tuples


def test_failed_commit_leaves_store_unchanged(spark, store):
    with store.commit({"step": 1}) as commit:
        commit.replace("a", spark.range(2))
    with pytest.raises(InterruptedError), store.commit({"step": 2}) as commit:
        commit.replace("a", spark.range(5))
        commit.append("b", spark.range(5))
        raise InterruptedError
    for reader in (store, Store(spark, store.location)):
        assert (reader.tables, reader.progress, reader.read("a").count()) == (
            ["a"],
            {"step": 1},
            2,
        )
    assert len(store.superseded_folders()) == 2


def test_conflicting_commit_is_rejected(spark, store):
    stale_store = Store(spark, store.location)
    with store.commit():
        pass
    with pytest.raises(FileExistsError), stale_store.commit():
        pass


def test_replace_partitions_preserves_other_partitions(spark, store):
    versions = []
    for rows in ([(1, "old"), (2, "old")], [(2, "new"), (3, "new")], []):
        with store.commit() as commit:
            commit.replace_partitions(
                "table",
                create_local_table(spark, rows, "part int, text string"),
                ["part"],
            )
        versions.append((store.folders("table"), store.read("table")))
    assert collect_sorted_tuples(versions[-1][1]) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]
    assert collect_sorted_tuples(versions[0][1]) == [(1, "old"), (2, "old")]
    assert versions[0][0][0] in versions[-1][0]
    empty_write_path, replaced_partition_path = sorted(
        store.superseded_folders(), key=len
    )
    assert replaced_partition_path == versions[0][0][1]
    assert not any(
        folder.startswith(empty_write_path) for folder in store.folders("table")
    )


def test_csv_round_trip_is_lossless(spark, store):
    texts = [
        " padded ",
        "é e\u0301",
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        "#a",
        "null",
        "\t",
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\n"]
    timestamps = [
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 1, 1, 0, 0, 0, 123400),
        datetime(1, 1, 1),
        None,
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None]
    rows = [
        (text, timestamps[i % 4], numbers[i % 4], i)
        for i, text in enumerate([*texts, "x" * 100_000, None])
    ]
    schema = "text string, time timestamp_ntz, number double, id int"
    for _ in range(2):
        store.publish_csv(
            "export",
            create_local_table(spark, [*rows, ("", None, math.nan, -1)], schema),
        )
    assert sorted(
        collect_sorted_tuples(store.read("export")), key=lambda row: row[3]
    ) == [(None, None, None, -1), *rows]


def test_csv_reader_rejects_invalid_timestamp(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("time\n2024-02-30 00:00:00\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_reader(spark, "time timestamp_ntz").load(str(tmp_path)).collect()


def test_export_folder_contains_only_latest_version(spark, store):
    for row_count in (5, 3):
        storage.export_csv(spark.range(row_count), store)
    assert collect_sorted_tuples(
        spark.read.csv(f"{store.location}/export", header=True)
    ) == [("0",), ("1",), ("2",)]
    [previous_export_path] = store.superseded_folders()
    assert spark.read.csv(previous_export_path, header=True).count() == 5


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("motecast.sources.store._MERGED_AT_ONCE", 3)
    for row_id in range(20):
        with store.commit() as commit:
            assert (
                commit.append("table", spark.range(row_id, row_id + 1)).first().id
                == row_id
            )
        assert len(store.folders("table")) <= 5
    assert collect_sorted_tuples(Store(spark, store.location).read("table")) == [
        (row_id,) for row_id in range(20)
    ]


def test_validate_schema_reports_all_mismatches(spark):
    history_df = create_input_df(spark, "station_hours", [])
    invalid_df = history_df.drop("lat").withColumn(
        "row_id", history_df.row_id.cast("string")
    )
    with pytest.raises(
        ValueError,
        match="row_id should be bigint but is string; lat should be double but is absent",
    ):
        validate_schema(invalid_df.schema, "station_hours")


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_path = spark.conf.get(SHARED_FOLDER_SETTING)
    existing_checkpoints = set(Path(shared_path).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert len(set(Path(shared_path).glob("*/rdd-*")) - existing_checkpoints) == 1
    assert materialized_df.count() == 3
    assert shared_path in scratch_location(spark, "table")


@pytest.mark.parametrize("keep", [materialize, materialize_columns])
def test_materialized_results_survive_loss_of_cache_and_shuffle_output(spark, keep):
    random_uuid = expr("reflect('java.util.UUID', 'randomUUID')")
    materialized_df = keep(
        spark.range(20).select(random_uuid.alias("value")).repartition(3, "value")
    )
    expected = collect_sorted_tuples(materialized_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_tuples(materialized_df, "value") == expected


def test_shared_folder_setting_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)
