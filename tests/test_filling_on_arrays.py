"""Tests that vectorised imputation and labelling match the window-based operators."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add

from motecast.domain import PLANT_COUNT, STATION, TIME
from motecast.operators import gaps
from motecast.operators.runs import compute_by_slice
from motecast.operators.slicing import MIN_SLICE_ROWS_SETTING, SLICE, SeriesSpec
from motecast.plans.dataset import IMPUTED_COLUMNS, DatasetSettings, impute_and_label
from motecast.plans.weather import ROW_IDS
from motecast.scratch import create_local_table
from tests.builders import settings

SERIES = SeriesSpec(["key"], ["id"])


@pytest.mark.parametrize("limit", [0, 2])
def test_vectorised_imputation_matches_window_imputation(spark, limit):
    rng = random.Random(2)
    non_null_rates = {
        "full": 1,
        "dense": 0.8,
        "sparse": 0.1,
        None: 0.3,
        "": 0.05,
        "blank": 0,
    }
    records = [
        (key, n, rng.uniform(-9, 9) if rng.random() < rate else None)
        for n in rng.sample(range(90), 90)
        for key, rate in non_null_rates.items()
    ]
    df = create_local_table(spark, records, "key string, id int, value double")
    imputed_df = compute_by_slice(
        df, SERIES.sliced(df, in_memory=True), gaps.imputation_steps(["value"], limit)
    )
    assert Counter(imputed_df.collect()) == Counter(
        gaps.impute(df, SERIES, ["value"], limit).collect()
    )


def test_in_memory_slice_size_is_bounded_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr("motecast.operators.slicing.TASK_ROWS", 600)
    df = spark.range(40_000).withColumn("key", col("id") % 40)
    with settings(
        spark, {MIN_SLICE_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "2"}
    ):
        sliced_df = SERIES.sliced(df, in_memory=True).assign(df)
    assert sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] <= 600


def test_short_series_are_imputed_and_labelled_in_one_shuffle_without_windows(
    spark, capsys
):
    timestamp = timestamp_add(
        "HOUR", col("id").cast("int"), lit("2024-01-01").cast("timestamp_ntz")
    )
    columns = dict.fromkeys([*ROW_IDS, PLANT_COUNT], col("id")) | dict.fromkeys(
        IMPUTED_COLUMNS, col("id") / 2
    )
    enriched_df = spark.range(100).withColumns(
        columns | {STATION: lit("A"), TIME: timestamp}
    )
    labelled_df = impute_and_label(enriched_df, DatasetSettings())
    labelled_df.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and plan.count("Exchange") == 1
    assert sorted((row.id, row[-1]) for row in labelled_df.collect()) == [
        (n, int(n + 24 > 50)) for n in range(76)
    ]
