"""Check sliced windows, running aggregates and gap filling against plain Python on the unsliced series."""

import random
import statistics
from collections import Counter

import pandas as pd
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from motecast.operators import gaps, running, windows
from motecast.operators.slicing import (
    IS_OVERLAP,
    MIN_SLICE_ROWS_SETTING,
    SLICE,
    SeriesSpec,
)
from motecast.scratch import create_local_table
from tests.builders import settings, collect_sorted_tuples

SERIES = SeriesSpec(["key"], ["time"], ["id"])


def create_series_df(spark, values_by_key):
    """Create a DataFrame in random row order. Runs of ten rows share a time so that slice boundaries fall within ties."""
    rows = [
        (key, i // 10, i, value)
        for key, values in values_by_key.items()
        for i, value in enumerate(values)
    ]
    random.Random(0).shuffle(rows)
    return create_local_table(spark, rows, "key string, time int, id int, value double")


def collect_by_key(df, column):
    result = {}
    for key, _, value in collect_sorted_tuples(df, "key", "id", column):
        result.setdefault(key, []).append(value)
    return result


def assert_each_series(df, column, values_by_key, expected_fn):
    assert collect_by_key(df, column) == {
        key: pytest.approx(expected_fn(values)) for key, values in values_by_key.items()
    }


def drop_nulls(values):
    return [value for value in values if value is not None]


def interpolate_with_pandas(values, limit):
    filled = pd.Series(values, dtype=float).interpolate(
        limit=limit, limit_direction="both"
    )
    return [None if pd.isna(value) else value for value in filled]


@pytest.fixture(scope="module")
def uneven():
    rng = random.Random(1)
    lengths = {"hot": 400, None: 60, "short": 5, "single": 1}
    return {
        key: [rng.choice([None, *range(9)]) for _ in range(length)]
        for key, length in lengths.items()
    }


def test_hot_key_is_split_across_slices_when_all_timestamps_tie(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(90_000).withColumns({"key": key, "time": lit(0)})
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "2000"}):
        overlapped_df = SERIES.sliced(df, before=24).overlap(df)
    assert (
        overlapped_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 3000
    )
    assert collect_sorted_tuples(
        overlapped_df.where(IS_OVERLAP).select("key").distinct()
    ) == [(-1,)]


def test_sampled_slice_boundaries_provide_enough_overlap(spark):
    df = spark.range(30_000).withColumns(
        {"key": col("id") % 2, "time": sqrt("id").cast("int")}
    )
    features = {"back": windows.lagged("id", 3), "ahead": windows.forward_max("id", 2)}
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "600"}):
        result = windows.add_row_features(df, SERIES, features)
    match_counts_df = result.selectExpr(
        "count(*)", "count_if(back = id - 6)", "count_if(ahead = id + 4)"
    )
    assert collect_sorted_tuples(match_counts_df) == [(30_000, 30_000 - 6, 30_000 - 4)]


def test_rejects_window_wider_than_slice_overlap(spark, uneven):
    df = create_series_df(spark, uneven)
    with pytest.raises(ValueError, match="reach 2 rows back"):
        windows.add_row_features(
            df, SERIES.sliced(df, before=2), {"lag": windows.lagged("value", 3)}
        )


def test_row_features_match_python_reference(spark, tiny_slices, uneven):
    def reference_mean(values, i):
        window = drop_nulls(values[max(0, i - 30) : i])
        return statistics.fmean(window) if len(window) >= 4 else None

    cases = {
        "lag": (
            windows.lagged("value", 3),
            lambda values, i: values[i - 3] if i >= 3 else None,
        ),
        "mean": (windows.trailing_mean("value", 30, 4), reference_mean),
        "forward": (
            windows.forward_max("value", 4),
            lambda values, i: (
                max(drop_nulls(values[i + 1 : i + 5]), default=None)
                if i + 4 < len(values)
                else None
            ),
        ),
        "trailing": (
            windows.shifted_trailing_max("value", 4),
            lambda values, i: max(
                drop_nulls(values[max(1, i - 2) : i + 2]), default=None
            ),
        ),
    }
    result = windows.add_row_features(
        create_series_df(spark, uneven),
        SERIES,
        {name: case[0] for name, case in cases.items()},
    )
    for name, (_, reference_fn) in cases.items():
        expected = {
            key: [reference_fn(values, i) for i in range(len(values))]
            for key, values in uneven.items()
        }
        assert_each_series(result, name, expected, list)


def test_trailing_mean_keeps_precision_after_huge_value_leaves_window(spark):
    df = create_series_df(spark, {"a": [1e300] + [0.1] * 100})
    result = windows.add_row_features(
        df, SERIES, {"mean": windows.trailing_mean("value", 72, 36)}
    )
    assert collect_by_key(result, "mean")["a"][73:] == pytest.approx(
        [0.1] * 28, abs=1e-12
    )


def test_row_numbers(spark, tiny_slices, uneven):
    numbered_df = running.add_row_number(
        create_series_df(spark, uneven), SERIES, "number"
    )
    assert_each_series(
        numbered_df, "number", uneven, lambda values: list(range(1, len(values) + 1))
    )


def test_running_max(spark, tiny_slices):
    rng = random.Random(2)
    series = {"a": [None] * 20 + [rng.uniform(0, i) for i in range(200)] + [None] * 20}
    result = running.add_running_max(
        create_series_df(spark, series), SERIES, "value", "so_far"
    )
    assert_each_series(
        result,
        "so_far",
        series,
        lambda values: [
            max(drop_nulls(values[:i]), default=None) for i in range(len(values))
        ],
    )


def test_rank_puts_null_scores_last_and_breaks_ties_by_code_point(spark):
    scores = {"b": 1.0, "a": None, "É": 1.0, "Z": 1.0, "c": 2.0}
    df = create_local_table(spark, scores.items(), "name string, score double")
    ranked_df = running.add_rank(df, col("score"), "name")
    assert [name for _, name in collect_sorted_tuples(ranked_df, "rank", "name")] == [
        "c",
        "Z",
        "b",
        "É",
        "a",
    ]


@pytest.mark.parametrize(("size", "leading"), [(0, 0), (1, 0), (9, 7), (203, 162)])
def test_flag_leading_fraction_is_exact_with_tied_timestamps(
    spark, tiny_slices, size, leading
):
    df = create_series_df(spark, {"a": [0.0] * size})
    flagged_df = running.flag_leading_fraction(
        df, SeriesSpec([], ["time"], ["id"]), 0.8, "leads"
    )
    assert collect_sorted_tuples(flagged_df, "id", "leads") == [
        (i, i < leading) for i in range(size)
    ]


def test_gap_filling_matches_known_values(spark):
    gap = [None] * 3
    df = create_series_df(
        spark, {"a": [*gap, 10, *gap, None, None, 70, *gap], "blank": gap}
    )
    interpolated = [None, 10, 10, 10, 20, 30, None, 50, 60, 70, 70, 70, None]
    assert collect_by_key(
        gaps.interpolate(df, SERIES, ["value"], limit=2), "value"
    ) == {"a": interpolated, "blank": gap}
    imputed = [value or 40 for value in interpolated]
    assert collect_by_key(gaps.impute(df, SERIES, ["value"], limit=2), "value") == {
        "a": imputed,
        "blank": gap,
    }


def test_imputation_spans_multiple_all_null_slices(spark, tiny_slices, uneven):
    def reference_impute(values):
        filled = interpolate_with_pandas(values, 6)
        median = statistics.median(drop_nulls(filled)) if drop_nulls(filled) else None
        return [median if value is None else value for value in filled]

    series = uneven | {
        "sparse": [None] * 30 + [3.0] + [None] * 90 + [50.0] + [None] * 30,
        "blank": [None] * 40,
    }
    assert_each_series(
        gaps.impute(create_series_df(spark, series), SERIES, ["value"]),
        "value",
        series,
        reference_impute,
    )


@hypothesis_settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.none() | st.floats(-99, 99)),
        min_size=3,
        max_size=12,
    )
)
def test_interpolation_matches_pandas(spark, tiny_slices, runs):
    series = {
        "a": [
            value for null_count, last in runs for value in [None] * null_count + [last]
        ]
    }
    result = gaps.interpolate(
        create_series_df(spark, series), SERIES, ["value"], limit=3
    )
    assert_each_series(
        result, "value", series, lambda values: interpolate_with_pandas(values, 3)
    )


def test_in_memory_features_match_window_functions(spark, tiny_slices, uneven):
    df = create_series_df(spark, uneven | {"huge": [1e300] + [0.1] * 100})
    features = {
        "lag": windows.lagged("value", 3),
        "mean": windows.trailing_mean("value", 30, 4),
        "forward": windows.forward_max("value", 4),
        "trailing": windows.shifted_trailing_max("value", 4),
    }
    in_memory_df, expected_df = (
        windows.add_row_features(df, SERIES, features, in_memory)
        for in_memory in (True, False)
    )
    assert in_memory_df.dtypes == expected_df.dtypes
    assert Counter(in_memory_df.collect()) == Counter(expected_df.collect())
