"""Example-based tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from motecast.functions import calendar, geo, numbers, parsing, text
from motecast.scratch import create_local_table


def assert_column_function_results(spark, column_fn, input_type, cases):
    df = create_local_table(spark, [(value,) for value in cases], f"given {input_type}")
    assert dict(df.select("given", column_fn(col("given"))).collect()) == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        " 12.5 ": 12.5,
        "-1": -1.0,
        "+3": 3.0,
        ".5": 0.5,
        "5.": 5.0,
        "1.5E2": 150.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "nan",
        "inf",
        "Infinity",
        "1d",
        "0x1p3",
        "<2",
        "12,5",
        "1e999",
        "\t1",
        "1\n",
        "١",
    ]
    assert_column_function_results(
        spark, parsing.parse_number, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_number_supports_decimal_comma(spark):
    cases = {"12,5": 12.5, ",5": 0.5, "1.2,3": None}
    assert_column_function_results(
        spark,
        lambda column: parsing.parse_number(column, decimal_comma=True),
        "string",
        cases,
    )


def test_parse_export_time_accepts_only_two_exact_formats(spark):
    valid = dict.fromkeys(
        ["2024/03/31 02:30:05", "2024-03-31 02:30:05"], datetime(2024, 3, 31, 2, 30, 5)
    )
    malformed = [
        "2024/03-31 02:30:05",
        "2024-3-31 02:30:05",
        "2024-03-31T02:30:05",
        "2024-03-31 02:30:05\n",
        "2021/07",
    ]
    out_of_range = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    assert_column_function_results(
        spark,
        parsing.parse_export_time,
        "string",
        valid | dict.fromkeys([None, *malformed, *out_of_range]),
    )


def test_parse_compact_hour(spark):
    invalid = [
        None,
        "2024023000",
        "2024010124",
        "202401012",
        " 2024010123",
        "2024-1-1-1",
    ]
    assert_column_function_results(
        spark,
        parsing.parse_compact_hour,
        "string",
        {"2024033102": datetime(2024, 3, 31, 2)} | dict.fromkeys(invalid),
    )


def test_season_changes_on_boundary_dates(spark):
    days = [(3, 20), (3, 21), (6, 20), (6, 21), (9, 22), (9, 23), (12, 20), (12, 21)]
    seasons = [
        "hiver",
        "printemps",
        "printemps",
        "ete",
        "ete",
        "automne",
        "automne",
        "hiver",
    ]
    cases = {datetime(2024, *day, 23): season for day, season in zip(days, seasons)} | {
        None: None
    }
    assert_column_function_results(
        spark,
        lambda ts: calendar.calendar_columns(ts)["saison"],
        "timestamp_ntz",
        cases,
    )


def test_hour_truncation_preserves_hour_in_dst_gap(spark):
    timestamps = [
        datetime(2024, 3, 31, 2, 59),
        datetime(1969, 12, 31, 23, 1),
        datetime(9999, 12, 31, 23, 30),
    ]
    cases = {ts: ts.replace(minute=0) for ts in timestamps}
    assert_column_function_results(
        spark,
        lambda ts: calendar.from_epoch_hour(calendar.to_epoch_hour(ts)),
        "timestamp_ntz",
        cases,
    )


def test_quarter_name(spark):
    assert_column_function_results(
        spark,
        calendar.quarter_name,
        "timestamp_ntz",
        {datetime(2024, 6, 30, 23): "20240401_20240630"},
    )


def test_means_round_ties_to_even(spark):
    cases = {
        (10.01 + 10.02) / 2: 10.02,
        0.285: 0.28,
        0.575: 0.58,
        1.005: 1.0,
        1.00501: 1.01,
        None: None,
    }
    assert_column_function_results(
        spark, lambda mean: numbers.round_half_even(mean, 2), "double", cases
    )


def test_ratios_round_ties_to_even(spark):
    cases = {5: 0.0, 15: 0.2, 25: 0.2, 35: 0.4, 115: 1.2}
    assert_column_function_results(
        spark,
        lambda numerator: numbers.rounded_ratio(numerator, lit(100), 1),
        "bigint",
        cases,
    )
    assert_column_function_results(
        spark,
        lambda numerator: numbers.rounded_ratio(numerator, lit(0), 1),
        "bigint",
        {1: None},
    )


def test_great_circle_distance(spark):
    half_circumference_km = math.pi * geo.EARTH_RADIUS_KM
    cases = {
        0.0: 0.0,
        1.0: pytest.approx(111.194927),
        180.0: pytest.approx(half_circumference_km),
        None: None,
    }
    assert_column_function_results(
        spark,
        lambda lon: geo.great_circle_km(lit(0), lit(0), lit(0), lon),
        "double",
        cases,
    )


def test_path_components(spark):
    assert_column_function_results(
        spark, text.top_folder, "string", {"a/b/c": "a", "c": "", "/c": ""}
    )
    assert_column_function_results(
        spark, text.base_name, "string", {"a/b/c": "c", "c": "c", "a/": ""}
    )
