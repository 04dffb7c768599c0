"""Tests comparing query results on small synthetic inputs with hand-calculated values."""

import math

import pytest

from motecast.domain import FEATURES
from motecast.ml.preparation import standardize
from motecast.queries import datasets, descriptive, series, sources, surroundings
from motecast.scratch import create_local_table
from motecast.sources.tables import column_types
from tests.builders import at, append_input_file, make_reading, collect_sorted_tuples

HERE = {"latitude": 48.85, "longitude": 2.35}
FAR = {"latitude": 45.0, "longitude": 2.35}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the input tables, runs a query and collects its rows as sorted tuples."""

    def run_query(query, **tables):
        for name, records in tables.items():
            append_input_file(tmp_path, name, records)
        return collect_sorted_tuples(query(spark, str(tmp_path)))

    return run_query


def readings(*rows, **overrides):
    return [make_reading(index, *row, **overrides) for index, row in enumerate(rows)]


def history(columns, *rows):
    return [
        {"row_id": row_id, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(rows)
    ]


def make_register_tables(*emission_rows):
    site = {
        "identifiant": "P",
        "annee": 2024,
        "code_departement": "75",
        "coordonnees_x": 2.36,
        "coordonnees_y": 48.85,
    }
    columns = column_types("plant_emissions")
    emissions = [
        dict(zip(columns, (plant_id, 2024, "75", "Air", *rest)))
        for plant_id, *rest in emission_rows
    ]
    return {"plant_sites": [site], "plant_emissions": emissions}


def test_quality_audit(answer):
    rows = readings(
        ("A", 5, 1),
        ("A", 5, " "),
        ("A", 2, "<2"),
        ("A", None, -1),
        ("A", 6, "0,5"),
        (None, 0, None),
    )
    assert answer(sources.reading_quality_audit, air_readings=rows) == [
        (None, 1, 0, 1, 0, 0, 0, 0, 0),
        ("A", 5, 1, 1, 1, 1, 2, 1, 1),
    ]


def test_outages_are_gaps_between_covered_hours(answer):
    rows = readings(
        ("A", -3, None),
        ("A", 0.5, 1),
        ("A", 2, None),
        ("A", 2, -1),
        ("A", 4, 1),
        ("A", 5, 1),
        ("B", 9, 1),
    )
    assert answer(sources.station_outages, air_readings=rows) == [
        ("A", at(1), at(3), 3, 2)
    ]


def test_episodes_end_at_non_exceeding_or_missing_hour(answer):
    rows = readings(
        ("A", 0, 10),
        ("A", 0.5, 30),
        ("A", 1, 30),
        ("A", 2, 25),
        ("A", 3, 26),
        ("A", 5, 40),
    )
    assert answer(series.exceedance_episodes, air_readings=rows) == [
        ("A", at(0), at(1), 2, 30, at(0.5)),
        ("A", at(3), at(3), 1, 26, at(3)),
        ("A", at(5), at(5), 1, 40, at(5)),
    ]


def test_clock_hour_features_use_time_based_windows(answer):
    rows = readings(
        *(("A", hour, hour) for hour in range(12)), ("A", 24, 10), ("A", 24.5, 30)
    )
    result = answer(series.clock_hour_features, air_readings=rows)
    assert result[11] == ("A", at(11), 1, 11, 10, 5, None, None, None, 1)
    assert result[12] == ("A", at(24), 2, 20, None, None, 0, 5.5, None, None)


def test_lag_fill_rates(answer):
    rows = readings(*(("A", hour, 1) for hour in range(40)))
    assert answer(series.lag_fill_by_station, air_readings=rows) == [
        ("A", 40, 0.975, 0.85, 0.4, 0.7, 0.1, 0.1)
    ]


def test_negative_values(answer):
    tables = {
        "air_readings": readings(("A", 0, -2), ("A", 1, 0), ("A", 2, "x")),
        "station_hours": [],
    }
    result = answer(
        sources.negative_value_counts,
        weather_hours=[{"line_id": 0, "ff": -9.0, "u": math.nan}],
        **tables,
    )
    assert [row for row in result if row[2]] == [
        ("air_readings", "pm25_brute", 2, 1, -2),
        ("weather_hours", "vent_vitesse_ms", 1, 1, -9),
    ]


def test_censored_emissions(answer):
    tables = make_register_tables(
        ("P", "PM10", " < seuil"),
        ("P", "poussières", "5"),
        ("Q", "pm", "-2"),
        ("P", "NOx", "9"),
    )
    assert answer(sources.emission_censoring_by_year, **tables) == [
        (2024, 4, 3, 2, 1, 2, 1, 3)
    ]


def test_pollution_vs_industry_weights_stations_equally(answer):
    rows = [
        *readings(("A", 0, 20), ("A", 1, 40), **HERE),
        make_reading(7, "B", 0, 10, **FAR),
        make_reading(8, "C", 0, 20, **FAR),
    ]
    [row] = answer(
        surroundings.pollution_vs_industry,
        air_readings=rows,
        **make_register_tables(("P", "PM10", "1")),
    )
    assert row == pytest.approx((2024, 3, 1, 30, 15, math.sqrt(3) / 2))


def test_density_is_populated_only_for_register_years(answer):
    rows = [
        *readings(("A", 0, 1), ("A", 9000, 1), ("A", None, 1), (None, 0, 1), **HERE),
        make_reading(7, "B", 0, 1, **FAR),
    ]
    assert answer(
        surroundings.density_fill_rate,
        air_readings=rows,
        **make_register_tables(("P", "PM10", "1")),
    ) == [
        ("2024", 3, 2, 1, 66.7),
        ("2025", 1, 0, 0, 0),
        ("all", 5, 2, 1, 40),
        ("unknown", 1, 0, 0, 0),
    ]


def test_missing_value_counts_decrease_across_consolidation_stages(answer):
    # Two values and 38 nulls: six nulls are interpolated, and the second value is within the 24-row horizon.
    rows = readings(
        *(("A", 9000 + hour, 5 if hour < 2 else None) for hour in range(40)), **HERE
    )
    result = answer(
        datasets.consolidation_missing_values,
        air_readings=rows,
        weather_hours=[],
        **make_register_tables(),
    )
    missing_counts = {
        name: [row[4] for row in result if row[2] == name] for _, _, name, *_ in result
    }
    assert len(result) == 130 and [row[3] for row in result[::26]] == [
        40,
        40,
        40,
        40,
        24,
    ]
    assert missing_counts["pm25_brute"] == [38, 32, 0, 0, 0]
    assert missing_counts["pm25_lag1h"] == [38, 38, 38, 1, 1]
    assert missing_counts["nb_installations_5km"] == [40, 40, 40, 0, 0]
    assert missing_counts["temperature_c"] == [40, 40, 40, 40, 24]
    assert missing_counts["depasse_seuil_24h"] == [16, 16, 16, 16, 0]


def test_station_comparison_rounds_before_ranking_and_highlighting(answer):
    station_a_rows = [("a", at(0), 2.0, int(i == 0)) for i in range(8)]
    rows = [
        *station_a_rows,
        ("b", None, 1.0, 1),
        ("b", at(0), 3.004, 9),
        ("c", at(0), math.nan, None),
        (None, at(0), 9.0, 1),
    ]
    tables = {
        "station_hours": history(
            "nom_station datetime_debut pm25_brute depasse_seuil_24h", *rows
        )
    }
    assert answer(descriptive.station_comparison, **tables) == [
        ("a", 2, 0, 8, 0.125, 12, False, 1),
        (
            "b",
            pytest.approx(2.002),
            pytest.approx(2.004 / math.sqrt(2)),
            1,
            1,
            100,
            True,
            2,
        ),
        ("c", None, None, 1, None, None, False, 3),
    ]


def test_top_and_bottom_rankings_overlap_with_few_stations(answer):
    rows = history(
        "nom_station pm25_brute", ("a", 1.0), ("b", 1.001), ("c", 2.0), ("d", None)
    )
    assert [
        row[2] for row in answer(descriptive.top_bottom_stations, station_hours=rows)
    ] == [*"bac", *"cab"]


def test_map_centre_weights_points_equally(answer):
    rows = [
        ("a", at(0), 48.0, 2.0, 10.0, 1),
        ("a", at(1), 48.0, 2.0, 20.0, None),
        ("a", at(0), 50.0, 4.0, None, 4),
    ]
    rows += [("a", at(9000), 0.0, 0.0, 1.0, 1), ("b", at(0), math.nan, 0.0, 1.0, 1)]
    tables = {
        "station_hours": history(
            "nom_station datetime_debut lat lon pm25_brute nb_installations_5km", *rows
        )
    }
    assert answer(descriptive.station_year_map, **tables) == [
        ("a", 48, 2, 15, 1, 49, 3),
        ("a", 50, 4, None, 4, 49, 3),
    ]


def test_correlation_excludes_invalid_labels(answer):
    rows = history("pm25_brute depasse_seuil_24h", (10.0, 0), (30.0, 1), (5.0, 9))
    correlations = {
        row[:2]: row[2:]
        for row in answer(descriptive.pearson_matrix, station_hours=rows)
    }
    assert correlations["pm25_brute", "depasse_seuil_24h"] == pytest.approx((2, 1))


def test_z_scores_use_only_training_statistics(spark):
    train_rows = [
        (row_id, split, value, *[7.0] * 14)
        for row_id, (split, value) in enumerate([("train", 1), ("train", 5)])
    ]
    schema = ", ".join(
        ["row_id bigint, split string", *(f"{name} double" for name in FEATURES)]
    )
    z_scores = collect_sorted_tuples(
        standardize(
            create_local_table(spark, [*train_rows, (2, "test", *[9.0] * 15)], schema)
        )
    )
    assert [row[2:4] for row in z_scores] == [(-1, 0), (1, 0), (3, 2)]
