"""Tests for lookup and spatial joins. Spatial joins are checked against brute-force pairwise distances."""

import math
import random

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from motecast.operators import spatial
from motecast.operators.joins import (
    BROADCAST_BYTES_SETTING,
    Lookup,
    lookup_join,
    salted_join,
)
from motecast.plans.industry import industrial_density
from motecast.scratch import create_local_table
from tests.builders import settings, collect_sorted_tuples

INVALID_COORDINATES = [(None, 2.0), (91.0, 2.0), (48.0, 651000.0), (math.nan, 0.0)]


def great_circle_distance_km(a, b):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371.0 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


def generate_clustered_points(rng, points_per_cluster, spread):
    """Generate point clusters in a city, on the prime meridian, on the antimeridian and at the North Pole."""
    centres = [(48.85, 2.35), (0.0, 0.0), (-17.0, 180.0), (90.0 - spread, 0.0)]
    return [
        (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lon in centres
        for _ in range(points_per_cluster)
    ]


def create_positions_df(spark, id_col, points):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return create_local_table(
        spark, rows, f"{id_col} int, {id_col}_lat double, {id_col}_lon double"
    )


def collect_nearest_matches(spark, origins, targets):
    origins_df = create_positions_df(spark, "a", origins)
    targets_df = create_positions_df(spark, "b", targets)
    return collect_sorted_tuples(
        spatial.join_nearest(
            origins_df, ["a"], ("a_lat", "a_lon"), targets_df, "b", ("b_lat", "b_lon")
        ),
        "a",
        "b",
        "distance_km",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, tiny_slices, no_broadcast, how):
    left_keys = [1] * 60 + [None] * 30 + [2, 3, 3, 5] + [6] * 20
    right_keys = [1, 1, 3, 4] + [None] * 30 + [6] * 20
    left_df = create_local_table(spark, enumerate(left_keys), "id int, key bigint")
    duplicates = [(0, 5)] * 40
    right_df = create_local_table(
        spark, [*enumerate(right_keys), *duplicates], "other_id int, key int"
    )
    assert collect_sorted_tuples(
        lookup_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_tuples(left_df.join(right_df, "key", how))


@pytest.mark.parametrize(
    ("hot_side", "ids"), [("left", ["id"]), ("right", ["id"]), ("left", [])]
)
def test_salting_spreads_hot_key_even_with_duplicate_rows(
    spark, tiny_slices, no_broadcast, hot_side, ids
):
    skewed_df = spark.range(3000, numPartitions=100).select(
        *ids, least("id", lit(100)).alias("key")
    )
    uniform_df = spark.range(101).toDF("key")
    join_inputs = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(*join_inputs, ["key"], "left", ids)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 750


def test_long_strings_count_towards_broadcast_limit(spark):
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert Lookup(create_local_table(spark, [("x",)], "name string")).fits_broadcast
        assert not Lookup(
            create_local_table(spark, [("x" * 1000,)], "name string")
        ).fits_broadcast


def test_radius_join_matches_brute_force(spark):
    rng = random.Random(1)
    centres = generate_clustered_points(rng, 15, 0.1)
    points = [*generate_clustered_points(rng, 40, 0.1), (89.99, 170.0)]
    centres_df = create_positions_df(spark, "a", centres + INVALID_COORDINATES)
    points_df = create_positions_df(spark, "b", points + INVALID_COORDINATES)
    joined_df = spatial.join_within_radius(
        centres_df, ("a_lat", "a_lon"), points_df, ("b_lat", "b_lon"), 5.0
    )
    all_pairs = [
        (i, j, great_circle_distance_km(c, p))
        for i, c in enumerate(centres)
        for j, p in enumerate(points)
    ]
    assert collect_sorted_tuples(joined_df, "a", "b", "distance_km") == [
        (i, j, pytest.approx(km)) for i, j, km in all_pairs if km <= 5
    ]


def test_nearest_join_is_exact_near_and_far_from_dense_clusters(spark):
    rng = random.Random(2)
    targets = generate_clustered_points(rng, 100, 0.2)
    origins = generate_clustered_points(rng, 15, 0.5) + [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)
    ]
    nearest = [
        min(
            (great_circle_distance_km(origin, target), j)
            for j, target in enumerate(targets)
        )
        for origin in origins
    ]
    expected = [(j, pytest.approx(km)) for km, j in nearest] + [(None, None)] * len(
        INVALID_COORDINATES
    )
    assert [
        match[1:]
        for match in collect_nearest_matches(
            spark, origins + INVALID_COORDINATES, targets + INVALID_COORDINATES
        )
    ] == expected


def test_nearest_join_breaks_ties_by_lowest_key(spark):
    targets = [(5.0, 5.0), (0.0, -1.0), (0.0, 1.0), (0.0, -1.0)]
    assert collect_nearest_matches(spark, [(0.0, 0.0)], targets) == [
        (0, 1, pytest.approx(111.194927))
    ]


def test_nearest_join_keeps_origins_when_no_target_is_valid(spark):
    assert collect_nearest_matches(spark, [(0.0, 0.0)], INVALID_COORDINATES) == [
        (0, None, None)
    ]


def test_density_avoids_cross_join_of_colocated_stations_and_plants(spark):
    coordinate_cols = {"lat": lit(0.0), "lon": lit(0.0)}
    stations_df = spark.range(50_000).toDF("code_station").withColumns(coordinate_cols)
    emission_cols = {
        "annee": lit(2024),
        "polluant": lit("PM10"),
        "emission_kg": lit(2.0),
    }
    emissions_df = (
        spark.range(50_000)
        .toDF("identifiant")
        .withColumns(coordinate_cols | emission_cols)
    )
    grouped_density = industrial_density(stations_df, emissions_df).groupBy(
        "annee", "nb_installations_5km", "densite_emission_pm_kg"
    )
    assert collect_sorted_tuples(grouped_density.count()) == [
        (2024, 50_000, 100_000.0, 50_000)
    ]
