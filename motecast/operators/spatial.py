"""Exact geospatial radius and nearest-neighbour joins, implemented as equi-joins on cells of a 3-D grid.

A position is a pair of column names, latitude first. The two sides of a join must not share
column names. Null or out-of-range coordinates never match.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    hypot,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from motecast.concurrency import run_concurrently
from motecast.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    great_circle_km,
    has_valid_coordinates,
)
from motecast.operators.joins import Lookup, lookup_join
from motecast.scratch import materialize

Position = tuple[str, str]

DISTANCE = "distance_km"

_AXES = ("_x", "_y", "_z")
# Added to every bound, so that rounding never excludes a match or a tie.
_TOLERANCE_KM = 1e-6
# Each level divides a cell by 4 along every axis; the finest cells are about a centimetre wide.
_LEVELS = 15
# Maximum number of cells at the first search level, and of targets per cell at the last.
_FAN_OUT = 16


def join_within_radius(
    centres: DataFrame,
    centre_coords: Position,
    points: DataFrame,
    point_coords: Position,
    radius_km: float,
) -> DataFrame:
    """Return every pair of a centre and a point at most ``radius_km`` apart, with ``distance_km``.

    The cell width equals the search diameter, so each centre probes at most eight cells.
    """
    search_radius = radius_km + _TOLERANCE_KM

    def cell_index(coordinate: Column) -> Column:
        return floor(coordinate / (2 * search_radius))

    centre_cells = _add_cartesian_coordinates(
        centres.where(_is_usable(centre_coords)), centre_coords
    )
    for axis in _AXES:
        cell_range = sequence(
            cell_index(col(axis) - search_radius), cell_index(col(axis) + search_radius)
        )
        centre_cells = centre_cells.withColumn(axis, explode(cell_range))
    cartesian_points = _add_cartesian_coordinates(
        points.where(_is_usable(point_coords)), point_coords
    )
    return (
        lookup_join(
            cartesian_points.withColumns(
                {axis: cell_index(col(axis)) for axis in _AXES}
            ),
            centre_cells,
            _AXES,
        )
        .select(
            *centres.columns,
            *points.columns,
            _distance(centre_coords, point_coords).alias(DISTANCE),
        )
        .where(col(DISTANCE) <= radius_km)
    )


def join_nearest(
    origins: DataFrame,
    origin_key: Sequence[str],
    origin_coords: Position,
    targets: DataFrame,
    target_key: str,
    target_coords: Position,
) -> DataFrame:
    """Left join each origin to its nearest target, with no distance limit, and add ``distance_km``.

    Ties are broken by the lowest ``target_key``; unmatched origins get nulls.

    Targets are indexed as bounding boxes on progressively finer grids. At each level, boxes that
    cannot contain an origin's nearest target are pruned, so the cost per origin is logarithmic in
    the number of targets, even when the origin is far from all of them.
    """
    lowest_key_target = min_by(struct(*targets.columns), target_key).alias("_target")
    deduplicated_targets = (
        targets.where(_is_usable(target_coords))
        .groupBy(*target_coords)
        .agg(lowest_key_target)
    )

    def index_targets() -> tuple[Lookup, Lookup, range]:
        sites = Lookup(
            _add_cartesian_coordinates(
                deduplicated_targets.select("_target.*"), target_coords
            )
        )
        boxes = Lookup(_bounding_boxes(sites.table))
        return sites, boxes, _levels_to_search(boxes.table)

    materialize_origins = functools.partial(materialize, origins)
    origins, (sites, boxes, levels) = run_concurrently(
        origins.sparkSession, [materialize_origins, index_targets]
    )

    def boxes_at_level(level: int) -> DataFrame:
        return boxes.table.where(col("_level") == level)

    root_cells = [
        row["_cell"] for row in boxes_at_level(levels[0]).select("_cell").collect()
    ]
    start_cells = when(_is_usable(origin_coords), lit(root_cells).cast("array<long>"))
    candidates = _add_cartesian_coordinates(origins, origin_coords).withColumn(
        "_parent", explode_outer(start_cells)
    )
    origin_window = Window.partitionBy(*origin_key)
    min_distance, max_distance = _box_distances()
    for level in levels:
        children = boxes_at_level(level)
        if level == levels[0]:
            children = children.withColumn("_parent", col("_cell"))
        candidates = (
            boxes.join_to(candidates, ["_parent"], "left", children)
            .withColumn(
                "_bound", F.min(max_distance).over(origin_window) + _TOLERANCE_KM
            )
            .where(col("_bound").isNull() | (min_distance <= col("_bound")))
            .select(*origins.columns, *_AXES, col("_cell").alias("_parent"))
        )
        if not boxes.fits_broadcast:
            candidates = materialize(candidates)
    leaf_targets = sites.table.select(
        *targets.columns, _cell_id(lit(levels[-1])).alias("_parent")
    )
    return (
        sites.join_to(candidates, ["_parent"], "left", leaf_targets)
        .withColumn(DISTANCE, _distance(origin_coords, target_coords))
        .withColumn(
            "_place", row_number().over(origin_window.orderBy(DISTANCE, target_key))
        )
        .where(col("_place") == 1)
        .select(*origins.columns, *targets.columns, DISTANCE)
    )


def _is_usable(coords: Position) -> Column:
    return has_valid_coordinates(*map(col, coords))


def _distance(a: Position, b: Position) -> Column:
    return great_circle_km(*map(col, (*a, *b)))


def _add_cartesian_coordinates(df: DataFrame, coords: Position) -> DataFrame:
    return df.withColumns(dict(zip(_AXES, cartesian_km(*map(col, coords)))))


def _cell_id(level: Column) -> Column:
    """Return a hash id for a point's grid cell. A collision would only add candidates."""
    cell_width = 2 * EARTH_RADIUS_KM / F.pow(4, level)
    return xxhash64(level, *(floor(col(axis) / cell_width) for axis in _AXES))


def _bounding_boxes(sites: DataFrame) -> DataFrame:
    """Return the site count and bounding box of each occupied cell at every level."""
    level = col("_level")
    return (
        sites.withColumn("_level", explode(sequence(lit(1), lit(_LEVELS))))
        .groupBy(
            level, _cell_id(level - 1).alias("_parent"), _cell_id(level).alias("_cell")
        )
        .agg(
            count("*").alias("_sites"),
            *(F.min(axis).alias(f"{axis}_min") for axis in _AXES),
            *(F.max(axis).alias(f"{axis}_max") for axis in _AXES),
        )
    )


def _levels_to_search(boxes: DataFrame) -> range:
    """Return levels from the finest with at most ``_FAN_OUT`` cells to the first with at most that many sites per cell."""
    level_stats = boxes.groupBy("_level").agg(count("*"), F.max("_sites")).collect()
    first_level = max(
        (level for level, num_cells, _ in level_stats if num_cells <= _FAN_OUT),
        default=1,
    )
    last_level = max(
        (level + 1 for level, _, max_sites in level_stats if max_sites > _FAN_OUT),
        default=1,
    )
    return range(first_level, min(max(first_level, last_level), _LEVELS) + 1)


def _box_distances() -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distances from a point to a bounding box."""
    axis_gaps = [
        (col(f"{axis}_min") - col(axis), col(axis) - col(f"{axis}_max"))
        for axis in _AXES
    ]
    return (
        functools.reduce(
            hypot, (greatest(below, above, lit(0.0)) for below, above in axis_gaps)
        ),
        functools.reduce(hypot, (least(below, above) for below, above in axis_gaps)),
    )
