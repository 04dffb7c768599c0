"""Missing-value imputation for ordered series.

Interpolation and median imputation both look ahead to later rows, so they are suitable for
historical data but not for online scoring.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    max_by,
    median,
    min_by,
    row_number,
    when,
)
from pyspark.sql.types import DataType, DoubleType

from motecast.operators.joins import lookup_join
from motecast.operators.quantiles import quantiles
from motecast.operators.reshape import VARIABLE, alias_columns
from motecast.operators.runs import SortedRuns, Step
from motecast.operators.slicing import LONG_SERIES, SLICE, SeriesSpec, Slices
from motecast.scratch import materialize_columns, materialize_as_literal

DEFAULT_LIMIT = 6
MAX_WINDOW_MEDIAN_ROWS = 250_000


def interpolate(
    df: DataFrame,
    series: SeriesSpec | Slices,
    columns: Sequence[str],
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Interpolate nulls within ``limit`` rows of a non-null value in either direction.

    Interpolation is linear by row position between the nearest non-null values, only one of which
    must be within ``limit``. Leading and trailing nulls take the nearest non-null value.
    """
    return _interpolate(df, series.sliced(df), columns, limit).select(*df.columns)


def impute(
    df: DataFrame,
    series: SeriesSpec | Slices,
    columns: Sequence[str],
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Interpolate, then fill the remaining nulls with the exact median of the interpolated series."""

    def impute_subset(subset_df: DataFrame, slices: Slices) -> DataFrame:
        return fill_with_medians(
            interpolate(subset_df, slices, columns, limit), slices, columns
        )

    return series.sliced(df).apply_separately(df, impute_subset)


def fill_with_medians(
    df: DataFrame, slices: Slices, columns: Sequence[str]
) -> DataFrame:
    """Fill the nulls in each column with the exact median of their series.

    A window median holds a whole series in memory, so it is used only when all series are short.
    Otherwise the input is materialized once and the medians are computed from value counts.
    """
    if not slices.cut_count and slices.longest_uncut <= MAX_WINDOW_MEDIAN_ROWS:
        fill_exprs = {
            name: coalesce(name, median(name).over(slices.whole)) for name in columns
        }
        return slices.release(slices.assign(df).withColumns(fill_exprs))
    materialized_df = materialize_columns(df).withColumn("_series", slices.series.key)
    pivot_exprs = {
        f"_median_{name}": F.max(when(col(VARIABLE) == name, col("median")))
        for name in columns
    }
    medians_df = quantiles(
        materialized_df, columns, slices.series.keys, {"median": 0.5}
    )
    pivoted_df = medians_df.groupBy(slices.series.key.alias("_series")).agg(
        *alias_columns(pivot_exprs)
    )
    fill_exprs = {name: coalesce(name, f"_median_{name}") for name in columns}
    return (
        lookup_join(materialized_df, pivoted_df, ["_series"], "left")
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def imputation_steps(
    columns: Sequence[str], limit: int = DEFAULT_LIMIT
) -> dict[str, tuple[Step, DataType]]:
    """Return ``compute_by_slice`` steps equivalent to ``interpolate`` followed by ``fill_with_medians``.

    Only valid for series that are not split across slices.
    """

    def make_step(column: str) -> Step:
        def impute_column(runs: SortedRuns) -> pa.Array:
            values, is_valid = runs.values(column)
            gaps = np.flatnonzero(~is_valid)
            anchors = np.concatenate([[-1], np.flatnonzero(is_valid), [len(is_valid)]])
            starts = gaps - runs.earlier[gaps]
            ends = gaps + runs.later[gaps] + 1
            insert_idx = np.searchsorted(anchors, gaps)
            prev_idx = anchors[insert_idx - 1]
            next_idx = anchors[insert_idx]
            has_prev = prev_idx >= starts
            has_next = next_idx < ends
            prev_dist = gaps - prev_idx
            next_dist = next_idx - gaps
            prev_value = values.take(prev_idx, mode="clip")
            next_value = values.take(next_idx, mode="clip")
            interpolated = prev_value + (next_value - prev_value) * prev_dist / (
                prev_dist + next_dist
            )
            values[gaps] = np.where(
                has_prev, np.where(has_next, interpolated, prev_value), next_value
            )
            is_valid[gaps] = within_limit = (has_prev & (prev_dist <= limit)) | (
                has_next & (next_dist <= limit)
            )
            for start in np.unique(starts[~within_limit & (has_prev | has_next)]):
                run = slice(start, start + runs.later[start] + 1)
                valid_values = values[run][is_valid[run]]
                median_idx = [(len(valid_values) - 1) // 2, len(valid_values) // 2]
                low, high = np.partition(valid_values, median_idx)[median_idx]
                values[run][~is_valid[run]] = low if low == high else low / 2 + high / 2
                is_valid[run] = True
            return pa.array(values, mask=~is_valid)

        return impute_column

    return {name: (make_step(name), DoubleType()) for name in columns}


def _interpolate(
    df: DataFrame, slices: Slices, columns: Sequence[str], limit: int
) -> DataFrame:
    """Interpolate between anchors: non-null values with their row number within the slice (``_row_<column>``)."""
    anchors_df = (
        slices.assign(df)
        .withColumn("_row", row_number().over(slices.within))
        .withColumns(
            {f"_row_{name}": expr(f"nvl2(`{name}`, _row, NULL)") for name in columns}
        )
    )
    neighbour_exprs = {}
    for field in _anchor_fields(columns):
        neighbour_exprs[f"_previous{field}"] = _previous_non_null(field, slices.within)
        neighbour_exprs[f"_following{field}"] = _next_non_null(field, slices.within)
    neighbours_df = anchors_df.withColumns(neighbour_exprs)
    if slices.cut_count:
        neighbours_df = slices.attach(
            neighbours_df, _cross_slice_anchors(anchors_df, slices, columns)
        ).withColumns(
            {name: coalesce(name, f"_beyond{name}") for name in neighbour_exprs}
        )
    filled_df = neighbours_df.withColumns(
        {name: _interpolated_value(name, limit) for name in columns}
    )
    return filled_df.select(*df.columns, LONG_SERIES, SLICE)


def _cross_slice_anchors(
    anchors_df: DataFrame, slices: Slices, columns: Sequence[str]
) -> DataFrame:
    """Return the nearest anchors outside each slice, with row numbers relative to that slice's start."""
    window, offset = slices.across, col("_offset")
    boundary_aggs = {}
    offset_exprs = {}
    cross_slice_exprs = {}
    for field, row_field in _anchor_fields(columns).items():
        shift = offset if field == row_field else 0
        first, last = f"_first{field}", f"_last{field}"
        boundary_aggs |= {
            first: min_by(field, row_field),
            last: max_by(field, row_field),
        }
        offset_exprs |= {first: col(first) + shift, last: col(last) + shift}
        cross_slice_exprs[f"_beyond_previous{field}"] = (
            _previous_non_null(last, window) - shift
        )
        cross_slice_exprs[f"_beyond_following{field}"] = (
            _next_non_null(first, window) - shift
        )
    return materialize_as_literal(
        slices.summarize(
            anchors_df, count("*").alias("_rows"), *alias_columns(boundary_aggs)
        )
        .withColumn("_offset", F.sum("_rows").over(window) - col("_rows"))
        .withColumns(offset_exprs)
        .select(LONG_SERIES, SLICE, *alias_columns(cross_slice_exprs))
    )


def _anchor_fields(columns: Sequence[str]) -> dict[str, str]:
    """Map each column's anchor fields (value and row number) to its row-number field."""
    return {
        field: f"_row_{name}" for name in columns for field in (name, f"_row_{name}")
    }


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _next_non_null(column: str, window: WindowSpec) -> Column:
    # ``first`` over a frame that ends at ``unboundedFollowing`` would take quadratic time.
    return expr(f"lead(`{column}`) IGNORE NULLS").over(window)


def _interpolated_value(name: str, limit: int) -> Column:
    prev_value = f"`_previous{name}`"
    next_value = f"`_following{name}`"
    prev_dist = f"(_row - `_previous_row_{name}`)"
    next_dist = f"(`_following_row_{name}` - _row)"
    interpolated = f"{prev_value} + ({next_value} - {prev_value}) * {prev_dist} / ({prev_dist} + {next_dist})"
    fill_value = f"CASE WHEN least({prev_dist}, {next_dist}) <= {limit:d} THEN coalesce({interpolated}, {prev_value}, {next_value}) END"
    return expr(f"coalesce(`{name}`, {fill_value})")
