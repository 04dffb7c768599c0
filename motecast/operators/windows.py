"""Row-based lags, trailing means and look-ahead maxima, computed in one shuffle."""

import functools
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, lit, try_divide, when, zeroifnull
from pyspark.sql.types import DataType

from motecast.operators.runs import SortedRuns, Step, compute_by_slice
from motecast.operators.slicing import SeriesSpec, Slices

_BLOCK_ROWS = 24


class RowFeature(NamedTuple):
    """A window expression that reads at most ``before`` preceding and ``after`` following rows.

    ``on_runs`` is the equivalent vectorized implementation.
    """

    over: Callable[[WindowSpec], Column]
    on_runs: Step
    before: int = 0
    after: int = 0


def lagged(column: str, steps: int) -> RowFeature:
    """The value of ``column`` lagged by ``steps`` rows."""

    def compute_vectorized(runs: SortedRuns) -> pa.Array:
        return runs.columns[column].take(
            pa.array(runs.numbers - steps, mask=runs.earlier < steps)
        )

    return RowFeature(
        lambda window: F.lag(column, steps).over(window),
        compute_vectorized,
        before=steps,
    )


def trailing_mean(column: str, steps: int, min_periods: int) -> RowFeature:
    """The mean of the previous ``steps`` rows; null unless at least ``min_periods`` of them are non-null.

    Spark re-aggregates a sliding frame for every row, so the frame total is built from lagged sums
    of short blocks, which all means of a column share. A difference of running sums would be
    cheaper still, but one huge value would cause precision loss in every later mean.
    """

    def build_window_expr(window: WindowSpec) -> Column:
        def block_sum(offset: int) -> Column:
            block_window = window.rowsBetween(1 - min(_BLOCK_ROWS, steps - offset), 0)
            return zeroifnull(
                F.lag(F.sum(column).over(block_window), offset + 1).over(window)
            )

        running_count = F.count(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        count = F.lag(running_count, 1, 0).over(window) - F.lag(
            running_count, steps + 1, 0
        ).over(window)
        total = sum(block_sum(offset) for offset in range(0, steps, _BLOCK_ROWS))
        return when(count >= min_periods, try_divide(total, count))

    def compute_vectorized(runs: SortedRuns) -> pa.Array:
        values, is_valid = runs.values(column)
        rolling_sum = functools.cache(
            lambda size: sum(
                runs.shifted(values, lag, 0.0) for lag in reversed(range(size))
            )
        )
        block_sums = {
            offset: rolling_sum(min(_BLOCK_ROWS, steps - offset))
            for offset in range(0, steps, _BLOCK_ROWS)
        }
        total = sum(
            runs.shifted(sums, offset + 1, 0.0) for offset, sums in block_sums.items()
        )
        preceding_count = np.cumsum(is_valid) - is_valid
        count = (
            preceding_count
            - preceding_count[runs.numbers - np.minimum(runs.earlier, steps)]
        )
        return pa.array(total / np.maximum(count, 1), mask=count < max(min_periods, 1))

    return RowFeature(build_window_expr, compute_vectorized, before=steps)


def forward_max(column: str, steps: int) -> RowFeature:
    """The maximum over the next ``steps`` rows; null if fewer rows remain in the series."""

    def build_window_expr(window: WindowSpec) -> Column:
        is_complete = lead(lit(True), steps).over(window)
        return when(is_complete, F.max(column).over(window.rowsBetween(1, steps)))

    def compute_vectorized(runs: SortedRuns) -> pa.Array:
        values, is_valid = runs.values(column, -np.inf)
        lead_offsets = range(-steps, 0)
        has_value = runs.largest(is_valid, lead_offsets, False) & (runs.later >= steps)
        return pa.array(runs.largest(values, lead_offsets, -np.inf), mask=~has_value)

    return RowFeature(build_window_expr, compute_vectorized, after=steps)


def shifted_trailing_max(column: str, steps: int) -> RowFeature:
    """The maximum over a window of ``steps`` rows that ends at the next row.

    A one-row lead is applied first, so the first value of a series is excluded from every window.
    """

    def build_window_expr(window: WindowSpec) -> Column:
        return F.max(lead(column).over(window)).over(window.rowsBetween(1 - steps, 0))

    def compute_vectorized(runs: SortedRuns) -> pa.Array:
        values, is_valid = runs.values(column, -np.inf)
        has_value = runs.largest(runs.shifted(is_valid, -1, False), range(steps), False)
        return pa.array(
            runs.largest(runs.shifted(values, -1, -np.inf), range(steps), -np.inf),
            mask=~has_value,
        )

    return RowFeature(build_window_expr, compute_vectorized, before=steps - 1, after=1)


def required_window_extent(features: Mapping[str, RowFeature]) -> tuple[int, int]:
    """Return the maximum number of preceding and following rows that the features read."""
    return (
        max(feature.before for feature in features.values()),
        max(feature.after for feature in features.values()),
    )


def feature_steps(
    df: DataFrame, series: SeriesSpec, features: Mapping[str, RowFeature]
) -> dict[str, tuple[Step, DataType]]:
    """Convert the features to ``compute_by_slice`` steps, inferring types from their window expressions."""
    window = Window.partitionBy(*series.keys).orderBy(*series.order)
    schema = df.select(*(feature.over(window) for feature in features.values())).schema
    return {
        name: (feature.on_runs, field.dataType)
        for (name, feature), field in zip(features.items(), schema)
    }


def add_row_features(
    df: DataFrame,
    series: SeriesSpec | Slices,
    features: Mapping[str, RowFeature],
    in_memory: bool = False,
) -> DataFrame:
    """Add one column per feature, computed within each series. Long series are split across tasks.

    ``in_memory`` is faster for several features of doubles, but passes every column of ``df`` through Arrow.
    """
    slices = series.sliced(df, *required_window_extent(features), in_memory)
    if in_memory:
        return compute_by_slice(df, slices, feature_steps(df, slices.series, features))
    window = slices.within
    feature_exprs = {name: feature.over(window) for name, feature in features.items()}
    return slices.release(slices.overlap(df).withColumns(feature_exprs))
