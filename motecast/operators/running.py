"""Running totals, running maxima, row numbers and positional selection for series of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, row_number, zeroifnull

from motecast.operators.slicing import LONG_SERIES, SLICE, SeriesSpec, Slices
from motecast.scratch import materialize, materialize_as_literal


def add_surrounding_totals(
    df: DataFrame, series: SeriesSpec | Slices, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_after``: each count summed over all preceding and following rows."""
    slices = series.sliced(df)
    sliced_df = slices.assign(df)
    slice_totals = slices.summarize(
        sliced_df, *(F.sum(name).alias(name) for name in count_cols)
    )
    offset_exprs = _surrounding_totals(count_cols, slices.across)
    offsets_df = slice_totals.select(
        LONG_SERIES,
        SLICE,
        *(expr.alias(f"_{name}") for name, expr in offset_exprs.items()),
    )
    local_totals = sliced_df.withColumns(_surrounding_totals(count_cols, slices.within))
    totals = slices.attach(local_totals, offsets_df).withColumns(
        {name: col(name) + zeroifnull(f"_{name}") for name in offset_exprs}
    )
    return slices.release(totals).drop(*(f"_{name}" for name in offset_exprs))


def _surrounding_totals(
    count_cols: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in count_cols:
        running_total = F.sum(name).over(cumulative_window)
        totals[f"{name}_before"] = running_total - col(name)
        totals[f"{name}_after"] = F.sum(name).over(full_window) - running_total
    return totals


def add_running_max(
    df: DataFrame, series: SeriesSpec, column: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``column`` over all preceding rows of the series."""
    slices = series.sliced(df)
    return slices.release(running_max_by_slice(df, slices, column, output_col))


def running_max_by_slice(
    df: DataFrame, slices: Slices, column: str, output_col: str
) -> DataFrame:
    """Like ``add_running_max``, but keep the slice columns so that grouping within a slice needs no shuffle."""

    def preceding_max(window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    sliced_df = slices.assign(df)
    prior_max_df = slices.summarize(sliced_df, F.max(column).alias(column)).select(
        LONG_SERIES, SLICE, preceding_max(slices.across).alias("_carried")
    )
    partitioned_df = slices.spread(sliced_df, *slices.series.keys, LONG_SERIES, SLICE)
    local_max_df = partitioned_df.withColumn(output_col, preceding_max(slices.within))
    return (
        slices.attach(local_max_df, prior_max_df)
        .withColumn(output_col, greatest(output_col, "_carried"))
        .drop("_carried")
    )


def add_row_number(
    df: DataFrame, series: SeriesSpec | Slices, output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number within each series."""
    counted_df = add_surrounding_totals(
        df.withColumn("_rows", lit(1)), series, ["_rows"]
    )
    return counted_df.select(*df.columns, (col("_rows_before") + 1).alias(output_col))


def add_rank(
    df: DataFrame, score: Column, tiebreak_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a unique, 1-based ``rank`` within each group, ordered by descending ``score`` with nulls last."""
    sort_keys = {"_unscored": score.isNull(), "_falling_score": -score}
    series = SeriesSpec(group_cols, list(sort_keys), [tiebreak_col])
    return add_row_number(materialize(df.withColumns(sort_keys)), series, "rank").drop(
        *sort_keys
    )


def flag_leading_fraction(
    df: DataFrame, series: SeriesSpec, fraction: float, output_col: str
) -> DataFrame:
    """Add a flag that is true for exactly the first ``floor(fraction * n)`` of the ``n`` rows.

    Only the slice that contains the cutoff is sorted; the table itself is not shuffled.
    """
    if series.keys:
        raise ValueError(
            "The leading share is taken of the whole table; give a series without keys."
        )
    slices = series.sliced(df)
    sliced_df = slices.assign(df)
    slice_sizes = sorted(sliced_df.groupBy(SLICE).count().collect())
    remaining = int(fraction * sum(size for _, size in slice_sizes))
    if not remaining:
        return df.withColumn(output_col, lit(False))
    for cutoff_slice, size in slice_sizes:
        if remaining <= size:
            break
        remaining -= size
    cutoff_df = (
        sliced_df.where(col(SLICE) == cutoff_slice)
        .withColumn("_number", row_number().over(slices.within))
        .where(col("_number") == remaining)
        .select(series.place.alias("place"))
    )
    return df.withColumn(
        output_col, series.place <= materialize_as_literal(cutoff_df).scalar()
    )
