"""Range partitioning for window operations on series that are too long for one task.

``Window.partitionBy(station)`` sends a whole station to one task. Here a long series is salted by
range instead: a hash sample of its rows gives slice boundaries in the full sort order, and windows
are partitioned by station and slice. Because the boundaries include the tie-breaking id, even rows
that share a timestamp can be split. Short series are never split.

Windows can span slice boundaries in one of two ways:

* ``Slices.overlap`` replicates nearby rows from adjacent slices, for bounded frames;
* ``Slices.summarize`` and ``Slices.attach`` join one row of aggregates per slice, for unbounded frames.

The sample only determines the boundaries, so results are exact. The boundaries are fixed before the
main job starts, which makes a row's slice a pure function of the row and any task safe to retry.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from motecast.operators.reshape import add_pushdown_barrier
from motecast.scratch import materialize, materialize_columns, materialize_as_literal

MIN_SLICE_ROWS_SETTING = "spark.motecast.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
MAX_SLICES = 32_768
# Target rows per sort or aggregation task when the task count scales with the row count.
TASK_ROWS = 250_000

SLICE = "_slice"
LONG_SERIES = "_long_series"
IS_OVERLAP = "_borrowed"

_SLICES_PER_PARTITION = 16
# A series of up to this many slices is left unsplit, which is cheaper than propagating totals across slices.
_SPLIT_THRESHOLD_SLICES = 3
_MIN_SAMPLES_PER_SLICE = 128
# Samples per slice for each row of window extent; this limits the overlap to an eighth of the slice size.
_SAMPLES_PER_OVERLAP_ROW = 8
# One task sorts the sample for this many boundaries.
_BOUNDARIES_PER_TASK = 64


def rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return a slice size that uses all shuffle partitions without exceeding ``MAX_SLICES`` slices."""
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(MAX_SLICES, _SLICES_PER_PARTITION * num_partitions)
    return max(min_rows, total_rows // num_slices + 1)


def sample_for_sizing(df: DataFrame, id_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Return a sample dense enough to detect slice-sized groups, and the number of input rows per sampled row."""
    stride = max(1, rows_per_slice(df.sparkSession, 0) // _MIN_SAMPLES_PER_SLICE)
    return _sample(df, id_cols, stride), stride


def _sample(df: DataFrame, id_cols: Sequence[str], stride: int) -> DataFrame:
    """Sample about one row in ``stride``. Samples only affect partitioning, never results.

    The hash filter on ``id_cols`` is pushed down to the scan, so unsampled rows are not parsed.
    """
    return (
        df.where(xxhash64(*id_cols) % stride == 0)
        if id_cols
        else df.sample(fraction=1 / stride, seed=0)
    )


@dataclass(frozen=True)
class SeriesSpec:
    """A series definition: rows are grouped by ``keys`` and sorted by ``order``, then by ``ids``.

    Sorting is ascending with nulls first, and must leave no ties. Without keys the whole table is
    one series.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ids: Sequence[str] = ()

    @property
    def key(self) -> Column:
        """The series key as a single column; a constant if there are no keys."""
        return struct(*self.keys) if self.keys else lit(0)

    @property
    def place(self) -> Column:
        """The composite sort key: a struct of the series key, order columns and ids."""
        return struct(self.key.alias("_key"), *self.order, *self.ids)

    def sliced(
        self, df: DataFrame, before: int = 0, after: int = 0, in_memory: bool = False
    ) -> Slices:
        """Choose slice boundaries for windows of ``before`` preceding and ``after`` following rows.

        This scans the sort columns once, and again if a series is long. ``df`` must return the same
        rows on every evaluation; materialize expensive or nondeterministic input. With
        ``in_memory``, slices are capped at about ``TASK_ROWS`` rows as long as ``MAX_SLICES`` allows it.
        """
        total_rows, max_series_rows = self._estimate_sizes(df)
        slice_size = rows_per_slice(df.sparkSession, total_rows)
        if in_memory:
            slice_size = min(
                slice_size,
                max(TASK_ROWS // _SPLIT_THRESHOLD_SLICES, total_rows // MAX_SLICES + 1),
            )
        if max_series_rows <= _SPLIT_THRESHOLD_SLICES * slice_size:
            return Slices(
                self,
                before,
                after,
                cuts=None,
                cut_count=0,
                longest_uncut=max_series_rows,
                total_rows=total_rows,
            )
        samples_per_slice = max(
            _MIN_SAMPLES_PER_SLICE, _SAMPLES_PER_OVERLAP_ROW * (before + after)
        )
        stride = max(1, slice_size // samples_per_slice)
        spacing = max(slice_size // stride, before + 1, after)
        sample_df = _sample(df, self._identity, stride).select(
            self.place.alias("place"), lit(0).alias("range")
        )
        if (num_ranges := total_rows // (stride * spacing * _BOUNDARIES_PER_TASK)) > 1:
            sample_df = (
                materialize(sample_df)
                .repartitionByRange(num_ranges, "place")
                .withColumn("range", spark_partition_id())
            )
        boundaries = materialize_as_literal(
            _slice_boundaries(sample_df, spacing, before, after)
        )
        num_boundaries, key_hashes = boundaries.selectExpr(
            "size(place)", "array_distinct(transform(place, p -> hash(p._key)))"
        ).first()
        return Slices(
            self,
            before,
            after,
            boundaries,
            num_boundaries,
            _SPLIT_THRESHOLD_SLICES * slice_size,
            total_rows,
            tuple(key_hashes),
        )

    @property
    def _identity(self) -> list[str]:
        """Columns that uniquely identify a row. Preferring ``ids`` lets sampling run before timestamps are parsed."""
        return [*self.keys, *(self.ids or self.order)]

    def _estimate_sizes(self, df: DataFrame) -> tuple[int, int]:
        """Estimate the row counts of the table and of its longest series."""
        sample_df, stride = sample_for_sizing(df, self._identity)
        series_counts = sample_df.groupBy(*self.keys).count()
        total_count, max_count = series_counts.selectExpr(
            "zeroifnull(sum(count))", "zeroifnull(max(count))"
        ).first()
        return total_count * stride, max_count * stride


def _slice_boundaries(
    sample_df: DataFrame, spacing: int, before: int, after: int
) -> DataFrame:
    """Return one row of parallel arrays that describe the slice boundaries in ascending order.

    The sample is a subset of the input, so going back ``before`` sampled rows from a boundary
    covers at least ``before`` input rows, however skewed the series is. The same holds for ``after``.
    Each ``range`` of the sample is processed by a separate task.
    """
    range_window = Window.partitionBy("range", "place._key")
    ordered_window = range_window.orderBy("place")
    candidates = sample_df.select(
        "place",
        lag("place", before).over(ordered_window).alias("lend_from"),
        lead("place", after).over(ordered_window).alias("lend_until"),
        row_number().over(ordered_window).alias("number"),
        count("*").over(range_window).alias("samples"),
    )
    is_long = col("samples") > _SPLIT_THRESHOLD_SLICES * spacing
    boundaries = candidates.where(
        is_long & (col("number") % spacing == 0) & col("lend_until").isNotNull()
    )
    numbered_df = boundaries.withColumn(
        "ordinal", row_number().over(Window.partitionBy("place._key").orderBy("place"))
    )
    boundary = struct("place", "lend_from", "lend_until", "ordinal")
    return numbered_df.agg(sort_array(collect_list(boundary)).alias("cuts")).select(
        "cuts.place", "cuts.lend_from", "cuts.lend_until", "cuts.ordinal"
    )


@dataclass(frozen=True)
class Slices:
    """The slice boundaries of a table's long series. Pass it in place of a ``SeriesSpec`` to reuse them."""

    series: SeriesSpec
    before: int
    after: int
    cuts: DataFrame | None
    cut_count: int
    longest_uncut: int
    total_rows: int
    cut_key_hashes: Sequence[int] = ()

    def sliced(
        self, df: DataFrame, before: int = 0, after: int = 0, in_memory: bool = False
    ) -> Slices:
        """Return these slices after checking that their overlap covers the requested window extent."""
        if before > self.before or after > self.after:
            raise ValueError(
                f"These slices reach {self.before} rows back and {self.after} ahead."
            )
        return self

    @functools.cached_property
    def whole(self) -> WindowSpec:
        """An unordered window over the rows of one slice."""
        return Window.partitionBy(*self.series.keys, LONG_SERIES, SLICE)

    @functools.cached_property
    def within(self) -> WindowSpec:
        """An ordered window over the rows of one slice."""
        return self.whole.orderBy(*self.series.order, *self.series.ids)

    @functools.cached_property
    def across(self) -> WindowSpec:
        """An ordered window over the slice summaries of one series."""
        return Window.partitionBy(LONG_SERIES).orderBy(SLICE)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE`` and ``LONG_SERIES``, a numeric series id that is null for unsplit series."""
        sliced_df = self._locate(df)
        return (
            sliced_df.withColumn(LONG_SERIES, self._long_series_number())
            if self.cut_count
            else sliced_df
        )

    def spread(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition by ``partition_cols``, targeting at most about ``TASK_ROWS`` rows per partition.

        By default Spark sizes tasks by compressed bytes, which gives each millions of narrow rows.
        """
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            max(parallelism, self.total_rows // TASK_ROWS + 1), *partition_cols
        )

    def overlap(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE`` and replicate rows near a boundary into the adjacent slice, flagged as ``IS_OVERLAP``."""
        if not self.cut_count:
            return self._locate(df)
        slice_id = col(SLICE)
        sort_key = self._place_if_cut
        overlaps_previous = sort_key < get(self._lookup("lend_until"), slice_id - 1)
        overlaps_next = sort_key >= get(self._lookup("lend_from"), slice_id)
        offsets = sequence(
            when(overlaps_previous, -1).otherwise(0),
            when(overlaps_next, 1).otherwise(0),
        )
        return (
            self._locate(df)
            .withColumn("_shift", offsets)
            .withColumn("_shift", explode_outer("_shift"))
            .withColumns(
                {SLICE: slice_id + col("_shift"), IS_OVERLAP: col("_shift") != 0}
            )
            .drop("_shift")
        )

    def summarize(self, sliced_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate each slice of the long series, returning at most two rows per boundary."""
        long_df = sliced_df.where(col(LONG_SERIES).isNotNull())
        return long_df.groupBy(LONG_SERIES, SLICE).agg(*aggregates)

    def attach(self, sliced_df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Left join each row to its slice's summary; ``MAX_SLICES`` bounds the size of the broadcast."""
        joined_df = sliced_df.join(broadcast(summaries), [LONG_SERIES, SLICE], "left")
        return joined_df.select(
            *dict.fromkeys([*sliced_df.columns, *summaries.columns])
        )

    def release(self, sliced_df: DataFrame) -> DataFrame:
        """Drop the overlap rows and helper columns that slicing added."""
        if IS_OVERLAP in sliced_df.columns:
            sliced_df = sliced_df.where(~col(IS_OVERLAP))
        return sliced_df.drop(SLICE, LONG_SERIES, IS_OVERLAP)

    def apply_separately(
        self, df: DataFrame, transform: Callable[[DataFrame, Slices], DataFrame]
    ) -> DataFrame:
        """Apply a chain of operators to the short and long series separately, and union the results.

        Every operator reshuffles the long series. Processed separately, the short series stay
        partitioned and sorted by key and need only one shuffle for the whole chain. The two are
        separated by key alone, so rows of short series are never compared with the slice boundaries.
        """
        if not self.cut_count:
            return transform(df, self)
        long_keys = broadcast(self.cuts.select(explode("place._key").alias("_cut_key")))
        short_df, long_df = (
            df.join(long_keys, self.series.key == col("_cut_key"), how)
            for how in ("anti", "semi")
        )
        return transform(short_df, replace(self, cuts=None, cut_count=0)).unionByName(
            transform(materialize_columns(long_df), self)
        )

    @functools.cached_property
    def _place_if_cut(self) -> Column:
        """A row's sort key; null for an unsplit series, which leaves the row in slice 0 without any comparison."""
        if not (self.series.keys and self.cut_key_hashes):
            return self.series.place
        return when(
            F.hash(self.series.key).isin(*self.cut_key_hashes), self.series.place
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        """Find each row's slice by a binary search over the boundaries, unrolled into generated code."""
        unsplit_defaults = {SLICE: lit(0), LONG_SERIES: lit(None).cast("int")}
        if not self.cut_count:
            return df.withColumns(unsplit_defaults)
        slice_id = col(SLICE)
        sort_key = col("_place")
        boundaries = self._lookup("place")
        df = df.withColumns({**unsplit_defaults, "_place": self._place_if_cut})
        for bit in reversed(range(self.cut_count.bit_length())):
            at_or_after_boundary = sort_key >= get(boundaries, slice_id + (2**bit - 1))
            df = df.withColumn(
                SLICE, slice_id + when(at_or_after_boundary, 2**bit).otherwise(0)
            )
        # Block predicate pushdown: a later filter on the slice would double in size at each search step.
        return add_pushdown_barrier(df.drop("_place"), SLICE)

    def _lookup(self, column: str) -> Column:
        return self.cuts.select(column).scalar()

    def _long_series_number(self) -> Column:
        """Derive a series id from its first boundary, found via the boundary at either end of the row's slice."""
        boundaries = self._lookup("place")
        ordinals = self._lookup("ordinal")
        return coalesce(
            *(
                when(
                    get(boundaries, index)["_key"] == self.series.key,
                    index - get(ordinals, index),
                )
                for index in (col(SLICE) - 1, col(SLICE))
            )
        )
