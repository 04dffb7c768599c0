"""Histograms and Gaussian kernel density estimates (KDE), scaled independently for each group."""

import functools
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    rint,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from motecast.functions.numbers import finite_or_null
from motecast.operators.joins import Lookup
from motecast.operators.reshape import VALUE, VARIABLE
from motecast.operators.tallies import (
    ROW_WEIGHT,
    WeightedAggregates,
    to_weighted_long_format,
)

# Assigns a value on a bin edge to the upper bin despite floating-point error in the bin width.
_EDGE_TOLERANCE = 1e-9
_MIN_DENSITY = 1e-12
# Maximum |z * d| in the Taylor series in ``_kernel_density``. The error after k terms is below 2.5 * 0.45^k / k!.
_SERIES_ARGUMENT = 0.45


def histograms(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 30
) -> DataFrame:
    """Return ``bins`` equal-width bins from each group's minimum to its maximum, including empty bins.

    The last bin includes its upper edge, and a constant group spans its value +/- 0.5. Each group's
    density integrates to 1.
    """
    keys = [*by, VARIABLE]
    values_df = to_weighted_long_format(rows, columns, by).dropna(subset=keys)
    margin = when(F.min(VALUE) == F.max(VALUE), 0.5).otherwise(0.0)
    low = F.min(VALUE) - margin
    high = F.max(VALUE) + margin
    bin_specs = Lookup(
        values_df.groupBy(*keys).agg(
            F.sum(ROW_WEIGHT).alias("_n"),
            low.alias("_low"),
            ((high - low) / bins).alias("_width"),
        )
    )
    width = col("_width")
    bin_index = floor(try_divide(col(VALUE) - col("_low"), width) + _EDGE_TOLERANCE)
    counts_df = (
        bin_specs.join_to(values_df, keys)
        .groupBy(*keys, least(bin_index, lit(bins - 1)).cast("int").alias("bin"))
        .agg(F.sum(ROW_WEIGHT).alias("count"))
    )
    bin_low = col("_low") + col("bin") * width
    return _join_to_full_grid(bin_specs.table, counts_df, keys, "bin", bins).select(
        VARIABLE,
        *by,
        "bin",
        bin_low.alias("bin_low"),
        (bin_low + width).alias("bin_high"),
        zeroifnull("count").alias("n_values"),
        try_divide(zeroifnull("count"), col("_n") * width).alias("density"),
    )


def density_curves(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = (), points: int = 1000
) -> DataFrame:
    """Return a KDE, accurate to twelve digits, for each group with at least two distinct values.

    The bandwidth follows Scott's rule, and the grid extends half the data range beyond the minimum
    and maximum. Densities below 1e-12 are set to 0.
    """
    # Cutoff in bandwidths. Kernels beyond this distance contribute less than 1e-24 in total.
    cutoff = sqrt(2 * (55 + greatest(-log("_bandwidth"), lit(0))))
    curves_df = _kernel_density(rows, columns, by, points, cutoff, terms=12)
    density = col("density")
    return curves_df.withColumn(
        "density", when(density < _MIN_DENSITY, 0.0).otherwise(density)
    )


def approximate_density_curves(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = (), points: int = 1000
) -> DataFrame:
    """Approximate ``density_curves`` to within 1% of each curve's peak, at a much lower cost per group."""
    # Five bandwidths beyond the nearest grid point, a kernel has decayed to 4e-6 of its value at that point.
    cutoff = 5 + col("_step") / (2 * col("_bandwidth"))
    return _kernel_density(rows, columns, by, points, cutoff, terms=4)


def _kernel_density(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    points: int,
    cutoff: Column,
    terms: int,
) -> DataFrame:
    """Compute the KDE with a fast Gauss transform, so shuffle size does not grow with the row count.

    Let d and z be the offsets, in bandwidths, of a value and a grid point from the centre of a narrow
    bucket. Their kernel is exp(-z^2/2) * exp(-d^2/2) * exp(z * d). Expanding the last factor as a Taylor
    series in z reduces each bucket to a few sums, so only buckets are exploded to the grid points
    within ``cutoff``.
    """
    keys = [*by, VARIABLE]
    values_df = to_weighted_long_format(rows, columns, by).dropna(subset=keys)
    grids = Lookup(_density_grids(values_df, keys, points).withColumn("_reach", cutoff))
    start, step, bandwidth, cutoff, d, z = map(
        col, ("_start", "_step", "_bandwidth", "_reach", "_d", "_z")
    )
    position = (col(VALUE) - start) / bandwidth
    bucket_width = 2 * _SERIES_ARGUMENT / cutoff
    coefficients = itertools.accumulate(
        range(1, terms), lambda term, k: term * d * (1 / k), initial=col("_weight")
    )
    buckets_df = (
        grids.join_to(values_df, keys)
        .withColumn("_centre", rint(position / bucket_width) * bucket_width)
        .withColumn("_d", position - col("_centre"))
        .withColumn("_weight", col(ROW_WEIGHT) * exp(-d * d / 2))
        .groupBy(*grids.table.columns, "_centre")
        .agg(
            *(
                F.sum(coefficient).alias(f"_sum{k}")
                for k, coefficient in enumerate(coefficients)
            )
        )
    )
    centre = col("_centre")
    spacing = step / bandwidth
    first_point = greatest(floor((centre - cutoff) / spacing), lit(0)).cast("int")
    last_point = least(ceil((centre + cutoff) / spacing), lit(points - 1)).cast("int")
    series = functools.reduce(
        lambda acc, k: acc * z + col(f"_sum{k}"), reversed(range(terms)), lit(0.0)
    )
    kernel_sums_df = (
        buckets_df.withColumn("point", explode(sequence(first_point, last_point)))
        .withColumn("_z", col("point") * spacing - centre)
        .groupBy(*keys, "point")
        .agg(F.sum(exp(-z * z / 2) * series).alias("_kernels"))
    )
    density = zeroifnull("_kernels") / (col("_n") * bandwidth * math.sqrt(2 * math.pi))
    return _join_to_full_grid(
        grids.table, kernel_sums_df, keys, "point", points
    ).select(
        VARIABLE,
        *by,
        "point",
        (start + col("point") * step).alias("x"),
        density.alias("density"),
    )


def _density_grids(values_df: DataFrame, keys: Sequence[str], points: int) -> DataFrame:
    value_range = F.max(VALUE) - F.min(VALUE)
    grids_df = values_df.groupBy(*keys).agg(
        F.sum(ROW_WEIGHT).alias("_n"),
        (
            WeightedAggregates(values_df).deviation(VALUE) * F.sum(ROW_WEIGHT) ** -0.2
        ).alias("_bandwidth"),
        (F.min(VALUE) - value_range / 2).alias("_start"),
        (2 * value_range / (points - 1)).alias("_step"),
    )
    return grids_df.where((col("_step") > 0) & (finite_or_null(col("_bandwidth")) > 0))


def _join_to_full_grid(
    groups_df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    index: str,
    size: int,
) -> DataFrame:
    grid_df = groups_df.withColumn(index, explode(sequence(lit(0), lit(size - 1))))
    return grid_df.join(stats_df, [*keys, index], "left")
