"""Numeric expressions for null handling, ratios and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null where it is NaN or infinite."""
    return when(F.abs(value) < math.inf, value)


def non_negative_or_null(value: Column) -> Column:
    """Return ``value``, or null where it is negative."""
    return when(value >= 0, value)


def binary_or_null(value: Column) -> Column:
    """Return ``value``, or null where it is neither 0 nor 1."""
    return when(value.isin(0, 1), value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, tolerating small floating-point errors caused by summation order."""
    return rint(F.round(value * 10**decimals, 7)) / 10**decimals


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return ``numerator / denominator`` rounded half to even, or null if ``denominator`` is 0.

    Scales before dividing so that exact ties in a ratio of counts are not lost to floating-point error.
    """
    return rint(try_divide(numerator * float(10**decimals), denominator)) / 10**decimals


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum of ``value``, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
