"""Helpers for schema validation and DataFrame reshaping."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, struct
from pyspark.sql.types import DoubleType, FloatType, NumericType

from motecast.functions.numbers import finite_or_null

VARIABLE = "variable"
VALUE = "value"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"Unknown columns {missing_columns}; the table has {df.columns}."
        )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: finite_or_null(col(name)) for name in float_columns})


def to_long_format(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``variable`` and ``value``, keeping ``id_columns`` and dropping null values."""
    require_columns(df, [*columns, *id_columns])
    values = [col(name).cast("double").alias(name) for name in columns]
    return df.unpivot(list(id_columns), values, VARIABLE, VALUE).where(
        col(VALUE).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that explodes each input row into one row per record of expressions."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))


def add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute an expensive column.

    Catalyst inlines a column's expression into each filter that references it. It cannot push down
    a filter on a generator's output, so the column is wrapped in a single-element ``explode``.
    """
    return df.withColumn(column, explode(array(column)))


def drop_unparsed(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where a parsed column is null, evaluating the parse expression only once."""
    return add_pushdown_barrier(df, column).where(col(column).isNotNull())
