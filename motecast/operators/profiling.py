"""Data profiling: table summaries, missing values and class balance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    expr,
    lit,
    min_by,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from motecast.functions.numbers import rounded_ratio, sum_or_zero
from motecast.operators.reshape import (
    explode_records,
    nullify_non_finite,
    alias_columns,
)


def first_non_null_by_key(
    df: DataFrame,
    key: str,
    order_col: str,
    attributes: Sequence[str],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Return the first non-null value of every attribute and the ``counts`` aggregates for each non-null key.

    Attributes rarely change, so rows are pre-aggregated by key and attributes. That step is a hash
    aggregation, whereas ``min_by`` on string columns would sort the whole input.
    """
    first_values = {
        name: min_by(name, when(col(name).isNotNull(), col(order_col)))
        for name in attributes
    }
    return (
        df.where(col(key).isNotNull())
        .groupBy(key, *attributes)
        .agg(F.min(order_col).alias(order_col), *alias_columns(counts))
        .groupBy(key)
        .agg(
            *alias_columns(first_values), *(F.sum(name).alias(name) for name in counts)
        )
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Return ``missing``, ``percent`` and ``rank`` for each column with null, NaN or infinite values."""
    sort_keys = [
        expr(f"struct(count(`{name}`) - count(*) AS negated, '{name}' AS name)")
        for name in df.columns
    ]
    missing_count = -col("column.negated")
    return (
        nullify_non_finite(df)
        .agg(
            F.count("*").alias("total"), sort_array(array(*sort_keys)).alias("columns")
        )
        .select("total", posexplode("columns").alias("place", "column"))
        .where(missing_count > 0)
        .select(
            col("column.name").alias("column_name"),
            missing_count.alias("missing"),
            rounded_ratio(100 * missing_count, col("total"), 1).alias("percent"),
            (col("place") + 1).alias("rank"),
        )
    )


def fill_rate(column: str, decimals: int = 3) -> Column:
    """Return an aggregate expression for the rounded fraction of rows in which ``column`` is non-null."""
    return rounded_ratio(F.count(column), F.count("*"), decimals)


def table_summary(
    df: DataFrame, key: str, time_col: Column, year_col: Column
) -> DataFrame:
    """Return one row with the row count, distinct key count, time range and distinct years."""
    return (
        df.select(key, time_col.alias("_time"), year_col.alias("_year"))
        .groupBy(key, "_year")
        .agg(
            F.count("*").alias("_rows"),
            F.min("_time").alias("_first"),
            F.max("_time").alias("_last"),
        )
        .agg(
            sum_or_zero("_rows").alias("n_rows"),
            count_distinct(key).alias("n_keys"),
            F.min("_first").alias("first_time"),
            F.max("_last").alias("last_time"),
            sort_array(collect_set("_year")).alias("years"),
        )
    )


def class_balance(counts_df: DataFrame, label_col: str) -> DataFrame:
    """Summarize per-label ``count`` values as three rows: class 0, class 1 and unlabelled.

    ``percent`` is relative to all rows, and ``labelled_share`` is relative to labelled rows only.
    """
    total = sum_or_zero("count")
    class_counts = {
        value: sum_or_zero(when(col(label_col) == value, col("count")))
        for value in (0, 1)
    }
    labelled_count = class_counts[0] + class_counts[1]
    records = (
        {
            label_col: lit(value).cast("int"),
            "n_rows": count,
            "percent": rounded_ratio(100 * count, total, 1),
            "labelled_share": when(
                lit(value is not None), try_divide(count, labelled_count)
            ),
        }
        for value, count in {**class_counts, None: total - labelled_count}.items()
    )
    return counts_df.select(explode_records(records))
