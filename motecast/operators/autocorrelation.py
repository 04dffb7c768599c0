"""Autocorrelation and partial autocorrelation of ordered series, with 95% confidence bands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    reverse,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from motecast.operators.joins import lookup_join
from motecast.operators.slicing import SeriesSpec
from motecast.operators.windows import add_row_features, lagged

_Z_95 = 1.96


def autocorrelation(
    df: DataFrame, series: SeriesSpec, value_col: str, max_lag: int = 48
) -> DataFrame:
    """Return ``n``, ``acf``, ``acf_band``, ``pacf`` and ``pacf_band`` for each series and ``lag``.

    Nulls are dropped first. Lags are measured in rows, from 0 to the smaller of ``max_lag`` and n - 1.
    Autocovariances are not adjusted for the number of pairs. ``acf_band`` follows Bartlett's formula.
    A constant series produces no rows.
    """
    keys = list(series.keys)
    values_df = df.select(*keys, *series.order, *series.ids, value_col).dropna(
        subset=[*keys, value_col]
    )
    slices = series.sliced(values_df, before=max_lag)
    lags = {
        f"_lag{offset}": lagged("_centred", offset) for offset in range(1, max_lag + 1)
    }
    product_sums_sql = ", ".join(
        f"sum(_centred * {name})" for name in ["_centred", *lags]
    )
    sums_df = (
        add_row_features(_add_centred_values(values_df, keys, value_col), slices, lags)
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            array_compact(expr(f"array({product_sums_sql})")).alias("_sums"),
        )
        .where(col("n") > 0)
    )
    acf = col("_acf")
    lag = col("lag")
    n = col("n")
    lower_lag_acf = F.slice(acf, 2, greatest(lag - 1, lit(0)))
    sum_of_squares = aggregate(lower_lag_acf, lit(0.0), lambda acc, r: acc + r * r)
    white_noise_band = when(lag == 0, 0.0).otherwise(_Z_95 / sqrt(n))
    return (
        sums_df.withColumn(
            "_acf", transform("_sums", lambda s: try_divide(s, col("_sums")[0]))
        )
        .withColumn("_pacf", _durbin_levinson(acf))
        .select("*", posexplode(acf).alias("lag", "acf"))
        .select(
            *keys,
            "lag",
            "n",
            "acf",
            (white_noise_band * sqrt(1 + 2 * sum_of_squares)).alias("acf_band"),
            get("_pacf", lag).alias("pacf"),
            white_noise_band.alias("pacf_band"),
        )
    )


def _add_centred_values(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Add ``_centred``, the value minus the mean of its series, and drop constant series."""
    mean = when(F.min(value_col) < F.max(value_col), avg(value_col)).alias("_mean")
    means_df = df.groupBy(*keys).agg(mean)
    if keys:
        df = lookup_join(df, means_df, keys)
    else:
        df = df.withColumn("_mean", lit(means_df.first()[0]).cast("double"))
    return df.dropna(subset="_mean").withColumn(
        "_centred", col(value_col) - col("_mean")
    )


def _durbin_levinson(acf: Column) -> Column:
    """Return the PACF (the last Yule-Walker coefficient of each order) from the ACF array r(0), r(1), ..."""

    def dot(left: Column, right: Column) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    def build_state(ar_coefficients: Column, pacf: Column) -> Column:
        state_schema = "struct<weights: array<double>, partials: array<double>>"
        return struct(ar_coefficients, pacf).cast(state_schema)

    def increment_order(state: Column, next_acf: Column) -> Column:
        ar_coefficients = state["weights"]
        lower_lag_acf = F.slice(acf, 2, size(ar_coefficients))
        next_pacf = try_divide(
            next_acf - dot(ar_coefficients, reverse(lower_lag_acf)),
            1 - dot(ar_coefficients, lower_lag_acf),
        )

        def update_state(coefficient: Column) -> Column:
            updated_coefficients = zip_with(
                ar_coefficients,
                reverse(ar_coefficients),
                lambda a, b: a - coefficient * b,
            )
            return build_state(
                array_append(updated_coefficients, coefficient),
                array_append(state["partials"], coefficient),
            )

        # Wrap the coefficient in a one-element array so that it is evaluated once rather than at every use.
        return transform(array(next_pacf), update_state)[0]

    initial_state = build_state(array(), array(lit(1.0)))
    return aggregate(
        F.slice(acf, 2, size(acf)),
        initial_state,
        increment_order,
        lambda state: state["partials"],
    )
