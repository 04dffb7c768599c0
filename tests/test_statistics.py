"""Check quantiles, distributions and correlations against NumPy and pandas, and approximations against error bounds."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, floor, lit, replace

from motecast.functions.calendar import from_epoch_hour
from motecast.operators import correlation, distributions, metrics, profiling, quantiles
from motecast.operators.autocorrelation import autocorrelation
from motecast.operators.slicing import SeriesSpec
from motecast.plans import descriptive, quality
from motecast.scratch import create_local_table
from tests.builders import create_input_df, collect_sorted_tuples


def create_grouped_values_df(spark, values_by_key):
    rows = [
        (key, i, float(value))
        for key, values in values_by_key.items()
        for i, value in enumerate(values)
    ]
    return create_local_table(
        spark, [*rows, ("blank", 0, None)], "key string, id int, value double"
    )


def from_pandas_with_nulls(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def kernel_density(values, x):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    return np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )


def assert_matrix_close(result, expected, tolerance):
    actual = result.toPandas().pivot(index="var_x", columns="var_y", values="r")
    np.testing.assert_allclose(
        actual.loc[expected.index, expected.columns], expected, rtol=0, atol=tolerance
    )


@pytest.fixture(scope="module")
def variables():
    """Return continuous, heavily tied, near-constant and constant columns, each with nulls in different rows."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=3000)
    pdf = pd.DataFrame(
        {
            "smooth": np.exp(base),
            "rain": np.maximum(0, rng.normal(size=3000) - base - 1.5).round(1),
            "narrow": 1e6 + base + rng.normal(size=3000),
            "constant": 0.1,
        }
    )
    return pdf.mask(rng.random(pdf.shape) < 0.1)


def test_quantiles_match_numpy(spark, tiny_slices):
    rng = np.random.default_rng(2)
    samples = {
        "wide": rng.normal(size=501),
        "tied": rng.integers(0, 4, 100),
        "pair": [1, 2],
        "one": [7],
    }
    result = quantiles.quantiles(
        create_grouped_values_df(spark, samples),
        ["value"],
        ["key"],
        {"p0": 0, "p37": 0.37, "p100": 1},
    )
    assert {
        key: percentiles
        for key, *percentiles in collect_sorted_tuples(
            result, "key", "p0", "p37", "p100"
        )
    } == {
        key: pytest.approx(np.quantile(values, [0, 0.37, 1]).tolist())
        for key, values in samples.items()
    }


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    df = create_grouped_values_df(spark, {"skewed": [1, 2, 3, 10], "stuck": [4, 4, 4]})
    assert collect_sorted_tuples(quantiles.box_stats(df, "value", ["key"])) == [
        ("skewed", 4, 1.75, 2.5, 4.75, 1.0, 4.75, 1),
        ("stuck", 3, 4.0, 4.0, 4.0, 4.0, 4.0, 0),
    ]
    assert collect_sorted_tuples(quantiles.outliers(df, "value", ["key"])) == [
        ("skewed", 3, 10.0, "high", 9.25)
    ]


def test_describe_includes_all_null_column(spark):
    df = create_local_table(spark, [(3, None)], "one int, none double")
    assert collect_sorted_tuples(quantiles.describe(df, ["one", "none"])) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 3.0, None, *[3.0] * 5),
    ]


def test_approximate_quartiles_rank_error_is_within_one_percent(spark):
    df = spark.range(0, 200_000, numPartitions=7).select(
        lit(1).alias("key"), (col("id") * 7919 % 200_000)
    )
    estimate = quantiles.approximate_quartiles(
        df.toDF("key", "value"), "value", ["key"]
    ).first()
    assert (estimate.n, estimate.min_value, estimate.max_value) == (200_000, 0, 199_999)
    assert [estimate.q1, estimate["median"], estimate.q3] == pytest.approx(
        [50_000, 100_000, 150_000], abs=2000
    )


def test_approximate_coverage_is_within_five_percent(spark):
    readings_df = spark.range(240_000).select(
        replace((col("id") % 6000).cast("string"), lit("5999")).alias("code_station"),
        from_epoch_hour(floor(col("id") / 12_000)).alias("datetime_debut"),
        lit(1.0).alias("pm25_brute"),
    )
    [(_, n_rows, *estimates)] = collect_sorted_tuples(
        quality.approximate_monthly_coverage(readings_df)
    )
    assert n_rows == 240_000
    assert estimates == pytest.approx([6000, 120_000], rel=0.05)


def test_histogram_includes_max_in_last_bin_and_pads_constant_range(spark):
    result = distributions.histograms(
        create_grouped_values_df(spark, {"ramp": range(5), "stuck": [3, 3]}),
        ["value"],
        ["key"],
        bins=2,
    )
    assert collect_sorted_tuples(result.drop("variable")) == [
        ("ramp", 0, 0.0, 2.0, 2, 0.2),
        ("ramp", 1, 2.0, 4.0, 3, 0.3),
        ("stuck", 0, 2.5, 3.0, 0, 0.0),
        ("stuck", 1, 3.0, 3.5, 2, 2.0),
    ]


@pytest.mark.parametrize(
    ("estimate", "share_of_peak"),
    [
        (distributions.density_curves, 0),
        (distributions.approximate_density_curves, 0.01),
    ],
)
def test_density_curves_match_gaussian_kde(spark, estimate, share_of_peak):
    rng = np.random.default_rng(3)
    samples = {"skewed": rng.lognormal(size=2000), "pair": np.array([1.0, 2.0])}
    samples["spike"] = np.append(rng.normal(size=9000), 3000.0)
    curves = estimate(
        create_grouped_values_df(spark, samples | {"stuck": [1, 1]}), ["value"], ["key"]
    ).toPandas()
    assert set(curves.key) == set(samples)
    for key, curve in curves.sort_values("point").groupby("key"):
        values = samples[key]
        x = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 1000
        )
        exact = kernel_density(values, x)
        np.testing.assert_allclose(curve.x, x, atol=1e-9)
        np.testing.assert_allclose(
            curve.density, exact, rtol=1e-9, atol=1e-12 + share_of_peak * exact.max()
        )


def test_pearson_matches_pandas(spark, variables):
    assert_matrix_close(
        correlation.pearson_matrix(from_pandas_with_nulls(spark, variables)),
        variables.corr(),
        1e-9,
    )


def test_spearman_matches_pandas_when_rank_table_is_too_large_to_broadcast(
    spark, tiny_slices, no_broadcast, variables
):
    assert_matrix_close(
        correlation.spearman_matrix(from_pandas_with_nulls(spark, variables)),
        variables.corr("spearman"),
        1e-9,
    )


def test_approximate_spearman_is_within_tolerance_for_near_constant_column(
    spark, variables
):
    estimate = correlation.approximate_spearman_matrix(
        from_pandas_with_nulls(spark, variables), list(variables)
    )
    assert_matrix_close(estimate, variables.corr("spearman"), 0.01)


def test_scatter_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match=r"Unknown columns \['snow'\]"):
        descriptive.pm25_weather_scatter(
            create_input_df(spark, "station_hours", []), ["snow"]
        )


def test_partial_autocorrelation_matches_yule_walker_solution(spark, tiny_slices):
    values = np.random.default_rng(4).normal(size=300).cumsum()
    df = create_grouped_values_df(
        spark, {"walk": values, "short": [1, 2, 3], "stuck": [0.1] * 50}
    )
    lags = (
        autocorrelation(df, SeriesSpec(["key"], ["id"]), "value", max_lag=10)
        .toPandas()
        .sort_values("lag")
    )
    assert lags.key.value_counts().to_dict() == {"walk": 11, "short": 3}
    centred = values - values.mean()
    acf = np.correlate(centred, centred, "full")[299:310] / (centred @ centred)
    toeplitz = acf[abs(np.subtract.outer(range(10), range(10)))]
    pacf = [
        1,
        *(
            np.linalg.solve(toeplitz[:order, :order], acf[1 : order + 1])[-1]
            for order in range(1, 11)
        ),
    ]
    np.testing.assert_allclose(
        lags[lags.key == "walk"][["acf", "pacf"]].T, [acf, pacf], atol=1e-9
    )


def test_classification_report_matches_known_values(spark):
    pairs = [(1, 1), (1, 1), (1, 0), (0, 1), (0, 0), (None, 1), (2, 1)]
    scores_df = metrics.binary_scores(
        create_local_table(spark, pairs, "y_true int, y_pred int"), []
    )
    f1_scores = dict(
        collect_sorted_tuples(
            metrics.classification_report(scores_df, []), "line", "f1_score"
        )
    )
    expected = {
        "class_0": 0.5,
        "class_1": 2 / 3,
        "accuracy": 0.6,
        "macro_avg": 7 / 12,
        "weighted_avg": 0.6,
    }
    assert f1_scores == pytest.approx(expected)


def test_first_non_null_by_key_selects_each_column_independently(spark):
    records = [
        ("a", 3, "new", 3.0),
        ("a", 1, None, 1.0),
        ("a", 2, "", None),
        ("b", 4, None, None),
        (None, 0, "x", 0.0),
    ]
    df = create_local_table(
        spark, records, "key string, id int, name string, lat double"
    )
    result = profiling.first_non_null_by_key(
        df, "key", "id", ["name", "lat"], {"n": count("*")}
    )
    assert collect_sorted_tuples(result) == [("a", "", 1.0, 3), ("b", None, None, 1)]
