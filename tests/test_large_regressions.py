"""Tests for the logistic regression and yearly backtest code paths used on large training sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_add

from motecast.domain import LABEL, TIME
from motecast.ml import classifiers, packed, validation
from motecast.ml.experiment import Experiment, ModelSettings
from tests.builders import (
    create_input_df,
    make_edge_case_history,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def experiment(spark):
    return Experiment.on_history(
        create_input_df(spark, "station_hours", make_edge_case_history())
    )


@pytest.mark.parametrize(
    ("sample_rows", "separable"), [(20_000, False), (10, False), (300, True)]
)
def test_large_logistic_regression_matches_mllib_without_cached_vectors(
    experiment, monkeypatch, sample_rows, separable
):
    df = (
        experiment.rows.withColumn(LABEL, (col("pm25_lag1h") > 25).cast("int"))
        if separable
        else experiment.rows
    )
    expected = collect_sorted_tuples(
        Experiment(df, ["row_id"]).forecast(classifiers.fit_logistic), "row_id", "score"
    )
    monkeypatch.setattr(classifiers, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr("motecast.ml.binned._THRESHOLD_SAMPLE_ROWS", sample_rows)
    monkeypatch.delattr(classifiers, "LogisticRegression")
    scores = collect_sorted_tuples(
        Experiment(df, ["row_id"]).forecast(classifiers.fit_logistic), "row_id", "score"
    )
    np.testing.assert_allclose(scores, expected, atol=1e-3)


def test_backtest_reuses_packed_rows_across_years(experiment, monkeypatch):
    day_offset = -365 * (col("row_id") % 3)
    features_df = experiment.rows.drop("split").withColumn(
        TIME, timestamp_add("DAY", day_offset, TIME)
    )
    packed_row_counts = []
    original_keyed = packed.keyed
    monkeypatch.setattr(classifiers, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(
        packed,
        "keyed",
        lambda rows, ids: packed_row_counts.append(rows.count())
        or original_keyed(rows, ids),
    )
    model_settings = ModelSettings(tree_depth=1, forest_depth=1, forest_trees=3)
    ranking_df = validation.backtest(features_df, [2024, 2023], model_settings)
    assert (
        len(packed_row_counts) == 2
        and sum(packed_row_counts) == ranking_df.agg(F.max("n_train")).first()[0]
    )
    monkeypatch.setattr(
        validation, "Experiment", lambda rows, ids, parts: Experiment(rows, ids)
    )
    assert collect_sorted_tuples(ranking_df) == collect_sorted_tuples(
        validation.backtest(features_df, [2024, 2023], model_settings)
    )
