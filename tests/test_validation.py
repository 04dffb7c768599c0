"""Tests for hyperparameter tuning and the yearly backtest, using synthetic history with a known signal."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, timestamp_add, when

from motecast.domain import LABEL, TIME
from motecast.jobs import modelling
from motecast.ml.experiment import Experiment, ModelSettings
from motecast.ml.validation import (
    PERSISTENCE,
    HYPERPARAMETERS,
    HyperparameterGrid,
    backtest,
    select_settings,
)
from tests.builders import (
    create_input_df,
    make_edge_case_history,
    collect_sorted_tuples,
)

GRID = HyperparameterGrid(tree_counts=(1, 5), depths=(1, 3), leaf_sizes=(50,))


@pytest.fixture(scope="module")
def experiment(spark):
    return Experiment.on_history(
        create_input_df(spark, "station_hours", make_edge_case_history())
    )


def with_flipped_labels(df, condition):
    return df.withColumn(LABEL, when(condition, 1 - col(LABEL)).otherwise(col(LABEL)))


def test_tuning_ranks_on_validation_set_and_tests_only_best_candidate(
    experiment, store
):
    modelling.tune_hyperparameters(experiment, store, GRID)
    ranking = store.read("settings_ranking").toPandas().sort_values("rank")
    sorted_by_f1 = ranking.sort_values(
        ["f1_score", *HYPERPARAMETERS], ascending=[False, True, True, True]
    )
    assert list(sorted_by_f1["rank"]) == [1, 2, 3, 4]
    train_size = experiment.training.size
    assert set(zip(ranking.n_fit, ranking.n_valid)) == {
        (train_size * 4 // 5, train_size - train_size * 4 // 5)
    }
    assert list(ranking.f1_score) == pytest.approx(
        list(2 * ranking.tp / (ranking.tp + ranking.fp + ranking.positives))
    )
    test_counts = ranking.filter(like="test_")
    assert test_counts.iloc[0].sum() == experiment.test.count() and test_counts[
        1:
    ].isna().all(axis=None)
    assert collect_sorted_tuples(store.read("chosen_settings")) == [
        tuple(ranking[list(HYPERPARAMETERS)].iloc[0])
    ]

    flipped_test_experiment = Experiment(
        with_flipped_labels(experiment.rows, col("split") == "test"), experiment.ids
    )
    validation_cols = ranking.columns.drop(test_counts.columns)
    assert collect_sorted_tuples(
        select_settings(flipped_test_experiment, GRID), *validation_cols
    ) == collect_sorted_tuples(store.read("settings_ranking"), *validation_cols)


def test_tuning_returns_empty_ranking_for_single_class_labels(experiment):
    assert select_settings(
        Experiment(experiment.rows.withColumn(LABEL, lit(0)), experiment.ids), GRID
    ).isEmpty()


def test_backtest_leaves_one_day_gap_before_each_test_year(experiment):
    year_boundary_df = experiment.rows.drop("split").withColumn(
        TIME, timestamp_add("DAY", lit(-120), TIME)
    )
    rows = year_boundary_df.toPandas()
    train_rows = rows[rows[TIME] < datetime(2023, 12, 31)]
    test_rows = rows[rows[TIME] >= datetime(2024, 1, 1)]
    ranking = (
        backtest(year_boundary_df, models=ModelSettings(forest_trees=5))
        .toPandas()
        .set_index("modele")
    )
    split_sizes = set(
        zip(ranking.annee, ranking.n_train, ranking.n_test, ranking.positives)
    )
    assert split_sizes == {
        (2024, len(train_rows), len(test_rows), test_rows[LABEL].sum())
    }
    assert (
        sorted(ranking["rank"]) == [1, 2, 3, 4]
        and ranking.sort_values("rank").f1_score.is_monotonic_decreasing
    )
    flagged_labels = test_rows[LABEL][test_rows.pm25_lag1h > 25]
    assert (ranking.tp[PERSISTENCE], ranking.fp[PERSISTENCE]) == (
        flagged_labels.sum(),
        len(flagged_labels) - flagged_labels.sum(),
    )
