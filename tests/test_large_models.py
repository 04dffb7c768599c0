"""Tests for the binned decision tree and random forest code path used on large training sets."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_add

from motecast.domain import FEATURES, LABEL, TIME
from motecast.jobs import modelling
from motecast.ml import classifiers
from motecast.ml.attributions import CONTRIBUTIONS
from motecast.ml.experiment import Experiment, ModelSettings, feature_importance
from motecast.ml.preparation import TrainingSet, filter_split
from motecast.ml.trees import read_trees
from motecast.ml.validation import backtest
from tests.builders import (
    create_input_df,
    make_edge_case_history,
    collect_sorted_tuples,
)
from tests.plans import executed


@pytest.fixture(autouse=True)
def any_set_is_large(monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_CACHED_ROWS", 0)
    monkeypatch.delattr(TrainingSet, "vectors")


@pytest.fixture(scope="module")
def history(spark):
    return create_input_df(spark, "station_hours", make_edge_case_history())


@pytest.fixture(scope="module")
def experiment(history):
    return Experiment.on_history(history)


def get_leaves_with_depth(node, depth=0):
    return [
        leaf
        for child in node.children
        for leaf in get_leaves_with_depth(child, depth + 1)
    ] or [(node, depth)]


def test_binned_tree_matches_mllib_when_each_value_has_its_own_bin(
    experiment, monkeypatch
):
    discretised = Experiment(
        experiment.rows.withColumns({name: floor(col(name) / 5) for name in FEATURES}),
        ["row_id"],
    )
    binned_df = discretised.forecast(classifiers.fit_tree)
    monkeypatch.undo()
    expected = collect_sorted_tuples(
        discretised.forecast(classifiers.fit_tree).where("split = 'train'"),
        "row_id",
        "score",
    )
    assert len({score for _, score in expected}) > 1
    np.testing.assert_allclose(
        collect_sorted_tuples(binned_df.where("split = 'train'"), "row_id", "score"),
        expected,
        atol=1e-12,
    )


def test_binned_forest_respects_hyperparameters_and_resamples_each_tree(
    spark, experiment
):
    training = experiment.training
    roots = read_trees(spark, classifiers.fit_forest(training))
    negative_weight, positive_weight = (
        training.size / 2 / training.class_sizes[label] for label in (0, 1)
    )
    leaves = [leaf for root in roots for leaf in get_leaves_with_depth(root)]
    assert len(set(roots)) == 100 and max(depth for _, depth in leaves) == 5
    assert (
        min(
            leaf.weight
            * (leaf.score / positive_weight + (1 - leaf.score) / negative_weight)
            for leaf, _ in leaves
        )
        > 50 - 1e-6
    )
    assert np.mean([root.weight for root in roots]) == pytest.approx(
        training.size, rel=0.01
    )
    assert len({root.feature for root in roots}) > 3


def test_smaller_forest_reuses_cached_counts_from_larger_forest(spark, experiment):
    classifiers.fit_forest(experiment.training)
    with executed(spark) as execution:
        cached_forest = classifiers.fit_forest(
            experiment.training, trees=20, max_depth=3
        )
    assert not execution.of_kind("JobStart")
    repartitioned = TrainingSet(
        filter_split(experiment.rows, "train").repartition(5, LABEL, "temperature_c")
    )
    assert classifiers.fit_forest(repartitioned, trees=20, max_depth=3) == cached_forest


def test_backtest_runs_without_cached_vectors(experiment):
    year_boundary_df = experiment.rows.drop("split").withColumn(
        TIME, timestamp_add("DAY", lit(-120), TIME)
    )
    ranking = backtest(
        year_boundary_df, [2024], ModelSettings(forest_trees=10)
    ).toPandas()
    assert sorted(ranking["rank"]) == [1, 2, 3, 4]
    assert ((ranking.recall + ranking.tn / (ranking.tn + ranking.fp)) / 2 > 0.6).all()


def test_compare_models_writes_binned_tree_rules(spark, experiment, store):
    modelling.compare_models(experiment, store)
    [root] = read_trees(spark, classifiers.fit_tree(experiment.training))
    leaves = store.read("tree_rules").where(col("feature").isNull()).toPandas()
    assert sorted(leaves.score) == pytest.approx(
        sorted(leaf.score for leaf, _ in get_leaves_with_depth(root))
    )
    assert leaves.n_rows.sum() == experiment.training.size and leaves.n_rows.min() >= 50
    assert store.read("model_ranking").count() == 3


def test_binned_forest_ranks_pm25_feature_first(experiment):
    ranked = collect_sorted_tuples(
        feature_importance(experiment.explain(experiment.fit(classifiers.fit_forest))),
        "rank",
        "feature",
    )
    assert len(ranked) == len(FEATURES) and ranked[0][1].startswith("pm25_")


def test_binned_forest_score_is_mean_of_leaf_scores(spark, experiment):
    def predict_tree(node, row):
        return (
            predict_tree(node.children[row[node.feature] > node.threshold], row)
            if node.children
            else node.score
        )

    forest = experiment.fit(classifiers.fit_forest)
    forecasts = classifiers.forecast(experiment.test, forest, FEATURES).toPandas()
    roots = read_trees(spark, forest)
    np.testing.assert_allclose(
        forecasts.score,
        [
            np.mean([predict_tree(root, row) for root in roots])
            for row in forecasts.to_dict("records")
        ],
    )
    assert (forecasts.y_pred == forecasts.y_true).groupby(
        forecasts.y_true
    ).mean().mean() > 0.8


def test_publish_alerts_uses_exact_copy_of_binned_forest(experiment, history, store):
    modelling.publish_alerts(history, store)
    assert modelling.load_forest(store) == classifiers.fit_forest(
        TrainingSet(experiment.rows)
    )
    alerts = store.read("alerts").toPandas()
    assert len(alerts) and alerts.score.between(0, 1).all()


def test_binned_forest_attributions_sum_to_score(experiment):
    attributions = experiment.explain(experiment.fit(classifiers.fit_forest)).toPandas()
    assert len(attributions) == experiment.test.count()
    np.testing.assert_allclose(
        attributions.base_value + attributions[list(CONTRIBUTIONS)].sum(axis=1),
        attributions.score,
        atol=1e-9,
    )


def test_binned_forest_computes_score_and_attributions_in_one_call(experiment, capsys):
    forest = experiment.fit(classifiers.fit_forest)
    attributions_df = experiment.explain(forest)
    forecasts_df = classifiers.forecast(experiment.test, forest)
    attributions_df.explain()
    assert "mean_score" not in capsys.readouterr().out
    assert collect_sorted_tuples(
        attributions_df, "row_id", "score"
    ) == collect_sorted_tuples(forecasts_df, "row_id", "score")
