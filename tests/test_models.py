"""Tests for the forecast models, using synthetic history with a known signal and reference implementations."""

import itertools
import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from motecast.domain import FEATURES, LABEL
from motecast.jobs import modelling
from motecast.ml import classifiers
from motecast.ml.attributions import CONTRIBUTIONS, add_attributions
from motecast.ml.experiment import (
    FOREST,
    LOGISTIC,
    TREE,
    Experiment,
    feature_importance,
)
from motecast.ml.preparation import (
    SplitSettings,
    TrainingSet,
    filter_split,
    split_by_time,
)
from motecast.ml.trees import Node, node_profile, read_trees
from motecast.scratch import create_local_table
from tests.builders import (
    create_input_df,
    append_input_file,
    make_edge_case_history,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def history(spark):
    return create_input_df(spark, "station_hours", make_edge_case_history())


@pytest.fixture(scope="module")
def experiment(history):
    return Experiment.on_history(history)


@pytest.fixture(scope="module")
def models(experiment):
    return experiment.fit_all() | {
        "boosted": experiment.fit(classifiers.fit_boosted_trees)
    }


@pytest.mark.parametrize("name", [TREE, FOREST, LOGISTIC, "boosted"])
def test_models_recover_signal_on_test_set(experiment, models, name):
    forecasts = classifiers.forecast(experiment.test, models[name]).toPandas()
    assert forecasts.score.between(0, 1).all()
    assert (forecasts.y_pred == (forecasts.score > 0.5)).all()
    assert (forecasts.y_pred == forecasts.y_true).groupby(
        forecasts.y_true
    ).mean().mean() > 0.8


def test_split_gap_removes_last_hours_from_training_set_only(experiment):
    split_pdf = split_by_time(
        experiment.rows.drop("split"), settings=SplitSettings(gap_hours=24)
    ).toPandas()
    times_by_split = dict(list(split_pdf.groupby("split").datetime_debut))
    assert len(times_by_split["test"]) == experiment.test.count()
    assert (
        times_by_split["train"].max()
        < times_by_split["gap"].min()
        == times_by_split["test"].min() - timedelta(hours=24)
    )


def test_forest_is_unchanged_by_repartitioning_and_save_load(experiment, models, store):
    repartitioned = TrainingSet(
        filter_split(experiment.rows, "train").repartition(5, "temperature_c")
    )
    modelling.save_forest(classifiers.fit_forest(repartitioned), store)
    actual_df, expected_df = (
        classifiers.forecast(experiment.test, model)
        for model in (modelling.load_forest(store), models[FOREST])
    )
    assert collect_sorted_tuples(actual_df, "row_id", "score") == collect_sorted_tuples(
        expected_df, "row_id", "score"
    )


def test_forest_is_independent_of_shuffle_partitions(spark, experiment, monkeypatch):
    monkeypatch.setattr("motecast.ml.preparation.SMALL_PARTITION_ROWS", 500)
    scores = []
    for partitions in ("2", "8"):
        with settings(
            spark,
            {
                "spark.sql.shuffle.partitions": partitions,
                "spark.motecast.minSliceRows": "500",
            },
        ):
            training = TrainingSet(filter_split(experiment.rows, "train"))
            assert training.vectors().rdd.getNumPartitions() > 2
            scores.append(
                collect_sorted_tuples(
                    classifiers.forecast(
                        experiment.test, classifiers.fit_forest(training, trees=10)
                    )
                )
            )
    assert [row[-1] for row in scores[0]] == [row[-1] for row in scores[1]]
    assert [row[-2] for row in scores[0]] == pytest.approx(
        [row[-2] for row in scores[1]], abs=1e-12
    )


@pytest.mark.parametrize("name", [TREE, FOREST, "boosted"])
def test_tree_models_are_comparable_to_best_lag1h_threshold_baseline(
    experiment, models, name
):
    forecasts = classifiers.forecast(
        experiment.training.rows, models[name], ["pm25_lag1h"]
    ).toPandas()

    def balanced_accuracy(y_pred):
        return (y_pred == forecasts.y_true).groupby(forecasts.y_true).mean().mean()

    assert (
        balanced_accuracy(forecasts.y_pred)
        >= max(
            balanced_accuracy(forecasts.pm25_lag1h > threshold)
            for threshold in set(forecasts.pm25_lag1h)
        )
        - 0.05
    )


def test_forest_uses_default_tree_count_max_depth_and_min_leaf_size(
    spark, models, store
):
    modelling.save_forest(models[FOREST], store)
    nodes_df = spark.read.parquet(f"{store.location}/{store.progress['forest']}/data")
    assert nodes_df.agg(F.min("nodeData.rawCount")).first()[0] >= 50
    assert len(read_trees(spark, models[FOREST])) == 100
    assert max(tree.depth for tree in models[FOREST].classifier.trees) == 5


def test_held_out_rows_do_not_leak_into_training(experiment, models):
    is_test = col("split") == "test"
    corrupted_columns = {
        name: when(is_test, 1 - col(name)).otherwise(col(name))
        for name in (LABEL, *FEATURES)
    }
    for name, model in (
        Experiment(experiment.rows.withColumns(corrupted_columns), experiment.ids)
        .fit_all()
        .items()
    ):
        actual_df, expected_df = (
            classifiers.forecast(experiment.test, fitted)
            for fitted in (model, models[name])
        )
        np.testing.assert_allclose(
            collect_sorted_tuples(actual_df, "row_id", "score"),
            collect_sorted_tuples(expected_df, "row_id", "score"),
            atol=1e-6,
        )


def test_logistic_coefficients_match_newtons_method(experiment):
    train = experiment.training.rows.toPandas()
    x = train[list(FEATURES)].to_numpy(float)
    y = train[LABEL].to_numpy()
    weight = train.weight.to_numpy()
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    design = np.column_stack([(x - x.mean(axis=0)) / scale, np.ones(len(x))])
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    expected = np.zeros(len(FEATURES) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ expected))
        hessian = design.T * (weight * p * (1 - p)) @ design + penalty
        expected -= np.linalg.solve(
            hessian, design.T @ (weight * (p - y)) + penalty @ expected
        )
    terms = classifiers.logistic_coefficients(experiment.training).toPandas()
    assert list(terms.term) == [*FEATURES, "intercept"]
    np.testing.assert_allclose(terms.coefficient, expected, atol=1e-3)
    np.testing.assert_allclose(terms.train_scale[:-1], scale)


def test_node_profile_matches_rows_selected_by_split_rules(experiment, models):
    nodes = {
        node.node_id: node
        for node in node_profile(experiment.training, models[TREE]).collect()
    }
    rows_by_node = {
        1: classifiers.add_score(experiment.training.rows, models[TREE]).toPandas()
    }
    for node_id, node in sorted(nodes.items()):
        node_rows = rows_by_node.pop(node_id)
        assert (node.n_rows, node.n_positive) == (
            len(node_rows),
            node_rows[LABEL].sum(),
        )
        assert node.score == pytest.approx(
            np.average(node_rows[LABEL], weights=node_rows.weight)
        )
        assert node.depth <= 3 and node.n_rows >= 50
        if node.feature is None:
            np.testing.assert_allclose(node_rows.score, node.score, atol=1e-9)
        else:
            left_mask = node_rows[node.feature] <= node.threshold
            rows_by_node |= {
                2 * node_id: node_rows[left_mask],
                2 * node_id + 1: node_rows[~left_mask],
            }
    assert len(nodes) > 1 and not rows_by_node


def test_attributions_match_brute_force_shapley_values(spark):
    a, b, c = FEATURES[:3]
    subtree = Node(
        6, 0, b, 0.5, (Node(2, 0.1), Node(4, 0, a, 0.2, (Node(1, 0.9), Node(3, 0.4))))
    )
    forest = [
        Node(
            10, 0, a, 0.7, (subtree, Node(4, 0, c, 0.5, (Node(3, 0.0), Node(1, 1.0))))
        ),
        Node(10, 0.3),
    ]

    def conditional_expectation(node, known_features):
        if not node.children:
            return node.score
        if node.feature in known_features:
            return conditional_expectation(
                node.children[known_features[node.feature] > node.threshold],
                known_features,
            )
        return (
            sum(
                child.weight * conditional_expectation(child, known_features)
                for child in node.children
            )
            / node.weight
        )

    def coalition_value(row, names):
        return sum(
            conditional_expectation(tree, {name: row[name] for name in names})
            for tree in forest
        ) / len(forest)

    points = [
        (*point, *[0.0] * 12) for point in itertools.product([0.2, 0.5, 0.9], repeat=3)
    ]
    df = create_local_table(
        spark, points, ", ".join(f"{name} double" for name in FEATURES)
    )
    for row in add_attributions(df, forest).collect():
        shapley = dict.fromkeys(FEATURES, 0.0)
        for order in itertools.permutations([a, b, c]):
            for i, name in enumerate(order):
                shapley[name] += (
                    coalition_value(row, order[: i + 1])
                    - coalition_value(row, order[:i])
                ) / math.factorial(3)
        assert row.base_value == pytest.approx(coalition_value(row, []))
        assert [row[name] for name in CONTRIBUTIONS] == pytest.approx(
            list(shapley.values())
        )


def test_attributions_sum_to_score_and_rank_pm25_feature_first(experiment, models):
    attributions_df = experiment.explain(models[FOREST])
    attributions = attributions_df.toPandas()
    assert len(attributions) == experiment.test.count()
    np.testing.assert_allclose(
        attributions.base_value + attributions[list(CONTRIBUTIONS)].sum(axis=1),
        attributions.score,
        atol=1e-9,
    )
    assert collect_sorted_tuples(
        feature_importance(attributions_df), "rank", "feature"
    )[0][1].startswith("pm25_")


def test_compare_models_writes_consistent_tables(experiment, store):
    modelling.compare_models(experiment, store)
    ranking = store.read("model_ranking").toPandas().sort_values("rank")
    assert set(ranking.modele) == {TREE, FOREST, LOGISTIC}
    assert (
        list(ranking["rank"]) == [1, 2, 3] and ranking.f1_score.is_monotonic_decreasing
    )
    assert set(ranking.n_train) == {experiment.rows.count() * 4 // 5}
    assert set(ranking.tp + ranking.fp + ranking.fn + ranking.tn) == {
        experiment.test.count()
    }
    row_counts = {
        table: store.read(table).count()
        for table in ("confusion_matrices", "class_reports", "forest_stations")
    }
    assert row_counts == {
        "confusion_matrices": 12,
        "class_reports": 15,
        "forest_stations": 2,
    }
    assert (
        store.read("forest_stations").agg(F.sum("tp")).first()[0]
        == ranking.set_index("modele").tp[FOREST]
    )
    assert store.read("tree_rules").count() > 1


def test_single_class_training_set_produces_empty_tables(history, store):
    modelling.compare_models(
        Experiment.on_history(history.withColumn(LABEL, lit(0))), store
    )
    assert len(store.tables) == 6
    assert all(store.read(table).isEmpty() for table in store.tables)
