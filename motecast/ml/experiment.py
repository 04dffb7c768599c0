"""Model training and evaluation on a chronological train/test split."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from motecast.concurrency import run_concurrently
from motecast.domain import FEATURES, LABEL, MODEL, STATION, STATION_NAME, TIME
from motecast.ml import classifiers
from motecast.ml.attributions import CONTRIBUTIONS, add_attributions
from motecast.ml.classifiers import Fit, Forecaster
from motecast.ml.ensembles import Ensemble
from motecast.ml.packed import PackedRows
from motecast.ml.preparation import (
    SplitSettings,
    TrainingSet,
    filter_split,
    build_model_matrix,
    build_scorable_rows,
    split_by_time,
)
from motecast.ml.trees import read_trees
from motecast.operators.metrics import (
    CONFUSION_CELLS,
    SCORES,
    binary_scores,
    filter_groups_with_both_classes,
)
from motecast.operators.reshape import explode_records, union_all
from motecast.operators.running import add_rank
from motecast.plans.weather import ROW_IDS

TREE = "CART"
FOREST = "Random Forest"
LOGISTIC = "Régression logistique"


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters of the candidate decision tree and random forest."""

    tree_depth: int = 3
    forest_depth: int = 5
    forest_trees: int = 100
    min_leaf_rows: int = classifiers.MIN_LEAF_ROWS

    def __post_init__(self) -> None:
        if (
            min(
                self.tree_depth,
                self.forest_depth,
                self.forest_trees,
                self.min_leaf_rows,
            )
            < 1
        ):
            raise ValueError(
                "Depths, the tree count and the leaf size must be positive."
            )

    def candidates(self) -> dict[str, Fit]:
        """Return the fit function of each candidate model, keyed by model name."""
        return {
            TREE: lambda rows: classifiers.fit_tree(
                rows, self.tree_depth, self.min_leaf_rows
            ),
            FOREST: lambda rows: classifiers.fit_forest(
                rows, self.forest_trees, self.forest_depth, self.min_leaf_rows
            ),
            LOGISTIC: classifiers.fit_logistic,
        }


class Experiment:
    """Trains and evaluates models on a model matrix with a ``split`` column.

    If the training set is missing a class, fitting returns None instead of a model.
    """

    def __init__(
        self,
        rows: DataFrame,
        ids: Sequence[str],
        training_parts: Sequence[PackedRows] = (),
    ) -> None:
        self.rows = rows
        self.ids = ids
        self.training = TrainingSet(filter_split(rows, "train"), ids, training_parts)
        self.test = filter_split(rows, "test")

    @classmethod
    def on_history(
        cls, station_hours: DataFrame, split_settings: SplitSettings = SplitSettings()
    ) -> Experiment:
        """Create an experiment from the complete rows of a labelled history."""
        return cls(
            split_by_time(
                build_model_matrix(build_scorable_rows(station_hours)),
                ["row_id"],
                split_settings,
            ),
            ["row_id"],
        )

    @classmethod
    def on_dataset(
        cls, consolidated_df: DataFrame, split_settings: SplitSettings = SplitSettings()
    ) -> Experiment:
        """Create an experiment from the complete rows of a consolidated dataset, including those with imputed weather."""
        complete_df = consolidated_df.dropna(
            subset=[name for name in consolidated_df.columns if name not in ROW_IDS]
        )
        matrix_df = complete_df.select(
            *ROW_IDS, STATION, STATION_NAME, TIME, *FEATURES, LABEL
        )
        return cls(split_by_time(matrix_df, ROW_IDS, split_settings), ROW_IDS)

    def fit(self, fit_fn: Fit) -> Forecaster | None:
        """Fit one model on the training set."""
        return classifiers.fit_if_possible(fit_fn, self.training)

    def fit_all(
        self, settings: ModelSettings = ModelSettings()
    ) -> dict[str, Forecaster | None]:
        """Fit the candidate models concurrently on the same training set."""
        self.training.expect_many_passes()
        candidates = settings.candidates()
        fit_tasks = (
            functools.partial(self.fit, fit_fn) for fit_fn in candidates.values()
        )
        return dict(
            zip(candidates, run_concurrently(self.rows.sparkSession, fit_tasks))
        )

    def forecast(self, fit_fn: Fit) -> DataFrame:
        """Fit one model and return its forecasts for both splits."""
        return classifiers.forecast(self.rows, self.fit(fit_fn))

    def test_forecasts(self, models: Mapping[str, Forecaster | None]) -> DataFrame:
        """Return the forecasts of each named model for the test set."""
        return union_all(
            classifiers.forecast(self.test, model, [STATION_NAME]).withColumn(
                MODEL, lit(name)
            )
            for name, model in models.items()
        )

    def ranking(self, forecasts_df: DataFrame) -> DataFrame:
        """Rank the models by their F1 score on the test set."""
        n_train = lit(self.training.size).cast("long")
        return rank_models(forecasts_df).select(
            MODEL,
            n_train.alias("n_train"),
            col("nb_obs").alias("n_test"),
            "positives",
            *CONFUSION_CELLS,
            *SCORES,
            "rank",
        )

    def explain(self, forest: Forecaster | None) -> DataFrame:
        """Decompose the score of each test row into a base value and one contribution per feature."""
        trees = read_trees(self.rows.sparkSession, forest) if forest else []
        if forest and isinstance(forest.classifier, Ensemble):
            attributions_df = add_attributions(self.test, trees, with_score=True)
        else:
            attributions_df = add_attributions(
                classifiers.add_score(self.test, forest), trees
            )
        return attributions_df.select(
            *self.ids,
            STATION,
            STATION_NAME,
            TIME,
            "score",
            "base_value",
            *CONTRIBUTIONS,
        )


def rank_models(forecasts_df: DataFrame) -> DataFrame:
    """Return each model's ``binary_scores`` and its ``rank`` by F1 score, breaking ties by name."""
    ranked_df = add_rank(binary_scores(forecasts_df, [MODEL]), col("f1_score"), MODEL)
    return ranked_df.withColumn("rank", col("rank").cast("int"))


def rank_stations(forecasts_df: DataFrame) -> DataFrame:
    """Rank stations by F1 score for each model. Stations with only one class cannot be scored and are excluded."""
    metrics_df = binary_scores(
        forecasts_df.where(col(STATION_NAME).isNotNull()), [MODEL, STATION_NAME]
    )
    return add_rank(
        filter_groups_with_both_classes(metrics_df),
        col("f1_score"),
        STATION_NAME,
        [MODEL],
    )


def feature_importance(attributions_df: DataFrame) -> DataFrame:
    """Rank the features by their mean absolute contribution in the output of ``Experiment.explain``."""
    importances = (
        {"feature": lit(feature), "mean_abs_contribution": avg(F.abs(contribution))}
        for feature, contribution in zip(FEATURES, CONTRIBUTIONS)
    )
    return add_rank(
        attributions_df.select(explode_records(importances)).dropna(),
        col("mean_abs_contribution"),
        "feature",
    )
