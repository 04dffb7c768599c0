"""Out-of-time model validation: hyperparameter selection and yearly backtests."""

import functools
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode_outer, when

from motecast.concurrency import run_concurrently
from motecast.domain import LABEL, MODEL, STATION_NAME, STUDY_YEARS, THRESHOLD, TIME
from motecast.ml import classifiers
from motecast.ml.classifiers import Fit
from motecast.ml.experiment import Experiment, ModelSettings
from motecast.ml.packed import PackedRows
from motecast.ml.preparation import SPLIT, split_by_time
from motecast.operators.metrics import CONFUSION_CELLS, binary_scores
from motecast.operators.reshape import union_all
from motecast.scratch import materialize_columns, create_local_table

PERSISTENCE = "Persistance"
HYPERPARAMETERS = ("n_trees", "max_depth", "min_leaf_rows")

_SELECTION_SCHEMA = """
    n_trees int, max_depth int, min_leaf_rows int, n_fit bigint, n_valid bigint, positives bigint, tp bigint,
    fp bigint, f1_score double, rank int, test_tp bigint, test_fp bigint, test_fn bigint, test_tn bigint"""


@dataclass(frozen=True)
class HyperparameterGrid:
    """Hyperparameter values for a grid search. A tree count of 1 fits a decision tree; higher counts fit a forest."""

    tree_counts: Sequence[int] = (1, 20, 100)
    depths: Sequence[int] = (3, 5)
    leaf_sizes: Sequence[int] = (50, 200)

    def __post_init__(self) -> None:
        if not all(
            values and min(values) > 0
            for values in (self.tree_counts, self.depths, self.leaf_sizes)
        ):
            raise ValueError(
                "Give at least one tree count, depth and leaf size, all of them positive."
            )

    def combinations(self) -> list[tuple[int, int, int]]:
        """Return the distinct combinations of ``HYPERPARAMETERS``, simplest first."""
        return sorted(
            set(itertools.product(self.tree_counts, self.depths, self.leaf_sizes))
        )


def select_settings(
    experiment: Experiment, grid: HyperparameterGrid = HyperparameterGrid()
) -> DataFrame:
    """Rank hyperparameter combinations by F1 score, validating on the latest 20% of the training rows.

    Only the best is refitted on all training rows and evaluated on the test set. Ties go to the simpler
    model. The result is empty if the earliest 80% of the training rows is missing a class.
    """
    spark = experiment.rows.sparkSession
    tuning = Experiment(_split_train_validation(experiment), experiment.ids)
    if not tuning.training.has_both_classes:
        return create_local_table(spark, [], _SELECTION_SCHEMA)

    candidates = grid.combinations()
    ranked = sorted(
        zip(candidates, _evaluate_candidates(tuning, candidates)),
        key=lambda pair: -pair[1]["f1_score"],
    )
    [test_metrics] = _evaluate_candidates(experiment, [ranked[0][0]])
    rows = (
        (
            *params,
            tuning.training.size,
            *(
                metrics[name]
                for name in ("nb_obs", "positives", "tp", "fp", "f1_score")
            ),
            rank,
            *(test_metrics[cell] if rank == 1 else None for cell in CONFUSION_CELLS),
        )
        for rank, (params, metrics) in enumerate(ranked, 1)
    )
    return create_local_table(spark, rows, _SELECTION_SCHEMA)


def backtest(
    matrix_df: DataFrame,
    years: Sequence[int] = STUDY_YEARS[1:],
    models: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run an expanding-window backtest, ranking the models and a persistence baseline for each year.

    Training data ends one day before the test year to prevent label leakage. The baseline predicts an
    exceedance whenever the previous reading was above the threshold. A year is skipped if it has no rows
    or its training data is missing a class.
    """
    materialized_df = materialize_columns(matrix_df)
    time = col(TIME)

    def in_training_period(year: int) -> Column:
        return time < lit(f"{year - 1}-12-31").cast("timestamp_ntz")

    # Each year's training set extends the previous one, so packing only the new rows packs each row once.
    parts_by_year, is_packed = {}, lit(False)
    for year in sorted(set(years)):
        parts_by_year[year], is_packed = PackedRows(
            materialized_df.where(in_training_period(year) & ~is_packed), ["row_id"]
        ), in_training_period(year)

    def backtest_year(year: int) -> DataFrame:
        start, end = (
            lit(day).cast("timestamp_ntz")
            for day in (f"{year}-01-01", f"{year + 1}-01-01")
        )
        split = when(in_training_period(year), "train").when(
            (time >= start) & (time < end), "test"
        )
        split_df = materialized_df.where(time < end).withColumn(SPLIT, split)
        parts = [
            part for first_year, part in parts_by_year.items() if first_year <= year
        ]
        experiment = Experiment(
            split_df.limit(0) if split_df.where(time >= start).isEmpty() else split_df,
            ["row_id"],
            parts,
        )
        baseline_df = experiment.test.where(
            lit(experiment.training.has_both_classes)
        ).select(
            STATION_NAME,
            col(LABEL).alias("y_true"),
            (col("pm25_lag1h") > THRESHOLD).cast("int").alias("y_pred"),
            lit(PERSISTENCE).alias(MODEL),
        )
        forecasts_df = experiment.test_forecasts(experiment.fit_all(models)).drop(
            "score"
        )
        return experiment.ranking(forecasts_df.unionByName(baseline_df)).select(
            lit(year).alias("annee"), "*"
        )

    return union_all(
        run_concurrently(
            matrix_df.sparkSession,
            (functools.partial(backtest_year, year) for year in years),
        )
    )


def _evaluate_candidates(
    experiment: Experiment, candidates: Sequence[tuple[int, int, int]]
) -> list[dict]:
    """Fit one model per candidate and return their ``binary_scores``, computed in one pass over the test set."""
    fit_tasks = (
        functools.partial(experiment.fit, _tree_model(*params)) for params in candidates
    )
    test_df = experiment.test
    score_cols = [f"score_{index}" for index in range(len(candidates))]
    for score_col, model in zip(
        score_cols, run_concurrently(test_df.sparkSession, fit_tasks)
    ):
        test_df = classifiers.add_score(test_df, model).withColumnRenamed(
            "score", score_col
        )
    predictions = array(
        *((col(score_col) > 0.5).cast("int") for score_col in score_cols)
    )
    forecasts_df = test_df.select(
        col(LABEL).alias("y_true"), posexplode_outer(predictions).alias(MODEL, "y_pred")
    )
    return sorted(
        (row.asDict() for row in binary_scores(forecasts_df, [MODEL]).collect()),
        key=lambda row: row[MODEL],
    )


def _split_train_validation(experiment: Experiment) -> DataFrame:
    return split_by_time(
        experiment.rows.where(col(SPLIT) == "train").drop(SPLIT), experiment.ids
    )


def _tree_model(trees: int, max_depth: int, min_leaf_rows: int) -> Fit:
    if trees == 1:
        return functools.partial(
            classifiers.fit_tree, max_depth=max_depth, min_leaf_rows=min_leaf_rows
        )
    return functools.partial(
        classifiers.fit_forest,
        trees=trees,
        max_depth=max_depth,
        min_leaf_rows=min_leaf_rows,
    )
