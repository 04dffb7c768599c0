"""Queries for model inputs, training, explainability and the evaluation of logged forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motecast.domain import LABEL, MODEL, STATION, STATION_NAME, TIME
from motecast.jobs import analysis, modelling
from motecast.jobs.study import run_study
from motecast.ml import classifiers, preparation, trees
from motecast.ml.experiment import (
    FOREST,
    Experiment,
    feature_importance,
    rank_models,
    rank_stations,
)
from motecast.operators import metrics
from motecast.queries import inputs
from motecast.sources.tables import read_table


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 features and the label for every complete row of the labelled history."""
    return preparation.build_model_matrix(
        preparation.build_scorable_rows(read_table(spark, data_dir, "station_hours"))
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the model matrix 80/20 by time and add weights that balance the training classes."""
    df = model_matrix(spark, data_dir).select("row_id", TIME, STATION, LABEL)
    return preparation.add_training_weights(preparation.split_by_time(df))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the features of both splits to z-scores using training set statistics."""
    return preparation.standardize(
        preparation.split_by_time(model_matrix(spark, data_dir))
    )


def decision_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts from a small class-weighted decision tree."""
    return _build_experiment(spark, data_dir).forecast(classifiers.fit_tree)


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decision tree node's rule, training row count, class distribution and prediction."""
    experiment = _build_experiment(spark, data_dir)
    return trees.node_profile(experiment.training, experiment.fit(classifiers.fit_tree))


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts from a class-weighted random forest."""
    return _build_experiment(spark, data_dir).forecast(classifiers.fit_forest)


def boosted_trees_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts from class-weighted gradient-boosted trees."""
    return _build_experiment(spark, data_dir).forecast(classifiers.fit_boosted_trees)


def logistic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts from a class-weighted logistic regression."""
    return _build_experiment(spark, data_dir).forecast(classifiers.fit_logistic)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients for standardised features."""
    return classifiers.logistic_coefficients(
        _build_experiment(spark, data_dir).training
    )


def forest_metrics_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-station test metrics for a single random forest trained on all stations."""
    experiment = _build_experiment(spark, data_dir)
    forecasts = experiment.test_forecasts(
        {FOREST: experiment.fit(classifiers.fit_forest)}
    )
    return rank_stations(forecasts).drop(MODEL)


def forecast_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each random forest test prediction into a base value and per-feature Shapley values."""
    experiment = _build_experiment(spark, data_dir)
    return experiment.explain(experiment.fit(classifiers.fit_forest))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their mean absolute Shapley value over the random forest's test predictions."""
    return feature_importance(forecast_attributions(spark, data_dir))


def latest_station_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a random forest and use the saved model to predict upcoming exceedances for each station."""
    store = inputs.scratch_store(spark)
    modelling.publish_alerts(read_table(spark, data_dir, "station_hours"), store)
    return store.read("alerts")


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree, a random forest and a logistic regression, and rank them on the test period."""
    store = inputs.scratch_store(spark)
    modelling.compare_models(_build_experiment(spark, data_dir), store)
    return store.read("model_ranking")


def select_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree count, depth and leaf size on a validation period, and evaluate the best model on the test period."""
    store = inputs.scratch_store(spark)
    modelling.tune_hyperparameters(_build_experiment(spark, data_dir), store)
    return store.read("settings_ranking")


def backtest_models_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the models by year, ranking them against each other and a naive baseline."""
    store = inputs.scratch_store(spark)
    modelling.backtest_models(read_table(spark, data_dir, "station_hours"), store)
    return store.read("yearly_ranking")


def analyse_saved_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run reporting and modelling on the saved CSV histories; return pollution and forecast metrics per station."""
    store = inputs.scratch_store(spark)
    analysis.analyse_saved_datasets(read_table(spark, data_dir, "landed_files"), store)
    return store.read("station_overview")


def run_study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study from the raw tables and return each model's test metrics per station."""
    store = inputs.scratch_store(spark)
    run_study(spark, data_dir, store)
    return store.read("station_metrics").drop("precision", "recall")


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's logged forecasts by actual and predicted class."""
    scores = metrics.binary_scores(read_table(spark, data_dir, "forecast_log"), [MODEL])
    return metrics.confusion_matrix(scores, [MODEL])


def forecast_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support for each logged model, with their averages."""
    scores = metrics.binary_scores(read_table(spark, data_dir, "forecast_log"), [MODEL])
    return metrics.classification_report(scores, [MODEL])


def forecast_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models by F1 score on the exceedance class."""
    return rank_models(read_table(spark, data_dir, "forecast_log")).select(
        MODEL, "nb_obs", *metrics.SCORES, "rank"
    )


def forecast_metrics_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's metrics per station, flagging its top five stations."""
    ranked = rank_stations(read_table(spark, data_dir, "forecast_log"))
    is_top_five = (col("rank") <= 5).alias("top_five")
    return ranked.select(
        MODEL, STATION_NAME, "nb_obs", *metrics.SCORES, "rank", is_top_five
    )


def _build_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    return Experiment.on_history(read_table(spark, data_dir, "station_hours"))
