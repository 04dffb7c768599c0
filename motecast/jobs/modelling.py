"""Jobs that fit, compare and apply the forecasting models."""

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from motecast.domain import FEATURES, MODEL, STATION, STATION_NAME, STUDY_YEARS, TIME
from motecast.ml.classifiers import Forecaster, add_score, fit_forest, fit_if_possible
from motecast.ml.ensembles import Ensemble
from motecast.ml.experiment import (
    FOREST,
    TREE,
    Experiment,
    ModelSettings,
    rank_stations,
)
from motecast.ml.preparation import TrainingSet, build_model_matrix, build_scorable_rows
from motecast.ml.trees import node_profile
from motecast.ml.validation import (
    HYPERPARAMETERS,
    HyperparameterGrid,
    backtest,
    select_settings,
)
from motecast.operators.joins import lookup_join
from motecast.operators.metrics import (
    binary_scores,
    classification_report,
    confusion_matrix,
)
from motecast.scratch import materialize_columns
from motecast.sources.filesystem import Folder
from motecast.sources.store import Commit, Store

_ENSEMBLE_FILE = "trees.json"


def compare_models(
    experiment: Experiment, store: Store, settings: ModelSettings = ModelSettings()
) -> None:
    """Overwrite the model comparison tables; see ``write_comparison``."""
    with store.commit() as commit:
        write_comparison(experiment, commit, settings)


def write_comparison(
    experiment: Experiment, commit: Commit, settings: ModelSettings
) -> None:
    """Fit the decision tree, random forest and logistic regression, and write their test set metrics."""
    models = experiment.fit_all(settings)
    forecasts = materialize_columns(experiment.test_forecasts(models).drop("score"))
    model_metrics = binary_scores(forecasts, [MODEL])
    commit.replace_all(
        {
            "tree_rules": lambda: node_profile(experiment.training, models[TREE]),
            "model_ranking": lambda: experiment.ranking(forecasts),
            "forest_stations": lambda: rank_stations(
                forecasts.where(col(MODEL) == FOREST)
            ).drop(MODEL),
            "station_metrics": lambda: binary_scores(forecasts, [MODEL, STATION_NAME]),
            "confusion_matrices": lambda: confusion_matrix(model_metrics, [MODEL]),
            "class_reports": lambda: classification_report(model_metrics, [MODEL]),
        }
    )


def tune_hyperparameters(
    experiment: Experiment,
    store: Store,
    grid: HyperparameterGrid = HyperparameterGrid(),
) -> None:
    """Grid search on a validation period; write ``settings_ranking`` and its top entry as ``chosen_settings``."""
    with store.commit() as commit:
        ranking = commit.replace(
            "settings_ranking", select_settings(experiment, grid).coalesce(1)
        )
        commit.replace(
            "chosen_settings", ranking.where(col("rank") == 1).select(*HYPERPARAMETERS)
        )


def backtest_models(
    station_hours: DataFrame,
    store: Store,
    years: Sequence[int] = STUDY_YEARS[1:],
    settings: ModelSettings = ModelSettings(),
) -> None:
    """Write ``yearly_ranking`` from a walk-forward backtest, fitting on the data available before each year."""
    with store.commit() as commit:
        commit.replace(
            "yearly_ranking",
            backtest(
                build_model_matrix(build_scorable_rows(station_hours)), years, settings
            ),
        )


def publish_alerts(station_hours: DataFrame, store: Store, refit: bool = False) -> None:
    """Write the forecast for each station's latest scorable row to ``alerts``.

    Scores come from the random forest saved in the store. If there is none, or ``refit`` is set, a new
    one is first fitted on all labelled rows and saved.
    """
    scorable = materialize_columns(build_scorable_rows(station_hours))
    if refit or "forest" not in store.progress:
        if forest := fit_if_possible(
            fit_forest, TrainingSet(build_model_matrix(scorable))
        ):
            save_forest(forest, store)
    # max() over a struct uses a sort-based aggregate, so filter to each station's latest timestamp first.
    candidates = lookup_join(
        scorable,
        scorable.groupBy(STATION).agg(F.max(TIME).alias(TIME)),
        [STATION, TIME],
        "left_semi",
    )
    latest_row = F.max(struct(TIME, "row_id", *FEATURES)).alias("newest")
    scored = add_score(
        candidates.groupBy(STATION).agg(latest_row).select(STATION, "newest.*"),
        load_forest(store),
    )
    with store.commit() as commit:
        commit.replace(
            "alerts",
            scored.select(
                STATION, "row_id", TIME, "score", (col("score") > 0.5).alias("alert")
            ),
        )


def save_forest(forest: Forecaster, store: Store) -> None:
    """Save ``forest`` and register it as the store's current model."""
    relative_path = f"forests/{uuid.uuid4().hex}"
    with store.commit({"forest": relative_path}):
        if isinstance(forest.classifier, Ensemble):
            Folder(store.spark, f"{store.location}/{relative_path}").create_text(
                _ENSEMBLE_FILE, forest.classifier.to_json()
            )
        else:
            forest.classifier.save(f"{store.location}/{relative_path}")


def load_forest(store: Store) -> Forecaster | None:
    """Load the store's current model, or return ``None`` if no model has been saved."""
    if "forest" not in store.progress:
        return None
    model_dir = Folder(store.spark, f"{store.location}/{store.progress['forest']}")
    if model_dir.count(_ENSEMBLE_FILE):
        return Forecaster(Ensemble.from_json(model_dir.read_text(_ENSEMBLE_FILE)))
    return Forecaster(RandomForestClassificationModel.load(model_dir.uri))
