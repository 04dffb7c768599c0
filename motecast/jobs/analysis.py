"""Build the descriptive report and evaluate models from saved consolidated CSV files."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from motecast.domain import LABEL, MODEL, STATION_NAME
from motecast.jobs.collection import load_history_files
from motecast.jobs.modelling import compare_models
from motecast.jobs.report import ReportSettings, write_report
from motecast.ml.experiment import FOREST, Experiment, ModelSettings
from motecast.ml.preparation import SPLIT, SplitSettings
from motecast.operators.metrics import CONFUSION_CELLS
from motecast.sources.store import Store

PARTS = ("report", "models")


def analyse_saved_datasets(
    files: DataFrame,
    store: Store,
    parts: Collection[str] = PARTS,
    report_settings: ReportSettings = ReportSettings(),
    model_settings: ModelSettings = ModelSettings(),
    split_settings: SplitSettings = SplitSettings(),
) -> None:
    """Load the valid files under ``processed/`` into ``history`` and write the selected ``PARTS`` from it.

    The ``files`` table records which files were rejected. If both parts are selected, ``station_overview``
    joins each station's pollution statistics with its random forest metrics.
    """
    if unknown_parts := set(parts) - set(PARTS):
        raise ValueError(f"Unknown parts {sorted(unknown_parts)}; choose from {PARTS}.")
    load_history_files(files, store)
    history = store.read("history")
    if "report" in parts:
        write_report(history, store, report_settings)
    if "models" in parts:
        experiment = Experiment.on_history(history, split_settings)
        compare_models(experiment, store, model_settings)
        if "report" in parts:
            overview = _station_overview(
                store.read("station_comparison"),
                experiment,
                store.read("station_metrics"),
            )
            with store.commit() as commit:
                commit.replace("station_overview", overview)


def _station_overview(
    station_stats: DataFrame, experiment: Experiment, station_metrics: DataFrame
) -> DataFrame:
    """Join pollution statistics, split counts and random forest metrics by station.

    Metrics are 0 for stations with no test rows, and null for all stations if no forest could be fitted.
    """
    is_test = col(SPLIT) == "test"
    split_counts = experiment.rows.groupBy(STATION_NAME).agg(
        count_if(col(SPLIT) == "train").alias("n_train"),
        count_if(is_test).alias("n_test"),
        count_if(is_test & (col(LABEL) == 1)).alias("positives"),
    )
    metric_cols = [*CONFUSION_CELLS, "f1_score"]
    forest_metrics = station_metrics.where(col(MODEL) == FOREST).select(
        STATION_NAME, *metric_cols
    )
    return (
        station_stats.select(STATION_NAME, "mean", "std", "nb_obs", "exceedance_rate")
        .join(split_counts, STATION_NAME, "left")
        .join(forest_metrics, STATION_NAME, "left")
        .fillna(
            0,
            split_counts.columns[1:]
            + (metric_cols if experiment.training.has_both_classes else []),
        )
    )
