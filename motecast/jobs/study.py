"""Resumable end-to-end study pipeline, from raw tables to evaluated forecasting models."""

import logging

from pyspark.sql import SparkSession

from motecast.jobs.consolidation import write_dataset
from motecast.jobs.modelling import write_comparison
from motecast.jobs.storage import write_quarters
from motecast.ml.experiment import Experiment, ModelSettings
from motecast.ml.preparation import SplitSettings
from motecast.plans.cleaning import regional_air_emissions
from motecast.plans.dataset import DatasetSettings
from motecast.scratch import shared_folder
from motecast.sources.store import Commit, Store
from motecast.sources.tables import (
    RAW_SOURCES,
    validate_tables,
    compute_tables_fingerprint,
    read_table,
)

_log = logging.getLogger(__name__)


def run_study(
    spark: SparkSession,
    data_dir: str,
    store: Store,
    settings: DatasetSettings = DatasetSettings(),
    split: SplitSettings = SplitSettings(),
    models: ModelSettings = ModelSettings(),
) -> None:
    """Archive the region's readings and emissions, consolidate them, and compare the models.

    Each stage is one commit and reads the output of earlier stages. An interrupted run resumes from
    its first incomplete stage; the store rejects a run whose settings or input files have changed.
    """
    shared_folder(spark)
    validate_tables(spark, data_dir, RAW_SOURCES)
    store.fix_setting(
        "input",
        f"{data_dir} (files {compute_tables_fingerprint(spark, data_dir, RAW_SOURCES)})",
    )
    store.fix_setting("settings", f"{settings}, {split} and {models}")
    readings, weather, emissions, sites = (
        read_table(spark, data_dir, name) for name in RAW_SOURCES
    )

    def archive(commit: Commit) -> None:
        write_quarters(readings, commit)
        commit.replace("emissions", regional_air_emissions(emissions, sites))

    def consolidate(commit: Commit) -> None:
        write_dataset(
            store.read("readings"), weather, store.read("emissions"), commit, settings
        )

    def model(commit: Commit) -> None:
        write_comparison(
            Experiment.on_dataset(store.read("consolidated"), split), commit, models
        )

    for stage in (archive, consolidate, model):
        if store.progress.get(stage.__name__):
            _log.info("Stage %s is finished already", stage.__name__)
            continue
        _log.info("Running stage %s", stage.__name__)
        with store.commit({stage.__name__: True}) as commit:
            stage(commit)
