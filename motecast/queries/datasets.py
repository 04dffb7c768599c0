"""Queries for the stored tables: archive, export, upserted batches and the consolidated dataset."""

from pyspark.sql import DataFrame, SparkSession

from motecast.jobs import incremental, storage
from motecast.jobs.consolidation import (
    consolidate,
    consolidate_collected,
    consolidate_files,
)
from motecast.plans.dataset import DatasetSettings, enrich, count_nulls_by_stage
from motecast.plans.deliveries import split_into_batches
from motecast.plans.periods import BACKFILL_LAYOUT, PARTITION
from motecast.queries import inputs
from motecast.scratch import materialize_columns
from motecast.sources.tables import RAW_SOURCES, read_table


def store_readings_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the region's raw readings partitioned by calendar quarter, and summarise each partition."""
    store = inputs.scratch_store(spark)
    storage.store_readings_by_quarter(
        read_table(spark, data_dir, "air_readings"), store
    )
    return storage.quarter_summary(store.read("readings"))


def export_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled history as CSV and read it back with strict schema enforcement."""
    store = inputs.scratch_store(spark)
    storage.export_csv(read_table(spark, data_dir, "station_hours"), store)
    return store.read("export")


def upsert_revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three successive batches and return the current value for each station and timestamp."""
    store = inputs.scratch_store(spark)
    for batch_name, batch in split_into_batches(
        inputs.readings(spark, data_dir), 3
    ).items():
        incremental.upsert_readings(batch, store, batch_name, BACKFILL_LAYOUT)
    return store.read("current").drop(*PARTITION)


def refresh_features_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lags, rolling means and forward labels from one batch, then update them with a second."""
    store = inputs.scratch_store(spark)
    for batch_name, batch in split_into_batches(
        inputs.readings(spark, data_dir), 2
    ).items():
        incremental.refresh_features(batch, store, batch_name, BACKFILL_LAYOUT)
    return store.read("features").drop(*PARTITION)


def build_consolidated_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the consolidated dataset from the raw sources, with the trailing label."""
    store = inputs.scratch_store(spark)
    sources = [read_table(spark, data_dir, name) for name in RAW_SOURCES]
    consolidate(*sources, store, DatasetSettings(horizon="trailing"))
    return store.read("consolidated")


def consolidate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the region's consolidated dataset directly from the landed files, with the forward label."""
    store = inputs.scratch_store(spark)
    consolidate_files(read_table(spark, data_dir, "landed_files"), store)
    return store.read("consolidated")


def consolidate_collected_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files, consolidate them with all available weather data, and return the exported CSV."""
    store = inputs.scratch_store(spark)
    files, weather = (
        read_table(spark, data_dir, name) for name in ("landed_files", "weather_hours")
    )
    consolidate_collected(files, weather, store, DatasetSettings(horizon="trailing"))
    return store.read("processed")


def consolidation_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consolidated dataset column's null rate before imputation and after every stage."""
    settings = DatasetSettings(horizon="trailing")
    sources = (
        reader(spark, data_dir)
        for reader in (inputs.readings, inputs.weather, inputs.emissions)
    )
    return count_nulls_by_stage(
        materialize_columns(enrich(*sources, settings)), settings
    )
