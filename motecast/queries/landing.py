"""Queries that inspect the landed files and run their ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession

from motecast.jobs import collection
from motecast.plans import files
from motecast.queries import inputs
from motecast.sources.tables import read_table


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folder, name and size of every landed file."""
    return files.inventory(read_table(spark, data_dir, "landed_files"))


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total size and status of each of the three sources."""
    return files.collection_summary(read_table(spark, data_dir, "landed_files"))


def header_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header variants in the measurement files, with their positions and name collisions."""
    return files.header_audit(read_table(spark, data_dir, "landed_files"))


def load_measurement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all measurement files into one typed table, regardless of delimiter, encoding or headers."""
    store = inputs.scratch_store(spark)
    collection.load_measurement_files(
        read_table(spark, data_dir, "landed_files"), store
    )
    return store.read("measurements")


def load_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid gzipped weather files into one typed table with normalised units."""
    store = inputs.scratch_store(spark)
    collection.load_weather_files(read_table(spark, data_dir, "landed_files"), store)
    return store.read("weather")


def validate_consolidated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history files with strict validation and return each file's status, size and time range."""
    store = inputs.scratch_store(spark)
    collection.load_history_files(read_table(spark, data_dir, "landed_files"), store)
    return store.read("files")


def collect_measurement_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the region's rows from every export, partitioned by quarter, and return each file's status."""
    store = inputs.scratch_store(spark)
    collection.collect_measurement_exports(
        read_table(spark, data_dir, "landed_files"), store
    )
    return store.read("exports").drop("problem")


def collect_emission_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the yearly archives into one register of the region's air emissions with plant coordinates."""
    store = inputs.scratch_store(spark)
    collection.collect_emission_archives(
        read_table(spark, data_dir, "landed_files"), store
    )
    return store.read("register")


def collect_weather_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue's weather files for the region and study years, flagging those to download."""
    store = inputs.scratch_store(spark)
    catalog_pages = read_table(spark, data_dir, "weather_catalog")
    collection.collect_weather_resources(
        catalog_pages, read_table(spark, data_dir, "landed_files"), store
    )
    return store.read("resources")
