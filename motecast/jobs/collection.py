"""Ingestion jobs that validate files in the landing area and load the data for the study region."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, count_distinct, when, zeroifnull

from motecast.operators.joins import lookup_join
from motecast.operators.reshape import union_all
from motecast.plans import catalog
from motecast.plans import files as landing
from motecast.plans.cleaning import clean_weather, filter_to_region, cast_readings
from motecast.scratch import materialize
from motecast.sources.landed import ParsedFiles
from motecast.sources.store import Store


class NothingCollectedError(RuntimeError):
    """Raised when every input of a collection run fails."""


def collect_measurement_exports(files: DataFrame, store: Store) -> None:
    """Ingest quarterly exports that have not been stored yet, filtered to the study region.

    Appends to ``measurements`` (CSV, partitioned by quarter) and updates ``exports`` (one row per file).
    Empty and rejected exports are retried on the next run in case they have been redelivered.
    """
    pending_files, prior_logs = _find_pending_files(
        landing.quarterly_exports(files), store, "exports", "status = 'stored'"
    )
    partition_cols = {"quarter_start": landing.export_date(1)}
    parsed = ParsedFiles(pending_files, landing.MEASUREMENT_LAYOUT)
    regional_readings = filter_to_region(parsed.rows()).withColumns(partition_cols)
    status = when(col("problem").isNotNull(), "rejected").when(
        col("rows").isNull(), "empty"
    )
    with store.commit() as commit:
        written = commit.append(
            "measurements",
            regional_readings,
            partition_by=list(partition_cols),
            csv=True,
        )
        counts = written.groupBy("path").agg(
            count("*").alias("rows"), count_distinct("code_site").alias("codes")
        )
        ingestion_log = (
            parsed.verdicts()
            .join(counts, "path", "left")
            .withColumns(partition_cols)
            .select(
                "path",
                *partition_cols,
                status.otherwise("stored").alias("status"),
                col("n_rows").alias("rows_read"),
                zeroifnull("rows").alias("rows_stored"),
                zeroifnull("codes").alias("stations"),
                "problem",
            )
        )
        commit.replace("exports", union_all([ingestion_log, *prior_logs]))


def collect_emission_archives(files: DataFrame, store: Store) -> None:
    """Extract new register archives and publish all editions as a single ``register`` CSV dataset.

    ``archives`` records the error for each failed archive, and ``unpacked`` retains the rows of valid
    archives for later runs. Raises ``NothingCollectedError`` if every archive has failed.
    """
    pending_files, prior_logs = _find_pending_files(
        landing.register_archives(files), store, "archives", "problem IS NULL"
    )
    archives = landing.parse_archives(pending_files)
    validation_results = materialize(landing.validate_archives(archives))
    with store.commit() as commit:
        commit.append("unpacked", landing.load_register(archives, validation_results))
        commit.replace("archives", union_all([validation_results, *prior_logs]))
    if store.read("archives").agg(bool_and(col("problem").isNotNull())).first()[0]:
        raise NothingCollectedError(
            f"Every archive failed; see the table 'archives' in {store.location}."
        )
    store.publish_csv("register", store.read("unpacked"))


def collect_weather_resources(
    catalog_pages: DataFrame, files: DataFrame, store: Store
) -> None:
    """Write the required weather ``resources``, pending downloads (``to_fetch``) and ``unreadable_pages``."""
    with store.commit() as commit:
        resources = commit.replace(
            "resources", catalog.select_files_to_fetch(catalog_pages, files)
        )
        commit.replace_all(
            {
                "to_fetch": lambda: resources.where(col("action") == "fetch").select(
                    "file_name", "url"
                ),
                "unreadable_pages": lambda: catalog.unreadable_pages(catalog_pages),
            }
        )


def load_measurement_files(files: DataFrame, store: Store) -> None:
    """Load typed rows, including negative values, into ``measurements``; record file errors in ``rejected``."""
    parsed = ParsedFiles(landing.measurement_files(files), landing.READING_LAYOUT)
    with store.commit() as commit:
        commit.replace_all(
            {
                "measurements": lambda: cast_readings(parsed.rows(), "path"),
                "rejected": lambda: landing.rejected(parsed),
            }
        )


def load_weather_files(files: DataFrame, store: Store) -> None:
    """Load typed, unit-converted rows into ``weather``; record file errors in ``rejected``."""
    parsed = ParsedFiles(landing.weather_files(files), landing.WEATHER_LAYOUT)
    with store.commit() as commit:
        commit.replace_all(
            {
                "weather": lambda: clean_weather(parsed.rows(), "path"),
                "rejected": lambda: landing.rejected(parsed),
            }
        )


def load_history_files(files: DataFrame, store: Store) -> None:
    """Record each history file's validation status in ``files`` and load the valid files into ``history``."""
    parsed = ParsedFiles(landing.history_files(files), landing.HISTORY_LAYOUT)
    with store.commit() as commit:
        statuses = commit.replace("files", landing.validate_histories(parsed))
        commit.replace("history", landing.load_histories(parsed, statuses))


def _find_pending_files(
    files: DataFrame, store: Store, log_table: str, processed_filter: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the unprocessed files, along with any log entries for files processed in earlier runs."""
    if log_table not in store.tables:
        return files, []
    processed_log = store.read(log_table).where(processed_filter)
    return lookup_join(files, processed_log.select("path"), ["path"], "left_anti"), [
        processed_log
    ]
