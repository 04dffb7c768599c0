"""Jobs that build the consolidated dataset from the raw sources."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from motecast.domain import LABEL
from motecast.jobs.collection import (
    collect_emission_archives,
    collect_measurement_exports,
)
from motecast.operators.profiling import class_balance
from motecast.plans import cleaning, quality
from motecast.plans import files as landing
from motecast.plans.dataset import DatasetSettings, enrich, impute_and_label
from motecast.plans.weather import ROW_IDS
from motecast.scratch import materialize_columns
from motecast.sources.landed import ParsedFiles
from motecast.sources.store import Commit, Store


def consolidate(
    raw_readings: DataFrame,
    raw_weather: DataFrame,
    raw_emissions: DataFrame,
    raw_sites: DataFrame,
    store: Store,
    settings: DatasetSettings = DatasetSettings(),
) -> None:
    """Overwrite the consolidated dataset and its reports; see ``write_dataset``."""
    emissions = cleaning.regional_air_emissions(raw_emissions, raw_sites)
    with store.commit() as commit:
        write_dataset(raw_readings, raw_weather, emissions, commit, settings)


def consolidate_files(
    files: DataFrame, store: Store, settings: DatasetSettings = DatasetSettings()
) -> None:
    """Like ``consolidate``, but read landed files, filter to the region's stations and also write the raw tables."""

    def load_readings() -> DataFrame:
        parsed = ParsedFiles(
            landing.measurement_files(files), landing.MEASUREMENT_LAYOUT
        )
        return cleaning.filter_to_region(landing.to_raw_table(parsed, "air_readings"))

    def load_weather() -> DataFrame:
        return landing.to_raw_table(
            ParsedFiles(landing.weather_files(files), landing.WEATHER_LAYOUT),
            "weather_hours",
        )

    def load_emissions() -> DataFrame:
        archives = landing.parse_archives(landing.register_archives(files))
        return landing.load_register(archives, landing.validate_archives(archives))

    with store.commit() as commit:
        sources = commit.replace_all(
            {
                "air_readings": load_readings,
                "weather_hours": load_weather,
                "emissions": load_emissions,
            }
        )
        write_dataset(*sources.values(), commit, settings)


def consolidate_collected(
    files: DataFrame,
    raw_weather: DataFrame | None,
    store: Store,
    settings: DatasetSettings = DatasetSettings(),
) -> None:
    """Ingest new exports and archives, consolidate all stored data, and publish it as CSV in ``processed``.

    Weather data comes from ``raw_weather``, if provided, followed by the landed weather files. ``exports``,
    ``archives`` and ``rejected_weather`` record the reason for each rejected file. Each output row includes
    the path of its source export and its position in the station's time series. The store's location can
    be used as the landing folder for ``analyse_saved_datasets``.
    """
    collect_measurement_exports(files, store)
    collect_emission_archives(files, store)
    weather_files = ParsedFiles(landing.weather_files(files), landing.WEATHER_LAYOUT)
    with store.commit() as commit:
        commit.replace("rejected_weather", landing.rejected(weather_files))

    raw_readings = landing.add_file_order_id(
        store.read("measurements"), store.read("exports")
    )
    readings = materialize_columns(
        cleaning.nullify_negatives(
            cleaning.cast_readings(raw_readings, "line_id", "path")
        )
    )
    weather = landing.to_raw_table(weather_files, "weather_hours")
    if raw_weather is not None:
        offset_line_id = col("line_id").cast("decimal(20, 0)") + Decimal(2**63)
        weather = raw_weather.unionByName(weather.withColumn("line_id", offset_line_id))
    enriched = enrich(
        readings,
        cleaning.clean_weather(weather),
        store.read("unpacked"),
        settings,
        keep=["path"],
    )
    dataset = impute_and_label(
        materialize_columns(enriched), settings, number_as="series_no"
    ).drop(*ROW_IDS)
    store.publish_csv(
        "processed", dataset.select("path", *dataset.drop("path").columns)
    )


def write_dataset(
    raw_readings: DataFrame,
    raw_weather: DataFrame,
    emissions: DataFrame,
    commit: Commit,
    settings: DatasetSettings,
) -> None:
    """Write the ``consolidated`` table and two data quality reports.

    ``missing_values`` holds each column's missing-value rate before and after imputation.
    ``label_balance`` holds the row count per class; dropped rows are counted under the null label.
    """
    readings = cleaning.clean_readings(raw_readings)
    weather = cleaning.clean_weather(raw_weather)
    enriched = materialize_columns(enrich(readings, weather, emissions, settings))
    dataset = commit.replace("consolidated", impute_and_label(enriched, settings))
    stages = {"before_filling": enriched, "after_filling": dataset}
    commit.replace_all(
        {
            "missing_values": lambda: quality.missing_values(stages).withColumnRenamed(
                "table_name", "stage"
            ),
            "label_balance": lambda: _label_balance(enriched, dataset),
        }
    )


def _label_balance(enriched: DataFrame, dataset: DataFrame) -> DataFrame:
    dropped_count = enriched.agg(count("*").alias("count")).withColumn(
        "count", col("count") - dataset.agg(count("*")).scalar()
    )
    return class_balance(
        dataset.groupBy(LABEL)
        .count()
        .unionByName(dropped_count, allowMissingColumns=True),
        LABEL,
    )
