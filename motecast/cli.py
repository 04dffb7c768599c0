"""Run a job, a stream or a query on an input location and keep its tables at an output location."""

import argparse
import dataclasses
import logging
from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motecast.domain import STUDY_YEARS
from motecast.jobs import (
    analysis,
    collection,
    consolidation,
    incremental,
    modelling,
    report,
    storage,
    study,
)
from motecast.jobs.report import ReportSettings
from motecast.ml.experiment import Experiment, ModelSettings
from motecast.ml.preparation import SplitSettings
from motecast.ml.validation import HyperparameterGrid
from motecast.plans.cleaning import clean_readings
from motecast.plans.dataset import DatasetSettings, as_history
from motecast.plans.periods import PartitionLayout
from motecast.queries.registry import all_queries
from motecast.queries.surroundings import nearest_weather_station
from motecast.session import build_session
from motecast.sources.loose import list_files
from motecast.sources.store import Store
from motecast.sources.tables import (
    RAW_SOURCES,
    SCHEMAS,
    validate_tables,
    read_table,
    table_path,
)
from motecast.streaming import enrichment, forecasts, readings
from motecast.streaming.runner import read_parquet_stream

Settings = TypeVar(
    "Settings",
    DatasetSettings,
    PartitionLayout,
    ModelSettings,
    ReportSettings,
    HyperparameterGrid,
    SplitSettings,
)


class RunContext:
    """Inputs, output store and parsed options for a single CLI invocation."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.store = Store(spark, options.output)

    def table(self, name: str) -> DataFrame:
        """Read an input table after validating it against its declared schema."""
        validate_tables(self.spark, self.options.input, [name])
        return read_table(self.spark, self.options.input, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table's directory as a Parquet file stream."""
        return read_parquet_stream(
            self.spark, table_path(self.options.input, name), SCHEMAS[name]
        )

    def files(self) -> DataFrame:
        """Return the landed files, from a directory listing or the ``landed_files`` table."""
        if self.options.loose_files:
            return list_files(self.spark, self.options.input)
        return self.table("landed_files")

    def labelled_rows(self) -> DataFrame:
        """Read the consolidated dataset if ``--consolidated`` is set, otherwise the labelled history."""
        if self.options.consolidated:
            return Store(self.spark, self.options.input).read("consolidated")
        return self.table("station_hours")

    def history(self) -> DataFrame:
        """Return the labelled rows in the history schema."""
        return (
            as_history(self.labelled_rows())
            if self.options.consolidated
            else self.labelled_rows()
        )

    def experiment(self) -> Experiment:
        """Build an experiment from a train/test split of the labelled rows."""
        build_experiment = (
            Experiment.on_dataset
            if self.options.consolidated
            else Experiment.on_history
        )
        return build_experiment(self.labelled_rows(), self.settings(SplitSettings))

    def settings(self, kind: type[Settings]) -> Settings:
        """Build the settings dataclass ``kind`` from the CLI options that match its field names."""
        return kind(
            *(getattr(self.options, field.name) for field in dataclasses.fields(kind))
        )

    def query(self) -> None:
        """Run the named query and write its result to the store."""
        with self.store.commit() as commit:
            commit.replace(
                self.options.name,
                all_queries()[self.options.name](self.spark, self.options.input),
            )


class Command(NamedTuple):
    """A subcommand's help text, handler and additional options."""

    purpose: str
    run: Callable[[RunContext], StreamingQuery | None]
    options: Mapping[str, dict] = MappingProxyType({})


def _options_from_settings(defaults: Settings) -> dict[str, dict]:
    return {
        f"--{name.replace('_', '-')}": _option_from_default(default)
        for name, default in dataclasses.asdict(defaults).items()
    }


def _option_from_default(default: object) -> dict:
    type_kwargs = (
        {"type": type(default[0]), "nargs": "+"}
        if isinstance(default, tuple)
        else {"type": type(default)}
    )
    return {**type_kwargs, "default": default, "help": "default: %(default)s"}


_FILE_OPTIONS = {
    "--loose-files": {
        "action": "store_true",
        "help": "the input is a landing folder, not a data folder",
    }
}
_HISTORY_OPTIONS = {
    "--consolidated": {
        "action": "store_true",
        "help": "the input is the output of a consolidation",
    }
}
_DELIVERY_OPTIONS = {
    "--delivery": {
        "required": True,
        "help": "name of the delivery; each is merged once",
    }
}
_STREAM_OPTIONS = {
    "--every": {"help": "poll at this interval, such as '5 minutes', instead of ending"}
}
_PARTS_OPTIONS = {
    "--parts": {**_option_from_default(analysis.PARTS), "choices": analysis.PARTS}
}
_YEARS_OPTIONS = {"--years": _option_from_default(STUDY_YEARS[1:])}
_REFIT_OPTIONS = {
    "--refit": {"action": "store_true", "help": "fit a new forest even if one is saved"}
}
_DATASET_OPTIONS = _options_from_settings(DatasetSettings())
_SPLIT_OPTIONS = _options_from_settings(SplitSettings())
_MODEL_OPTIONS = _options_from_settings(ModelSettings())
_REPORT_OPTIONS = _options_from_settings(ReportSettings())
_LAYOUT_OPTIONS = _options_from_settings(PartitionLayout())

COMMANDS = {
    "collect-measurements": Command(
        "store the region's rows of new quarterly exports",
        lambda ctx: collection.collect_measurement_exports(ctx.files(), ctx.store),
        _FILE_OPTIONS,
    ),
    "collect-weather": Command(
        "list the weather files that are still to be fetched",
        lambda ctx: collection.collect_weather_resources(
            ctx.table("weather_catalog"), ctx.files(), ctx.store
        ),
        _FILE_OPTIONS,
    ),
    "collect-emissions": Command(
        "unpack new register archives into one register",
        lambda ctx: collection.collect_emission_archives(ctx.files(), ctx.store),
        _FILE_OPTIONS,
    ),
    "load-measurements": Command(
        "load the measurement files into a typed table",
        lambda ctx: collection.load_measurement_files(ctx.files(), ctx.store),
        _FILE_OPTIONS,
    ),
    "load-weather": Command(
        "load the weather files into a typed table",
        lambda ctx: collection.load_weather_files(ctx.files(), ctx.store),
        _FILE_OPTIONS,
    ),
    "load-history": Command(
        "validate and load saved labelled histories",
        lambda ctx: collection.load_history_files(ctx.files(), ctx.store),
        _FILE_OPTIONS,
    ),
    "archive": Command(
        "store the region's raw readings by quarter",
        lambda ctx: storage.store_readings_by_quarter(
            ctx.table("air_readings"), ctx.store
        ),
    ),
    "upsert": Command(
        "merge a delivery of readings into the table of current values",
        lambda ctx: incremental.upsert_readings(
            clean_readings(ctx.table("air_readings")),
            ctx.store,
            ctx.options.delivery,
            ctx.settings(PartitionLayout),
        ),
        _DELIVERY_OPTIONS | _LAYOUT_OPTIONS,
    ),
    "refresh-features": Command(
        "merge a delivery of readings into the table of lags and labels",
        lambda ctx: incremental.refresh_features(
            clean_readings(ctx.table("air_readings")),
            ctx.store,
            ctx.options.delivery,
            ctx.settings(PartitionLayout),
        ),
        _DELIVERY_OPTIONS | _LAYOUT_OPTIONS,
    ),
    "consolidate": Command(
        "build the consolidated dataset from the raw tables",
        lambda ctx: consolidation.consolidate(
            *map(ctx.table, RAW_SOURCES), ctx.store, ctx.settings(DatasetSettings)
        ),
        _DATASET_OPTIONS,
    ),
    "consolidate-files": Command(
        "build the consolidated dataset from landed files",
        lambda ctx: consolidation.consolidate_files(
            ctx.files(), ctx.store, ctx.settings(DatasetSettings)
        ),
        _FILE_OPTIONS | _DATASET_OPTIONS,
    ),
    "consolidate-collected": Command(
        "collect new files, consolidate all that is collected, and publish it as CSV",
        lambda ctx: consolidation.consolidate_collected(
            ctx.files(),
            None if ctx.options.loose_files else ctx.table("weather_hours"),
            ctx.store,
            ctx.settings(DatasetSettings),
        ),
        _FILE_OPTIONS | _DATASET_OPTIONS,
    ),
    "export": Command(
        "publish the labelled rows as CSV",
        lambda ctx: storage.export_csv(ctx.labelled_rows(), ctx.store),
        _HISTORY_OPTIONS,
    ),
    "report": Command(
        "write the descriptive report",
        lambda ctx: report.write_report(
            ctx.history(), ctx.store, ctx.settings(ReportSettings)
        ),
        _HISTORY_OPTIONS | _REPORT_OPTIONS,
    ),
    "compare-models": Command(
        "fit three models and rank them on the test period",
        lambda ctx: modelling.compare_models(
            ctx.experiment(), ctx.store, ctx.settings(ModelSettings)
        ),
        _HISTORY_OPTIONS | _SPLIT_OPTIONS | _MODEL_OPTIONS,
    ),
    "analyse": Command(
        "load saved CSV datasets, and write the report, the model comparison or both",
        lambda ctx: analysis.analyse_saved_datasets(
            ctx.files(),
            ctx.store,
            ctx.options.parts,
            *map(ctx.settings, (ReportSettings, ModelSettings, SplitSettings)),
        ),
        _FILE_OPTIONS
        | _PARTS_OPTIONS
        | _REPORT_OPTIONS
        | _MODEL_OPTIONS
        | _SPLIT_OPTIONS,
    ),
    "select-settings": Command(
        "choose tree count, depth and leaf size on a validation period",
        lambda ctx: modelling.tune_hyperparameters(
            ctx.experiment(), ctx.store, ctx.settings(HyperparameterGrid)
        ),
        _HISTORY_OPTIONS
        | _SPLIT_OPTIONS
        | _options_from_settings(HyperparameterGrid()),
    ),
    "backtest": Command(
        "rank the models and a naive forecast year by year",
        lambda ctx: modelling.backtest_models(
            ctx.history(), ctx.store, ctx.options.years, ctx.settings(ModelSettings)
        ),
        _HISTORY_OPTIONS | _YEARS_OPTIONS | _MODEL_OPTIONS,
    ),
    "alerts": Command(
        "forecast the next 24 hours of every station from a saved forest",
        lambda ctx: modelling.publish_alerts(
            ctx.table("station_hours"), ctx.store, ctx.options.refit
        ),
        _REFIT_OPTIONS,
    ),
    "study": Command(
        "run or resume the whole study, from raw tables to ranked models",
        lambda ctx: study.run_study(
            ctx.spark,
            ctx.options.input,
            ctx.store,
            *map(ctx.settings, (DatasetSettings, SplitSettings, ModelSettings)),
        ),
        _DATASET_OPTIONS | _SPLIT_OPTIONS | _MODEL_OPTIONS,
    ),
    "stream-ingest": Command(
        "append the region's cleaned readings as they land",
        lambda ctx: readings.ingest_readings(
            ctx.stream("air_readings"), ctx.store, ctx.options.every
        ),
        _STREAM_OPTIONS,
    ),
    "stream-daily": Command(
        "keep each station's daily figures current",
        lambda ctx: readings.track_daily_exceedances(
            ctx.stream("air_readings"),
            ctx.store,
            ctx.options.every,
            ctx.settings(PartitionLayout),
        ),
        _STREAM_OPTIONS | _LAYOUT_OPTIONS,
    ),
    "stream-features": Command(
        "keep each station's newest lags ready for scoring",
        lambda ctx: readings.track_station_features(
            ctx.stream("air_readings"), ctx.store, ctx.options.every
        ),
        _STREAM_OPTIONS,
    ),
    "stream-weather": Command(
        "pair readings and weather as either lands",
        lambda ctx: enrichment.enrich_with_weather(
            ctx.stream("air_readings"),
            ctx.stream("weather_hours"),
            nearest_weather_station(ctx.spark, ctx.options.input),
            ctx.store,
            ctx.options.every,
            ctx.settings(PartitionLayout),
        ),
        _STREAM_OPTIONS | _LAYOUT_OPTIONS,
    ),
    "stream-metrics": Command(
        "keep each model's monthly forecast quality current",
        lambda ctx: forecasts.track_forecast_metrics(
            ctx.stream("forecast_log"), ctx.store, ctx.options.every
        ),
        _STREAM_OPTIONS,
    ),
    "query": Command(
        "store the result of one ready-made query",
        RunContext.query,
        {
            "name": {
                "choices": list(all_queries()),
                "metavar": "NAME",
                "help": "one of: %(choices)s",
            }
        },
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="motecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.purpose, description=command.purpose
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="folder of <table>.parquet, on any Hadoop file system",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="location of the store that receives the tables",
        )
        for flag, kwargs in command.options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the paths of its output tables."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("motecast").setLevel(logging.INFO)
    ctx = RunContext(SparkSession.getActiveSession() or build_session(), options)
    if streaming_query := COMMANDS[options.command].run(ctx):
        streaming_query.awaitTermination()
    for table in ctx.store.tables:
        print(table, *ctx.store.folders(table), sep="\n    ")
