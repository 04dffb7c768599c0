"""Streaming jobs run as backfills over the stored tables; each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from motecast.domain import MODEL, TIME
from motecast.plans.periods import BACKFILL_LAYOUT, DAILY_BACKFILL_LAYOUT, PARTITION
from motecast.queries import inputs
from motecast.queries.surroundings import nearest_weather_station
from motecast.sources.tables import read_table
from motecast.streaming import enrichment, forecasts, readings
from motecast.streaming.runner import replay_table


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region's cleaned readings, each appended exactly once as its file arrives."""
    store = inputs.scratch_store(spark)
    readings.ingest_readings(_reading_stream(spark, data_dir), store).awaitTermination()
    return store.read("readings")


def stream_daily_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily PM2.5 aggregates and first exceedance, including late-arriving rows."""
    store = inputs.scratch_store(spark)
    readings.track_daily_exceedances(
        _reading_stream(spark, data_dir), store, layout=DAILY_BACKFILL_LAYOUT
    ).awaitTermination()
    return store.read("days").drop("sum_pm25", *PARTITION)


def stream_station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading with its lag and rolling mean features, ready for scoring."""
    store = inputs.scratch_store(spark)
    readings.track_station_features(
        _reading_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read("current")


def stream_weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings joined to the weather for the same hour, regardless of arrival order."""
    store = inputs.scratch_store(spark)
    weather_df = read_table(spark, data_dir, "weather_hours")
    streams = _reading_stream(spark, data_dir), replay_table(
        weather_df, weather_df.columns
    )
    nearest_station_df = nearest_weather_station(spark, data_dir)
    enrichment.enrich_with_weather(
        *streams, nearest_station_df, store, layout=BACKFILL_LAYOUT
    ).awaitTermination()
    return store.read("pairs")


def stream_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's monthly confusion matrix counts and F1 score."""
    store = inputs.scratch_store(spark)
    forecast_stream = replay_table(
        read_table(spark, data_dir, "forecast_log"), [MODEL, TIME, "y_true", "y_pred"]
    )
    forecasts.track_forecast_metrics(forecast_stream, store).awaitTermination()
    return store.read("monthly_metrics")


def _reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["line_id", "date_de_debut", "code_site", "nom_site", "valeur_brute"]
    return replay_table(read_table(spark, data_dir, "air_readings"), columns)
