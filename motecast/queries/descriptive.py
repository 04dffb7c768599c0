"""Descriptive statistics of the labelled history: distributions, seasonality, stations and correlations."""

from pyspark.sql import DataFrame, SparkSession

from motecast.domain import PM25, STATION
from motecast.jobs.report import write_report
from motecast.operators import correlation, distributions
from motecast.operators.reshape import VARIABLE
from motecast.plans import descriptive
from motecast.queries import inputs
from motecast.sources.tables import validate_tables, read_table


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage for each class of the exceedance label."""
    return descriptive.label_balance(inputs.history(spark, data_dir))


def describe_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles of the seven quantitative variables."""
    return descriptive.describe_variables(inputs.history(spark, data_dir))


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, min and max of PM2.5 per calendar month."""
    return descriptive.monthly_stats(inputs.history(spark, data_dir))


def weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and count of PM2.5 per weekday."""
    return descriptive.weekday_stats(inputs.history(spark, data_dir))


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5 per hour of day, flagging rush hours."""
    return descriptive.diurnal_cycle(inputs.history(spark, data_dir))


def seasonal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5 per season."""
    return descriptive.seasonal_means(inputs.history(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5 by weekday and hour to identify weekly peaks."""
    return descriptive.weekday_hour_matrix(inputs.history(spark, data_dir))


def station_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stations by mean PM2.5 and exceedance rate, flagging rates above 20 percent."""
    return descriptive.station_comparison(inputs.history(spark, data_dir))


def station_exceedance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by exceedances, counted in rows and in days."""
    return descriptive.station_exceedance_counts(inputs.history(spark, data_dir))


def station_year_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map data for 2024: mean PM2.5 and nearby plants per station, plus the map centre."""
    return descriptive.station_year_map(inputs.history(spark, data_dir))


def top_bottom_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most and five least polluted stations."""
    return descriptive.top_bottom_stations(inputs.history(spark, data_dir))


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of all stations as one time-ordered series, flagging threshold exceedances."""
    return descriptive.ordered_series(inputs.history(spark, data_dir))


def pm25_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a PM2.5 histogram with 30 equal-width bins."""
    return descriptive.pm25_histogram(inputs.history(spark, data_dir))


def pm25_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of PM2.5 evaluated at 1000 points."""
    return descriptive.pm25_density_curve(inputs.history(spark, data_dir))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the weather variables for each class of the exceedance label."""
    return descriptive.class_histograms(inputs.history(spark, data_dir))


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density curves of the weather variables for each class of the exceedance label."""
    return descriptive.class_density_curves(inputs.history(spark, data_dir))


def approx_station_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each station's PM2.5 density curve to within one percent of its peak."""
    return distributions.approximate_density_curves(
        inputs.history(spark, data_dir), [PM25], [STATION]
    ).drop(VARIABLE)


def box_stats_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 box plot statistics overall, per calendar month and per weekday."""
    return descriptive.box_stats_by_period(inputs.history(spark, data_dir))


def box_stats_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 box plot statistics per station."""
    return descriptive.box_stats_by_station(inputs.history(spark, data_dir))


def station_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings outside their station's box plot whiskers."""
    return descriptive.station_outlier_readings(inputs.history(spark, data_dir))


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of every pair of numeric columns."""
    return descriptive.pearson_matrix(inputs.history(spark, data_dir))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact pairwise Spearman correlations among PM2.5 and the weather variables."""
    return descriptive.spearman_matrix(inputs.history(spark, data_dir))


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Spearman correlations to within 0.01, at a cost independent of sensor resolution."""
    df = inputs.history(spark, data_dir).select("row_id", *descriptive.MEASURES)
    return correlation.approximate_spearman_matrix(df, descriptive.MEASURES)


def pm25_weather_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of PM2.5 against each weather variable, with their rank correlation."""
    return descriptive.pm25_weather_scatter(inputs.history(spark, data_dir))


def acf_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PM2.5 autocorrelation up to lag 48."""
    return descriptive.acf_by_station(inputs.history(spark, data_dir))


def pacf_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PM2.5 partial autocorrelation up to lag 48."""
    return descriptive.pacf_by_station(inputs.history(spark, data_dir))


def pooled_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ACF and PACF of all stations interleaved in one series."""
    return descriptive.pooled_autocorrelation(inputs.history(spark, data_dir))


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full descriptive report and return its index."""
    validate_tables(spark, data_dir, ["station_hours"])
    store = inputs.scratch_store(spark)
    write_report(read_table(spark, data_dir, "station_hours"), store)
    return store.read("index")
