"""Jobs that write tables for downstream use: the quarterly archive and the CSV export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, year

from motecast.domain import STUDY_YEARS
from motecast.functions.calendar import quarter_name
from motecast.functions.parsing import parse_export_time
from motecast.plans.cleaning import filter_to_region
from motecast.plans.periods import QUARTER, with_quarter
from motecast.sources.store import Commit, Store


def store_readings_by_quarter(
    raw_df: DataFrame, store: Store, years: Sequence[int] = STUDY_YEARS
) -> None:
    """Overwrite the archive of the region's raw readings; see ``write_quarters``."""
    with store.commit() as commit:
        write_quarters(raw_df, commit, years)


def write_quarters(
    raw_df: DataFrame, commit: Commit, years: Sequence[int] = STUDY_YEARS
) -> None:
    """Write the region's raw rows to ``readings``, partitioned by quarter.

    Rows whose timestamp is unparseable or outside ``years`` are quarantined in ``set_aside``.
    """
    region_df = filter_to_region(raw_df).withColumn("time", _start_time())
    by_quarter = with_quarter(
        region_df, when(year("time").isin(*years), col("time"))
    ).drop("time")
    commit.drop("readings", "set_aside")
    commit.append_or_set_aside(
        "readings", "set_aside", by_quarter, QUARTER, most_partitions=4 * len(years) + 1
    )


def quarter_summary(archive_df: DataFrame) -> DataFrame:
    """Return the name, row count, station count and time range of each quarter in the archive."""
    return (
        archive_df.withColumn("time", _start_time())
        .groupBy(*QUARTER)
        .agg(
            quarter_name(F.min("time")).alias("period_name"),
            count("*").alias("n_rows"),
            count_distinct("code_site").alias("stations"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def export_csv(df: DataFrame, store: Store) -> None:
    """Publish ``df`` as the CSV table ``export``, overwriting any previous export."""
    store.publish_csv("export", df)


def _start_time() -> Column:
    return parse_export_time(col("date_de_debut"))
