"""Table partitioning: archives by quarter, merged tables by period and station bucket."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    lit,
    pmod,
    quarter,
    trunc,
    year,
)

from motecast.domain import STATION

QUARTER = ("annee", "trimestre")

PERIOD, BUCKET = PARTITION = ("period_start", "bucket")
PERIOD_UNITS = ("year", "quarter", "month", "week", "day")


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme of a merged table: the period granularity and the number of station hash buckets.

    A merge reads and rewrites only the affected partitions. Current readings affect one period and a late
    row affects one bucket of another, so larger networks should use shorter periods and more buckets.
    """

    period: str = "week"
    buckets: int = 8

    def __post_init__(self) -> None:
        if self.period not in PERIOD_UNITS or self.buckets < 1:
            raise ValueError(
                f"The period must be one of {PERIOD_UNITS}, and there must be a bucket or more."
            )

    def place(
        self, df: DataFrame, time_col: Column, station_col: str = STATION
    ) -> DataFrame:
        """Add the ``PARTITION`` columns."""
        day = time_col.cast("date")
        period_start = day if self.period == "day" else trunc(day, self.period)
        return df.withColumns(
            {PERIOD: period_start, BUCKET: pmod(F.hash(station_col), lit(self.buckets))}
        )


# Every backfill batch spans all years and stations, so finer partitions would only add files.
BACKFILL_LAYOUT = PartitionLayout("quarter", 4)
DAILY_BACKFILL_LAYOUT = PartitionLayout("year", 4)


def with_quarter(df: DataFrame, time_col: Column | str) -> DataFrame:
    """Add the year and quarter of ``time_col`` as the ``QUARTER`` columns."""
    return df.withColumns({"annee": year(time_col), "trimestre": quarter(time_col)})


def build_partition_filter(df: DataFrame) -> Column:
    """Return a predicate matching the partitions in ``df``; their count is bounded by date range and layout."""
    partition_key = concat_ws("/", *PARTITION)
    return partition_key.isin(df.agg(collect_set(partition_key)).first()[0])
