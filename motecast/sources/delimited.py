"""Read and write the lossless CSV dialect that jobs publish, using Spark's built-in CSV source."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampNTZType

from motecast.operators.reshape import nullify_non_finite

# Comma-separated UTF-8 with a header; whitespace, quotes and line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted line breaks make a file unsplittable, so files are kept small enough for one task each.
_MAX_ROWS_PER_FILE = 2_000_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer for ``df``. NaN and infinities are written as empty fields.

    Timestamps are formatted as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only when nonzero.
    """
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    formatted_df = nullify_non_finite(df).withColumns(
        {name: col(name).cast("string") for name in timestamp_columns}
    )
    return formatted_df.write.format("csv").options(
        maxRecordsPerFile=_MAX_ROWS_PER_FILE, **_CSV_OPTIONS
    )


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a strict CSV reader that fails on a header mismatch or a malformed value."""
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(mode="FAILFAST", enforceSchema=False, multiLine=True, **_CSV_OPTIONS)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
    )
