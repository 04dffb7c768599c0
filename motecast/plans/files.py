"""List and validate the files in the landing zone, and parse them into typed rows.

Paths are relative to the landing zone:

    air/<batch>/pm25_<start>_<end>.csv   one quarter of measurements
    weather/<name>.csv.gz                hourly weather
    register/<batch>/<year>.zip          one edition of the industrial register
    processed/<name>.csv                 a saved labelled history
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    when,
)

from motecast.domain import REGISTER_YEARS, TIME
from motecast.functions.numbers import rounded_ratio, sum_or_zero
from motecast.functions.parsing import (
    parse_compact_hour,
    parse_integer,
    parse_iso_time,
    parse_number,
)
from motecast.functions.text import base_name, top_folder
from motecast.operators.joins import lookup_join
from motecast.operators.reshape import explode_records
from motecast.operators.running import add_row_number
from motecast.operators.slicing import SeriesSpec
from motecast.plans.cleaning import is_air_medium, regional_air_emissions
from motecast.scratch import materialize
from motecast.sources import landed
from motecast.sources.landed import CsvLayout, ParsedFiles
from motecast.sources.tables import column_types

SOURCES = ("air", "weather", "register")

_MAX_RECORDS_PER_FILE = 10**12


def _file_columns(table: str, ingestion_column: str) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in column_types(table).items()
        if name != ingestion_column
    }


def _register_layout(member: str, table: str) -> CsvLayout:
    columns = list(_file_columns(table, "annee"))
    return CsvLayout(
        columns,
        required=[name for name in columns if name != "milieu"],
        unpack=landed.zip_member(member),
        header_name=landed.lower_header,
        separators=";",
        fallback=None,
        unique_headers=False,
    )


MEASUREMENT_LAYOUT = CsvLayout(
    list(_file_columns("air_readings", "line_id")),
    required=("code_site", "date_de_debut", "valeur_brute"),
    header_name=landed.normalise_header,
    separators=";,",
    fallback=("latin-1", "strict"),
)
READING_LAYOUT = MEASUREMENT_LAYOUT._replace(
    columns=[
        *MEASUREMENT_LAYOUT.required,
        "nom_site",
        "type_d_implantation",
        "latitude",
        "longitude",
    ]
)
WEATHER_LAYOUT = CsvLayout(
    list(_file_columns("weather_hours", "line_id")),
    required=("num_poste", "aaaammjjhh"),
    unpack=landed.gzipped,
    header_name=landed.lower_header,
    separators=";",
)
EMISSIONS_LAYOUT = _register_layout("emissions.csv", "plant_emissions")
SITES_LAYOUT = _register_layout("etablissements.csv", "plant_sites")
HISTORY_LAYOUT = CsvLayout(
    list(_file_columns("station_hours", "row_id")), [TIME], unique_headers=False
)


def measurement_files(files: DataFrame) -> DataFrame:
    """Filter to measurement files."""
    return _filter_by_path(files, "air/", ".csv")


def weather_files(files: DataFrame) -> DataFrame:
    """Filter to weather files."""
    return _filter_by_path(files, "weather/", ".csv.gz")


def history_files(files: DataFrame) -> DataFrame:
    """Filter to labelled history files."""
    return _filter_by_path(files, "processed/", ".csv")


def quarterly_exports(files: DataFrame) -> DataFrame:
    """Filter to measurement files whose names contain two valid dates."""
    return measurement_files(files).where(
        export_date(1).isNotNull() & export_date(2).isNotNull()
    )


def export_date(group_index: int) -> Column:
    """Extract the start (1) or end (2) date from the ``path`` of a quarterly export."""
    digits = regexp_extract(
        "path", r"\Aair/[^/]+/pm25_(\d{8})_(\d{8})\.csv\z", group_index
    )
    return parse_compact_hour(concat(digits, lit("00"))).cast("date")


def register_archives(
    files: DataFrame, years: Sequence[int] = REGISTER_YEARS
) -> DataFrame:
    """Filter to register archives for the given years."""
    return _filter_by_path(files, "register/", ".zip").where(
        _archive_year().isin(*years)
    )


def inventory(files: DataFrame) -> DataFrame:
    """Return the folder, name and size of each file, with the file count of its folder."""
    sizes = materialize(
        files.select("path", top_folder(col("path")).alias("folder"), _file_size(files))
    )
    folder_counts = sizes.groupBy("folder").agg(count("*").alias("folder_files"))
    return lookup_join(sizes, folder_counts, ["folder"]).select(
        "path",
        "folder",
        base_name(col("path")).alias("file_name"),
        "bytes",
        (col("bytes") / 1e6).alias("megabytes"),
        "folder_files",
    )


def collection_summary(files: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Return the file count and total size per source, including sources with no files."""

    def summarise_source(source: str) -> dict[str, Column]:
        in_source = col("path").startswith(f"{source}/")
        total_bytes = sum_or_zero(when(in_source, col("bytes")))
        return {
            "source": lit(source),
            "files": count_if(in_source),
            "bytes": total_bytes,
            "megabytes": rounded_ratio(total_bytes, lit(1_000_000), 1),
            "ok": count_if(in_source) > 0,
        }

    return files.select("path", _file_size(files)).select(
        explode_records(map(summarise_source, sources))
    )


def header_audit(files: DataFrame) -> DataFrame:
    """Return each raw header in the measurement files with its normalised name, positions and collisions."""
    layouts = (
        ParsedFiles(measurement_files(files), MEASUREMENT_LAYOUT._replace(columns=()))
        .verdicts()
        .groupBy(arrays_zip("raw_headers", "headers").alias("fields"))
        .agg(F.min("path").alias("layout"), count("*").alias("files"))
    )
    header_variants = (
        layouts.select("layout", "files", posexplode("fields"))
        .selectExpr(
            "layout",
            "files",
            "pos",
            "col.raw_headers AS raw_header",
            "col.headers AS normalised",
        )
        .where(col("raw_header") != "")
        .groupBy("layout", "files", "raw_header", "normalised")
        .agg(
            count("*").alias("fields"),
            F.min("pos").alias("first"),
            F.max("pos").alias("last"),
        )
    )
    return (
        header_variants.withColumn(
            "collides",
            F.sum("fields").over(Window.partitionBy("layout", "normalised")) > 1,
        )
        .groupBy("raw_header", "normalised")
        .agg(
            F.sum("files").alias("files"),
            (F.min("first") + 1).alias("min_position"),
            (F.max("last") + 1).alias("max_position"),
            sum_or_zero(when(col("collides"), col("files"))).alias("colliding_files"),
        )
    )


def rejected(parsed: ParsedFiles) -> DataFrame:
    """Return the ``path`` and ``problem`` of each rejected file."""
    return parsed.verdicts().select("path", "problem").dropna()


def add_file_order_id(
    df: DataFrame, files: DataFrame, id_column: str = "line_id"
) -> DataFrame:
    """Replace ``record`` with an ID ordered by ``path``, then position. Paths in ``files`` must be unique."""
    numbered = add_row_number(
        materialize(files.select("path")), SeriesSpec([], ["path"]), "file_number"
    )
    record_id = col("file_number") * _MAX_RECORDS_PER_FILE + col("record")
    return lookup_join(df, numbered, ["path"]).select(
        record_id.alias(id_column), *df.drop("record").columns
    )


def to_raw_table(parsed: ParsedFiles, table: str) -> DataFrame:
    """Convert the parsed rows to the schema of the given input table."""
    columns = (
        parse_number(col(name)).alias(name) if dtype == "double" else name
        for name, dtype in column_types(table).items()
    )
    return add_file_order_id(parsed.rows(), parsed.verdicts()).select(*columns)


def parse_archives(archives: DataFrame) -> ParsedFiles:
    """Parse the emissions (layout 0) and sites (layout 1) from register archives."""
    return ParsedFiles(archives, EMISSIONS_LAYOUT, SITES_LAYOUT)


def validate_archives(archives: ParsedFiles) -> DataFrame:
    """Return each register archive's validation error (``problem``) and whether it has a medium column."""
    emissions = archives.verdicts(0).withColumn("member", lit("emissions.csv"))
    sites = archives.verdicts(1).withColumn("member", lit("etablissements.csv"))
    has_medium = (col("member") == "emissions.csv") & array_contains(
        "headers", "milieu"
    )
    return (
        emissions.unionByName(sites)
        .groupBy("path")
        .agg(
            F.min(concat("member", lit(" "), "problem")).alias("problem"),
            bool_or(has_medium).alias("has_medium"),
        )
    )


def load_register(archives: ParsedFiles, validation_results: DataFrame) -> DataFrame:
    """Load the region's geolocated air emissions from the archives that passed validation.

    An edition without a medium column contains only air emissions, so all of its rows pass the medium filter.
    """
    valid_archives = validation_results.where(col("problem").isNull()).select(
        "path", "has_medium"
    )
    emissions = lookup_join(archives.rows(0), valid_archives, ["path"])
    geolocated = regional_air_emissions(
        emissions, archives.rows(1), "path", is_air_medium() | ~col("has_medium")
    )
    return geolocated.withColumn("annee", _archive_year()).select(
        "path",
        "annee",
        "identifiant",
        "milieu",
        "polluant",
        "emission_kg",
        "lon",
        "lat",
        "code_epsg",
    )


def validate_histories(histories: ParsedFiles) -> DataFrame:
    """Return each history file's ``status``, plus the shape and time range of those that are ``ok``.

    A file is rejected as ``missing_column`` if it has no time column, and as ``bad_time`` if any
    timestamp is malformed.
    """
    time_stats = (
        histories.rows()
        .withColumn("time", parse_iso_time(col(TIME)))
        .groupBy("path")
        .agg(
            (count(TIME) > count("time")).alias("has_bad_time"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    reject_reason = when(col("problem").isNotNull(), "missing_column").when(
        col("has_bad_time"), "bad_time"
    )
    metrics = {
        "n_rows": col("n_rows"),
        "n_columns": size("headers"),
        "first_time": col("first_time"),
        "last_time": col("last_time"),
    }
    return (
        histories.verdicts()
        .join(time_stats, "path", "left")
        .select(
            "path",
            coalesce(reject_reason, lit("ok")).alias("status"),
            *(
                when(reject_reason.isNull(), metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )


def load_histories(histories: ParsedFiles, validation_results: DataFrame) -> DataFrame:
    """Load the files that ``validate_histories`` marked ``ok`` into one labelled history, in file order."""

    def parse_column(name: str, dtype: str) -> Column:
        text = col(name)
        if dtype in ("int", "bigint"):
            return parse_integer(text, dtype)
        return {
            "double": parse_number(text),
            "timestamp_ntz": parse_iso_time(text),
        }.get(dtype, text)

    df = add_file_order_id(
        histories.rows(), validation_results.where(col("status") == "ok"), "row_id"
    )
    dtypes = _file_columns("station_hours", "row_id")
    return df.select(
        "row_id",
        *(parse_column(name, dtype).alias(name) for name, dtype in dtypes.items()),
    )


def _filter_by_path(files: DataFrame, prefix: str, suffix: str) -> DataFrame:
    return files.where(col("path").startswith(prefix) & col("path").endswith(suffix))


def _archive_year() -> Column:
    return regexp_extract("path", r"\Aregister/[^/]+/(\d{4})\.zip\z", 1).try_cast("int")


def _file_size(files: DataFrame) -> Column:
    """Return the file size, using the listing metadata when available to avoid reading file contents."""
    return (
        col("bytes")
        if "bytes" in files.columns
        else length("content").cast("long").alias("bytes")
    )
