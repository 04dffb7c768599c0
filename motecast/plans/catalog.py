"""Parse the weather portal's catalogue and select the resources needed for the region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    min_by,
    posexplode_outer,
    replace,
    struct,
    when,
)

from motecast.domain import DEPARTMENTS, STUDY_YEARS
from motecast.functions.text import contains_any

DEFAULT_FORMAT = "csv.gz"

_STRICT_JSON = {"allowSingleQuotes": "false"}


def resources(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``position``, ``title``, ``url`` and ``format`` of every listed resource."""
    parsed_entry = from_json("entry", "title string, url string, format string")
    return (
        pages.select("page_id", _resource_entries().alias("entries"))
        .select("page_id", posexplode_outer("entries").alias("position", "entry"))
        .where(col("position").isNotNull())
        .withColumn("entry", parsed_entry)
        .select("page_id", "position", "entry.*")
        .fillna({"title": "", "url": "", "format": DEFAULT_FORMAT})
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` and ``problem`` for pages whose resource list is missing or malformed."""
    failure_reason = (
        when(col("body").isNull(), "has no body")
        .when(json_object_keys("body").isNull(), "is not a JSON object")
        .otherwise("has no readable list of resources")
    )
    return pages.where(_resource_entries().isNull()).select(
        "page_id", failure_reason.alias("problem")
    )


def select_files_to_fetch(
    pages: DataFrame,
    files: DataFrame,
    departments: Sequence[str] = DEPARTMENTS,
    years: Sequence[int] = STUDY_YEARS,
) -> DataFrame:
    """List the files whose title or URL contains a department and a year, with a fetch or skip ``action``.

    Listings are deduplicated by file name, keeping the first URL. A file is skipped if one with
    the same name is already in the landing zone.
    """
    title = col("title")
    file_format = col("format")
    search_text = concat(title, "url")
    department_markers = [
        marker for code in departments for marker in (f"_{code}_", f"HOR_{code}")
    ]
    stem = replace(title, lit(" "), lit("_"))
    file_name = when(stem.endswith(file_format), stem).otherwise(
        concat(stem, lit("."), file_format)
    )
    required_files = (
        resources(pages)
        .where(
            contains_any(search_text, department_markers)
            & contains_any(search_text, map(str, years))
        )
        .groupBy(file_name.alias("file_name"))
        .agg(
            min_by("url", struct("page_id", "position")).alias("url"),
            count("*").alias("listings"),
        )
    )
    existing_files = files.select("path").where(col("path").startswith("weather/"))
    action = when(col("path").isNull(), "fetch").otherwise("skip")
    joined_df = required_files.join(
        existing_files, concat(lit("weather/"), "file_name") == col("path"), "left"
    )
    return joined_df.select(*required_files.columns, action.alias("action"))


def _resource_entries() -> Column:
    """Return each resource as a JSON string, so that one malformed entry does not affect the others.

    The body is parsed as the only element of an array, which makes trailing text an error.
    """
    wrapped_body = concat(lit("["), "body", lit("]"))
    parsed_pages = from_json(
        wrapped_body, "array<struct<resources: array<string>>>", _STRICT_JSON
    )
    return when(json_array_length(wrapped_body) == 1, get(parsed_pages, 0)["resources"])
