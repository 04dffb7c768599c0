"""Strict number and timestamp parsers. Malformed input yields null instead of raising an error.

Spark's built-in casts are too lenient for sensor exports: they parse ``1d`` as 1, ``nan`` as NaN and
``2021-07`` as a timestamp. Each parser therefore validates the format with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    rint,
    try_make_timestamp_ntz,
    when,
)

from motecast.functions.numbers import finite_or_null

_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EXPORT_TIME = r"\A(?!0000)\d{4}(?:/\d\d/|-\d\d-)\d\d \d\d:\d\d:\d\d\z"
_COMPACT_HOUR = r"\A(?!0000)\d{10}\z"


def parse_number(text: Column, decimal_comma: bool = False) -> Column:
    """Parse a finite decimal number; a sign, an exponent and surrounding spaces are allowed."""
    if decimal_comma:
        text = replace(text, lit(","), lit("."))
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer that fits in ``data_type``. Accepts ``3.0`` but not ``3.5``."""
    number = parse_number(text)
    return when(
        number == rint(number),
        coalesce(text.try_cast(data_type), number.try_cast(data_type)),
    )


def parse_iso_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def parse_export_time(text: Column) -> Column:
    """Strictly parse ``yyyy/MM/dd HH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    iso_text = replace(text, lit("/"), lit("-"))
    return when(text.rlike(_EXPORT_TIME), iso_text.try_cast("timestamp_ntz"))


def parse_compact_hour(text: Column) -> Column:
    """Strictly parse ``yyyyMMddHH`` as ``timestamp_ntz``."""
    fields = [
        text.substr(start, length).try_cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2), (9, 2))
    ]
    return when(
        text.rlike(_COMPACT_HOUR), try_make_timestamp_ntz(*fields, lit(0), lit(0))
    )
