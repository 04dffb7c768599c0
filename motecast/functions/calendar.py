"""Calendar arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift timestamps that
fall in the daylight saving gap, so hours are computed from the date and the hour of day instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    dayofmonth,
    expr,
    get,
    hour,
    last_day,
    lit,
    month,
    replace,
    timestamp_add,
    trunc,
    unix_date,
    weekday,
    year,
)

# French names, as they appear in the reports.
MONTH_NAMES = (
    "Jan",
    "Fév",
    "Mar",
    "Avr",
    "Mai",
    "Juin",
    "Juil",
    "Août",
    "Sep",
    "Oct",
    "Nov",
    "Déc",
)
DAY_NAMES = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")
SEASON_NAMES = ("hiver", "printemps", "ete", "automne")

# First day of spring, summer, autumn and winter, encoded as month * 100 + day.
_SEASON_STARTS = (321, 621, 923, 1221)


def to_epoch_hour(time: Column) -> Column:
    """Convert ``time`` to wall-clock hours since 1970-01-01, counting 24 hours for every day."""
    return unix_date(time.cast("date")) * 24 + hour(time)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return timestamp_add(
        "HOUR", epoch_hour, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def month_start(time: Column) -> Column:
    """Return the first day of the month containing ``time``."""
    return trunc(time.cast("date"), "month")


def quarter_start(time: Column) -> Column:
    """Return the first day of the quarter containing ``time``."""
    return trunc(time.cast("date"), "quarter")


def quarter_name(time: Column) -> Column:
    """Format the first and last day of the quarter containing ``time`` as ``yyyyMMdd_yyyyMMdd``."""
    start_date = quarter_start(time)
    end_date = last_day(add_months(start_date, 2))
    return replace(
        concat_ws("_", start_date.cast("string"), end_date.cast("string")), lit("-")
    )


def season_number(time: Column) -> Column:
    """Return the astronomical season, from 1 for winter to 4 for autumn."""
    month_day = month(time) * 100 + dayofmonth(time)
    return sum((month_day >= start).cast("int") for start in _SEASON_STARTS) % 4 + 1


def lookup_name(index: Column, names: Sequence[str], first: int = 1) -> Column:
    """Return the element of ``names`` at ``index``, with indices starting at ``first``."""
    return get(lit(list(names)), index - first)


def calendar_columns(time: Column) -> dict[str, Column]:
    """Return hour, weekday (0 is Monday), month, year, weekend flag and season, keyed by column name."""
    return {
        "heure": hour(time),
        "jour_semaine": weekday(time),
        "mois": month(time),
        "annee": year(time),
        "is_weekend": (weekday(time) >= 5).cast("int"),
        "saison": lookup_name(season_number(time), SEASON_NAMES),
    }
