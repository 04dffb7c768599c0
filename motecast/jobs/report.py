"""The job that writes the descriptive report."""

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from motecast.concurrency import run_concurrently
from motecast.plans import descriptive
from motecast.scratch import create_local_table
from motecast.sources.store import Commit, Store
from motecast.sources.tables import validate_schema

SECTIONS = (
    "describe_variables",
    "label_balance",
    "top_bottom_stations",
    "pm25_histogram",
    "pm25_density_curve",
    "box_stats_by_period",
    "monthly_stats",
    "seasonal_means",
    "ordered_series",
    "weekday_stats",
    "diurnal_cycle",
    "weekday_hour_matrix",
    "station_comparison",
    "box_stats_by_station",
    "station_exceedance_counts",
    "spearman_matrix",
    "pm25_weather_scatter",
    "class_histograms",
    "class_density_curves",
    "station_year_map",
    "pooled_autocorrelation",
)


@dataclass(frozen=True)
class ReportSettings:
    """The year that the station map shows."""

    map_year: int = descriptive.MAP_YEAR


def write_report(
    station_hours: DataFrame, store: Store, settings: ReportSettings = ReportSettings()
) -> None:
    """Replace the report: one table for each of the ``SECTIONS``, and an ``index`` of them.

    Most sections read condensed forms of the history, which take two scans in all, and two build on
    another section. A DataFrame lists its files once, so all see the same state of the history.
    """
    validate_schema(station_hours.schema, "station_hours")
    with store.commit() as commit:
        tables = _write_sections(
            descriptive.prepare_history(station_hours), commit, settings
        )
        sizes = dict(
            zip(
                tables,
                run_concurrently(store.spark, (rows.count for rows in tables.values())),
            )
        )
        index = [
            (name, number, sizes[name], len(tables[name].columns))
            for number, name in enumerate(SECTIONS, 1)
        ]
        schema = "section string, section_no int, n_rows bigint, n_columns int"
        commit.replace(
            "index", create_local_table(store.spark, index, schema).coalesce(1)
        )


def _write_sections(
    history: DataFrame, commit: Commit, settings: ReportSettings
) -> dict[str, DataFrame]:
    def built_from(
        source: DataFrame, *sections: Callable[[DataFrame], DataFrame]
    ) -> dict:
        return {
            section.__name__: functools.partial(section, source) for section in sections
        }

    from_rows = built_from(
        history, descriptive.ordered_series, descriptive.spearman_matrix
    )
    first, condensed = run_concurrently(
        history.sparkSession,
        [
            lambda: commit.replace_all(from_rows),
            lambda: descriptive.preaggregate_history(history),
        ],
    )
    return first | commit.replace_all(
        {
            "pooled_autocorrelation": lambda: descriptive.ordered_series_autocorrelation(
                first["ordered_series"]
            ),
            "pm25_weather_scatter": functools.partial(
                descriptive.pm25_weather_scatter,
                history,
                correlations=first["spearman_matrix"],
            ),
            "station_year_map": lambda: descriptive.station_year_map(
                condensed.station_days, settings.map_year
            ),
            **built_from(condensed.period_values, descriptive.box_stats_by_period),
            **built_from(condensed.station_values, descriptive.box_stats_by_station),
            **built_from(
                condensed.class_values,
                descriptive.describe_variables,
                descriptive.pm25_histogram,
                descriptive.pm25_density_curve,
                descriptive.class_histograms,
                descriptive.class_density_curves,
            ),
            **built_from(
                condensed.station_days,
                descriptive.label_balance,
                descriptive.top_bottom_stations,
                descriptive.station_comparison,
                descriptive.station_exceedance_counts,
            ),
            **built_from(
                condensed.hours,
                descriptive.monthly_stats,
                descriptive.seasonal_means,
                descriptive.weekday_stats,
                descriptive.diurnal_cycle,
                descriptive.weekday_hour_matrix,
            ),
        }
    )
