"""Check every physical plan that the expensive jobs execute on their large-table code paths."""

import re

import pytest

from motecast.operators.slicing import MIN_SLICE_ROWS_SETTING
from motecast.queries.registry import all_queries
from motecast.sources.tables import read_table
from tests.builders import settings
from tests.plans import executed

SLICE_ROWS = 2000


@pytest.mark.parametrize(
    ("name", "most_passes"),
    [
        ("readings_with_weather", {"air_readings": 3, "weather_hours": 3}),
        ("build_consolidated_dataset", {"air_readings": 3, "weather_hours": 3}),
        ("descriptive_report", {"station_hours": 9}),
        ("ordered_series", {"station_hours": 4}),
        ("pooled_autocorrelation", {"station_hours": 4}),
        ("station_comparison", {"station_hours": 1}),
        ("station_exceedance_counts", {"station_hours": 1}),
        ("forecast_model_ranking", {"forecast_log": 1}),
        ("spearman_matrix", {"station_hours": 2}),
        ("train_and_compare_models", {"station_hours": 3}),
    ],
)
def test_plans_limit_table_scans_and_avoid_unscalable_operators(
    spark, no_broadcast, monkeypatch, test_data, name, most_passes
):
    monkeypatch.setattr("motecast.ml.preparation.SMALL_PARTITION_ROWS", SLICE_ROWS)
    data_dir = str(test_data / "sf0.01")
    with settings(spark, {MIN_SLICE_ROWS_SETTING: str(SLICE_ROWS)}), executed(
        spark
    ) as execution:
        all_queries()[name](spark, data_dir).toArrow()
    for node in execution.nodes():
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", node["nodeName"]
        )
    assert max(execution.rows_gathered(), default=0) <= 3 * SLICE_ROWS
    for table, max_scans in most_passes.items():
        assert (
            0
            < sum(execution.rows_scanned(f"{table}.parquet"))
            <= max_scans * read_table(spark, data_dir, table).count()
        )
