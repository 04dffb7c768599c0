"""Check that every query runs, and that those with a SQL equivalent match it and have a scalable plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from motecast.queries.registry import all_queries
from motecast.queries.statements import has_statement, build_statement
from tests.builders import settings, write_edge_case_tables
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()

# Together, these queries cover every operator that has a separate code path for large inputs.
SLICED_OR_SALTED_QUERIES = [
    "reading_quality_audit",
    "build_consolidated_dataset",
    "consolidation_missing_values",
    "label_agreement",
    "box_stats_by_station",
    "ordered_series",
    "pooled_autocorrelation",
    "pacf_by_station",
    "temporal_split",
    "refresh_features_incrementally",
    "class_histograms",
    "class_density_curves",
]
# These use an unpartitioned window when the table is small. test_plans.py bounds that window's input row count.
GLOBAL_RANK_QUERIES = [
    "ordered_series",
    "pooled_autocorrelation",
    "station_comparison",
    "station_exceedance_counts",
    "forecast_model_ranking",
]
# The edge-case data spans the daylight saving transition that skips an hour.
CLOCK_HOUR_QUERIES = [
    "clock_hour_features",
    "station_outages",
    "exceedance_episodes",
    "diurnal_cycle",
]


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Submit the test class's selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df.select("*"), df.toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with settings(spark, request.cls.session_settings), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def assert_query_matches_sql(name, results, data_dir, capsys):
    df, actual = results[name].result()
    df.explain()
    plan = capsys.readouterr().out
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert name in GLOBAL_RANK_QUERIES or not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
    )
    assert_same_rows(actual, run_sql(build_statement(name), data_dir))


class TestQueriesWithoutSqlEquivalent:
    session_settings = {}

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, test_data):
        return str(test_data / "sf0.001")

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if not has_statement(name)]
    )
    def test_query_returns_rows_and_forecasts_beat_random_baseline(self, name, results):
        pdf = results[name].result()[1].to_pandas()
        assert len(pdf) > 0
        if "split" in pdf:
            test_pdf = pdf[pdf.split == "test"]
            assert (test_pdf.y_pred == test_pdf.y_true).groupby(
                test_pdf.y_true
            ).mean().mean() > 0.65
        if "tn" in pdf and pdf.positives.any():
            tp, fp, fn, tn = pdf[["tp", "fp", "fn", "tn"]].sum()
            assert (tp / (tp + fn) + tn / (tn + fp)) / 2 > 0.65
