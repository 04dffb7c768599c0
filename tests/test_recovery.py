"""Check that jobs return the same rows when Spark recomputes stages after losing shuffle output."""

import pytest

from motecast.queries.registry import all_queries
from motecast.queries.statements import build_statement
from tests.builders import write_edge_case_tables
from tests.comparison import assert_same_rows, run_sql
from tests.faults import losing_shuffle_output


@pytest.mark.parametrize("name", ["impute_station_series", "stream_daily_exceedances"])
def test_sliced_series_and_merges_recover_from_lost_shuffle_output(
    spark, tmp_path, tiny_slices, no_broadcast, name
):
    data_dir = write_edge_case_tables(tmp_path / "tables")
    with losing_shuffle_output(spark, every_jobs=1):
        assert_same_rows(
            all_queries()[name](spark, data_dir),
            run_sql(build_statement(name), data_dir),
        )
