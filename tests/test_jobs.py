"""End-to-end tests that run the large jobs through the CLI."""

import gzip
from pathlib import Path
from unittest import mock

import pyarrow.compute as pc
import pytest

from motecast import cli
from motecast.jobs import report, study
from motecast.plans.dataset import DatasetSettings, as_history
from motecast.queries.statements import build_statement
from motecast.sources.store import Store
from motecast.sources.tables import validate_schema, column_types
from tests import builders
from tests.builders import stopped_at, collect_sorted_tuples
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return builders.write_edge_case_tables(
        tmp_path_factory.mktemp("tables"), reading_hours=900
    )


def run(spark, store, command, input_path, *options):
    cli.main(
        [command, *options, "--input", str(input_path), "--output", store.location]
    )
    return Store(spark, store.location)


def to_csv_bytes(table, records):
    columns = [name for name in column_types(table) if name not in ("line_id", "annee")]
    rows = [
        ["" if record.get(name) is None else str(record[name]) for name in columns]
        for record in records
    ]
    return "\n".join(map(";".join, [columns, *rows])).encode()


def test_report_contains_all_sections_and_index(spark, store, data_dir):
    output_store = run(spark, store, "report", data_dir)
    expected_index = []
    for number, section in enumerate(report.SECTIONS, start=1):
        expected = run_sql(build_statement(section), data_dir)
        assert_same_rows(output_store.read(section), expected)
        expected_index.append((section, number, *expected.shape))
    assert collect_sorted_tuples(output_store.read("index")) == sorted(expected_index)


def test_study_resumes_without_rerunning_completed_stages(spark, store, data_dir):
    with stopped_at(study, "write_comparison"):
        run(spark, store, "study", data_dir)
    committed_paths = Store(spark, store.location).folders("consolidated")
    resumed_store = run(spark, store, "study", data_dir)
    assert resumed_store.folders("consolidated") == committed_paths
    consolidated_pdf = resumed_store.read("consolidated").toPandas()
    assert set(consolidated_pdf.code_station) == {"FR04A", "FR04B", "FR04D"}
    complete_pdf = consolidated_pdf.dropna(
        subset=consolidated_pdf.columns.drop("weather_line_id")
    )
    sorted_pdf = complete_pdf.sort_values(
        ["datetime_debut", "code_station", "line_id", "weather_line_id"]
    )
    test_set_counts = (
        sorted_pdf[len(sorted_pdf) * 4 // 5 :]
        .groupby("nom_station")
        .depasse_seuil_24h.agg(["size", "sum"])
    )
    station_counts = collect_sorted_tuples(
        resumed_store.read("station_metrics"), "nom_station", "nb_obs", "positives"
    )
    assert station_counts == sorted(list(test_set_counts.itertuples(name=None)) * 3)
    with pytest.raises(ValueError, match="use a new location"):
        run(spark, store, "study", data_dir, "--threshold", "15")
    builders.append_input_file(Path(data_dir), "plant_sites", [])
    with pytest.raises(ValueError, match="written with input"):
        run(spark, store, "study", data_dir)


def test_study_validates_settings_and_inputs_before_running(spark, store, tmp_path):
    with pytest.raises(ValueError, match="horizon"):
        DatasetSettings(horizon="sideways")
    with pytest.raises(ValueError, match="radius_km"):
        DatasetSettings(radius_km=-1)
    builders.append_input_file(
        tmp_path, "air_readings", builders.make_edge_case_readings()
    )
    with pytest.raises(Exception, match="weather_hours"):
        run(spark, store, "study", tmp_path)
    assert Store(spark, store.location).tables == []


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory containing the same rows as ``data_dir``."""
    emissions, sites = builders.make_edge_case_register()
    zip_members = {
        "emissions.csv": to_csv_bytes(
            "plant_emissions", [row for row in emissions if row["annee"] == 2024]
        ),
        "etablissements.csv": to_csv_bytes("plant_sites", sites),
    }
    files = {
        "air/x/pm25_20240101_20240630.csv": to_csv_bytes(
            "air_readings", builders.make_edge_case_readings(900)
        ),
        "weather/all.csv.gz": gzip.compress(
            to_csv_bytes("weather_hours", builders.make_edge_case_weather())
        ),
        "register/x/2024.zip": builders.build_zip_archive(zip_members),
    }
    return builders.write_files(tmp_path / "landing", files)


def test_pipeline_runs_end_to_end_from_ingestion_to_report_and_models(
    spark, store, data_dir, landing, tmp_path
):
    ingestion_store = run(
        spark, store, "collect-measurements", landing, "--loose-files"
    )
    builders.write_files(
        Path(landing),
        {
            path: "spoilt since"
            for path, in collect_sorted_tuples(ingestion_store.read("exports"), "path")
        },
    )
    consolidation_store = run(
        spark,
        store,
        "consolidate-collected",
        landing,
        "--loose-files",
        "--horizon",
        "trailing",
    )
    region_filter = pc.starts_with(pc.field("code_station"), "FR04")
    expected = run_sql(build_statement("build_consolidated_dataset"), data_dir).filter(
        region_filter
    )
    processed_df = consolidation_store.read("processed")
    assert_same_rows(
        processed_df.drop("path", "series_no"),
        expected.drop_columns(["line_id", "weather_line_id"]),
    )
    staged_series = run_sql(build_statement("staged_series_values"), data_dir).filter(
        region_filter & pc.field("peak").is_valid()
    )
    series_numbers = zip(
        staged_series["code_station"].to_pylist(), staged_series["place"].to_pylist()
    )
    assert collect_sorted_tuples(processed_df, "code_station", "series_no") == sorted(
        set(series_numbers)
    )

    options = [
        "--loose-files",
        "--tree-depth",
        "1",
        "--forest-trees",
        "5",
        "--map-year",
        "2021",
    ]
    analysis_store = run(
        spark,
        Store(spark, str(tmp_path / "analysis")),
        "analyse",
        store.location,
        *options
    )
    assert analysis_store.read("history").count() == expected.num_rows
    row_counts = [
        analysis_store.read(table).count()
        for table in ("index", "model_ranking", "tree_rules", "station_year_map")
    ]
    assert row_counts == [21, 3, 3, 0]
    overview_pdf = (
        analysis_store.read("station_overview").toPandas().set_index("nom_station")
    )
    expected_means = expected.to_pandas().groupby("nom_station").pm25_brute.mean()
    assert overview_pdf["mean"].to_dict() == pytest.approx(expected_means.to_dict())
    assert (overview_pdf.tp + overview_pdf.fn).equals(
        overview_pdf.positives
    ) and overview_pdf.positives.any()
    assert (overview_pdf.positives + overview_pdf.fp + overview_pdf.tn).equals(
        overview_pdf.n_test
    )


def test_consolidation_warns_if_no_weather_station_has_enough_values(
    spark, store, data_dir, caplog
):
    run(spark, store, "consolidate", data_dir, "--min-weather-values", "9999")
    assert "No weather station has 9999 values" in caplog.text


def test_consolidation_from_raw_files_matches_table_input(
    spark, store, data_dir, landing
):
    output_store = run(
        spark,
        store,
        "consolidate-files",
        landing,
        "--loose-files",
        "--horizon",
        "trailing",
    )
    consolidated_df = output_store.read("consolidated")
    id_cols = ["line_id", "weather_line_id"]
    region_filter = pc.starts_with(pc.field("code_station"), "FR04")
    expected = run_sql(build_statement("build_consolidated_dataset"), data_dir).filter(
        region_filter
    )
    assert_same_rows(consolidated_df.drop(*id_cols), expected.drop_columns(id_cols))

    joined = run_sql(build_statement("readings_with_weather"), data_dir).select(
        ["code_station", "datetime_debut"]
    )
    dropped_count = (
        joined.filter(region_filter).drop_null().num_rows - expected.num_rows
    )
    assert collect_sorted_tuples(
        output_store.read("label_balance"), "depasse_seuil_24h", "n_rows"
    )[0] == (None, dropped_count)
    missing_values_df = output_store.read("missing_values").where(
        "column_name = 'pm25_brute'"
    )
    assert collect_sorted_tuples(missing_values_df, "stage") == [("before_filling",)]

    history_df = as_history(consolidated_df)
    validate_schema(history_df.schema, "station_hours")
    assert history_df.select("row_id").distinct().count() == expected.num_rows


@pytest.mark.parametrize("command", [name for name in cli.COMMANDS if name != "query"])
def test_every_command_passes_output_store_to_job(
    spark, store, test_data, monkeypatch, command
):
    mock_jobs = mock.Mock()
    batch_jobs = [
        "analysis",
        "collection",
        "consolidation",
        "incremental",
        "modelling",
        "report",
        "storage",
        "study",
    ]
    for name in [*batch_jobs, "enrichment", "forecasts", "readings", "Experiment"]:
        mock_job = mock.create_autospec(getattr(cli, name))
        mock_jobs.attach_mock(mock_job, name)
        monkeypatch.setattr(cli, name, mock_job)
    required_args = (
        ["--delivery", "first"] if "--delivery" in cli.COMMANDS[command].options else []
    )
    run(spark, store, command, test_data / "sf0.001", *required_args)
    store_args = [
        arg
        for call in mock_jobs.mock_calls
        for arg in call.args
        if isinstance(arg, Store)
    ]
    assert [arg.location for arg in store_args] == [store.location]


def test_query_command_writes_named_query_result(spark, store, data_dir, capsys):
    output_store = run(spark, store, "query", data_dir, "forecast_metrics_by_station")
    expected = run_sql(build_statement("forecast_metrics_by_station"), data_dir)
    assert_same_rows(output_store.read("forecast_metrics_by_station"), expected)
    assert (
        output_store.folders("forecast_metrics_by_station")[0]
        in capsys.readouterr().out
    )
