"""Check file loaders and approximate queries (no SQL equivalent) against brute-force results on the sample tables."""

import collections
import csv
import gzip
import io
import zipfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from motecast.domain import DEPARTMENTS
from motecast.queries import descriptive, landing, sources
from motecast.queries.statements import build_statement
from motecast.sources.landed import lower_header, normalise_header
from motecast.sources.tables import table_path
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.01")


def read_files_under(data_dir, prefix, suffix):
    files = pq.read_table(table_path(data_dir, "landed_files")).to_pylist()
    return {
        f["path"]: f["content"]
        for f in files
        if f["path"].startswith(prefix) and f["path"].endswith(suffix)
    }


def parse_csv_records(content, normalise_name):
    """Read a whole CSV file into dictionaries; a file that names a column twice has none."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    reader = csv.reader(
        io.StringIO(text, newline=""),
        delimiter=";" if ";" in text.partition("\n")[0] else ",",
    )
    columns = [normalise_name(raw) for raw in next(reader, [])]
    if len(set(columns)) < len(columns):
        return []
    return [
        {name: field for name, field in zip(columns, row) if field}
        for row in reader
        if row
    ]


def assert_same_rows_unordered(df, columns, expected):
    assert expected
    assert collections.Counter(
        collect_sorted_tuples(df, *columns)
    ) == collections.Counter(expected)


def test_measurement_files_and_exports_match_reference_parser(spark, data_dir):
    expected = [
        (path, record.get("code_site"), record.get("nom_site"))
        for path, content in read_files_under(data_dir, "air/", ".csv").items()
        if b"valeur brute" in content.partition(b"\n")[0].lower()
        for record in parse_csv_records(content, normalise_header)
    ]
    assert_same_rows_unordered(
        landing.load_measurement_files(spark, data_dir),
        ["path", "code_station", "nom_station"],
        expected,
    )
    for export in landing.collect_measurement_exports(spark, data_dir).collect():
        codes = [code for path, code, _ in expected if path == export.path]
        regional_codes = [code for code in codes if code and code.startswith("FR04")]
        assert (export.rows_read, export.rows_stored, export.stations) == (
            len(codes),
            len(regional_codes),
            len(set(regional_codes)),
        )


def test_weather_files_match_reference_parser(spark, data_dir):
    expected = []
    for path, content in read_files_under(data_dir, "weather/", ".csv.gz").items():
        try:
            decompressed = gzip.decompress(content)
        except (OSError, EOFError):
            continue
        expected += [
            (path, row.get("num_poste"), row.get("nom_usuel"))
            for row in parse_csv_records(decompressed, lower_header)
        ]
    columns = ["path", "code_station_meteo", "nom_station_meteo"]
    assert_same_rows_unordered(
        landing.load_weather_files(spark, data_dir), columns, expected
    )


def test_register_archives_match_reference_parser(spark, data_dir):
    def read_regional_records(archive, member):
        rows = parse_csv_records(archive.read(member), lower_header)
        return [
            row
            for row in rows
            if row.get("code_departement", "").strip(" ") in DEPARTMENTS
        ]

    expected = []
    for path, content in read_files_under(data_dir, "register/", ".zip").items():
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            folder = max(name[: name.find("/") + 1] for name in archive.namelist())
            emissions, sites = (
                read_regional_records(archive, f"{folder}{name}.csv")
                for name in ("emissions", "etablissements")
            )
        except (zipfile.BadZipFile, KeyError):
            continue
        has_medium = (
            b"milieu"
            in archive.read(f"{folder}emissions.csv").partition(b"\n")[0].lower()
        )
        for row in emissions:
            if "2021" <= path[-8:-4] <= "2024" and (
                not has_medium or "AIR" in row.get("milieu", "").upper()
            ):
                plant_id = row.get("identifiant")
                matches = [
                    site
                    for site in sites
                    if plant_id and site.get("identifiant") == plant_id
                ] or [{}]
                expected += [
                    (path, plant_id, row.get("polluant"), site.get("code_epsg"))
                    for site in matches
                ]
    columns = ["path", "identifiant", "polluant", "code_epsg"]
    assert_same_rows_unordered(
        landing.collect_emission_archives(spark, data_dir), columns, expected
    )


def test_approx_spearman_matrix_is_within_tolerance(spark, data_dir):
    exact = run_sql(build_statement("spearman_matrix"), data_dir)
    assert_same_rows(
        descriptive.approx_spearman_matrix(spark, data_dir), exact, tolerance=0.005
    )


def test_approx_station_quartiles_are_within_tolerance(spark, data_dir):
    readings = (
        run_sql(build_statement("clean_readings"), data_dir)
        .to_pandas()
        .dropna(subset="pm25_brute")
    )
    values_by_station = dict(list(readings.groupby("code_station").pm25_brute))
    for (
        station,
        n,
        min_value,
        *quartiles,
        max_value,
    ) in sources.approx_station_quartiles(spark, data_dir).collect():
        values = values_by_station.pop(station)
        assert (n, min_value, max_value) == (len(values), values.min(), values.max())
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (probability + 0.01) * n + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * n - 1
    assert not values_by_station


def test_approx_monthly_coverage_is_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT count(*), count(DISTINCT code_station), count(DISTINCT (code_station, hour_start))
        FROM ({build_statement("measured_readings")})
        GROUP BY date_trunc('month', hour_start) ORDER BY min(hour_start)"""
    estimates = [
        counts
        for _, *counts in collect_sorted_tuples(
            sources.approx_monthly_coverage(spark, data_dir)
        )
    ]
    np.testing.assert_allclose(
        estimates, run_sql(exact_sql, data_dir).to_pandas(), rtol=0.05
    )
