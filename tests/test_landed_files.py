"""Tests for ingesting and loading landed files. All files, including the corrupt ones, are synthetic."""

import csv
import gzip
import io
import json
import random
from datetime import date, datetime

import pytest

from motecast.jobs import collection
from motecast.plans import files as landing
from motecast.sources.landed import CsvLayout, ParsedFiles, normalise_header
from motecast.sources.loose import list_files
from motecast.sources.store import Commit, Store
from tests.builders import (
    create_input_df,
    landed_files,
    settings,
    stopped_at,
    collect_sorted_tuples,
    write_files,
    build_zip_archive,
)
from tests.plans import executed

NOON = datetime(2024, 1, 2, 12)
READINGS_CSV_HEADER = "Date de début;code site;nom site;valeur brute\n"
EMISSIONS_CSV_HEADER = "identifiant;code_departement;milieu;polluant;quantite\n"
SITES_CSV = "identifiant;code_departement;coordonnees_x;coordonnees_y;code_epsg\nA;75;2.3;48.8;4326\n"


def export_path(batch_name):
    return f"air/{batch_name}/pm25_20240101_20240331.csv"


@pytest.mark.parametrize(
    ("raw", "name"),
    [
        ("Date de début", "date_de_debut"),
        (' "TYPE D\'IMPLANTATION" ', "type_d_implantation"),
        ("µg/m³", "g/m3"),
    ],
)
def test_normalise_header(raw, name):
    assert normalise_header(raw) == name


def test_measurement_files_load_across_csv_dialects_and_encodings(spark, store):
    line = "2024/01/02 12:00:00;FR04A;Écoles;-1,5"
    reordered_header = " VALEUR BRUTE ,extra,nom site,code site,Date de début\n"
    valid_files = {
        "air/plain.csv": READINGS_CSV_HEADER + line,
        "air/latin.csv": (READINGS_CSV_HEADER + line).encode("latin-1"),
        "air/marked.csv": f"\ufeff{READINGS_CSV_HEADER}\n{line};surplus\n\n".replace(
            "\n", "\r\n"
        ),
        "air/commas.csv": reordered_header
        + '"-1,5",x,Écoles,FR04A,2024-01-02 12:00:00',
    }
    edge_case_files = {
        "air/odd.csv": READINGS_CSV_HEADER + 'n/d;;"a;""b""\nc";nan\n;FR04B\n',
        "air/twice.csv": "Code site;" + READINGS_CSV_HEADER + line,
        "air/page.csv": "<html>\n503",
        "air/empty.csv": "",
        "air/_DONE": "",
        "airing/note.csv": READINGS_CSV_HEADER + line,
    }
    collection.load_measurement_files(
        landed_files(spark, valid_files | edge_case_files), store
    )
    loaded_rows = collect_sorted_tuples(
        store.read("measurements"),
        "path",
        "datetime_debut",
        "code_station",
        "nom_station",
        "pm25_brute",
    )
    expected_valid = [
        (path, NOON, "FR04A", "Écoles", -1.5) for path in sorted(valid_files)
    ]
    expected_ragged = [(None, None, 'a;"b"\nc', None), (None, "FR04B", None, None)]
    assert [row for row in loaded_rows if row[0] in valid_files] == expected_valid
    assert [
        row[1:] for row in loaded_rows if row[0] not in valid_files
    ] == expected_ragged
    assert dict(collect_sorted_tuples(store.read("rejected"))) == {
        "air/empty.csv": "lacks the columns code_site, date_de_debut, valeur_brute",
        "air/page.csv": "lacks the columns code_site, date_de_debut, valeur_brute",
        "air/twice.csv": "names a column twice",
    }


def test_truncated_weather_file_loads_no_rows(spark, store):
    header = b" NUM_POSTE;AAAAMMJJHH;T;QT;FF\n"
    line = b"007;2024010212;-125;1;2,5\n"
    files = {
        "weather/members.csv.gz": gzip.compress(header + line) + gzip.compress(line),
        "weather/short.csv.gz": gzip.compress(header + line * 100_000)[:-20],
        "weather/page.csv.gz": "<html>",
        "weather/twice.csv.gz": gzip.compress(b"t;" + header + line),
    }
    collection.load_weather_files(landed_files(spark, files), store)
    columns = (
        "code_station_meteo",
        "datetime_meteo",
        "temperature_c",
        "vent_vitesse_ms",
        "pluie_mm",
    )
    assert (
        collect_sorted_tuples(store.read("weather"), *columns)
        == [("007", NOON, -12.5, None, None)] * 2
    )
    assert {path for path, _ in collect_sorted_tuples(store.read("rejected"))} == set(
        files
    ) - {"weather/members.csv.gz"}


def test_header_audit_counts_files_not_fields(spark):
    files = {
        "air/twice.csv": "Zas;;zas ;Zas\n",
        "air/marked.csv": '\ufeff"Été",Zas',
        "air/quoted.csv": '"Été",Zas\n1',
        "air/empty.csv": "",
    }
    assert collect_sorted_tuples(landing.header_audit(landed_files(spark, files))) == [
        ("Zas", "zas", 3, 1, 4, 1),
        ("zas ", "zas", 1, 3, 3, 1),
        ("Été", "ete", 2, 1, 1, 0),
    ]


def test_exports_are_ingested_exactly_once_after_crash_and_rerun(spark, store):
    initial_files = {
        export_path("a"): READINGS_CSV_HEADER
        + "n/d;FR04A;;1,5\nn/d;FR04A;;1,5\nn/d; FR04B\nn/d;FR05C\n"
    }
    all_files = initial_files | {
        export_path("b"): READINGS_CSV_HEADER + "n/d;FR04B;;2\n",
        export_path("c"): READINGS_CSV_HEADER + "n/d;FR05C\n",
        export_path("d"): "<html>",
        "air/e/pm25_20240230_20240331.csv": READINGS_CSV_HEADER + "n/d;FR04E\n",
    }
    collection.collect_measurement_exports(landed_files(spark, initial_files), store)
    with stopped_at(Commit, "replace"):
        collection.collect_measurement_exports(landed_files(spark, all_files), store)
    for _ in range(2):
        reopened_store = Store(spark, store.location)
        collection.collect_measurement_exports(
            landed_files(spark, all_files), reopened_store
        )
        stored_rows = collect_sorted_tuples(
            reopened_store.read("measurements"), "code_site", "valeur_brute"
        )
        assert stored_rows == [("FR04A", "1,5"), ("FR04A", "1,5"), ("FR04B", "2")]
        assert collect_sorted_tuples(
            reopened_store.read("exports").drop("problem")
        ) == [
            (export_path("a"), date(2024, 1, 1), "stored", 4, 2, 1),
            (export_path("b"), date(2024, 1, 1), "stored", 1, 1, 1),
            (export_path("c"), date(2024, 1, 1), "empty", 1, 0, 0),
            (export_path("d"), date(2024, 1, 1), "rejected", 0, 0, 0),
        ]


def test_archives_are_extracted_once_and_failures_are_recorded(spark, store):
    emissions_csv = (
        EMISSIONS_CSV_HEADER
        + "A; 75;Plein air;PM10;< seuil\nB;75;AIR;NOx;-2\nA;75;Eau;Zn;1\nA;13;Air;PM10;1\n"
    )
    files = {
        "register/x/2021.zip": build_zip_archive(
            {
                "2021/emissions.csv": emissions_csv,
                "2021/etablissements.csv": SITES_CSV,
                "emissions.csv": EMISSIONS_CSV_HEADER,
            }
        ),
        "register/x/2022.zip": build_zip_archive(
            {
                "emissions.csv": "Identifiant ;code_departement;quantite;polluant\nA;75;3;PM10\n",
                "etablissements.csv": SITES_CSV + "A;75;2,4;48.9;\n",
            }
        ),
        "register/x/2023.zip": build_zip_archive(
            {"2023/emissions.csv": emissions_csv, "etablissements.csv": SITES_CSV}
        ),
        "register/x/2024.zip": "<html>",
        "register/x/2020.zip": build_zip_archive(
            {"emissions.csv": emissions_csv, "etablissements.csv": SITES_CSV}
        ),
    }
    for contents in (files, dict.fromkeys(files, "spoilt since")):
        collection.collect_emission_archives(landed_files(spark, contents), store)
        assert collect_sorted_tuples(store.read("register").drop("path")) == [
            (2021, "A", "Plein air", "PM10", None, 2.3, 48.8, "4326"),
            (2021, "B", "AIR", "NOx", -2.0, None, None, None),
            (2022, "A", None, "PM10", 3.0, None, 48.9, None),
            (2022, "A", None, "PM10", 3.0, 2.3, 48.8, "4326"),
        ]
        assert collect_sorted_tuples(store.read("archives").dropna(), "path") == [
            ("register/x/2023.zip",),
            ("register/x/2024.zip",),
        ]
        assert spark.read.csv(f"{store.location}/register", header=True).count() == 4


def test_ingestion_raises_if_all_archives_fail(spark, store):
    with pytest.raises(collection.NothingCollectedError):
        collection.collect_emission_archives(
            landed_files(spark, {"register/x/2024.zip": ""}), store
        )
    assert store.tables == ["archives", "unpacked"]


def test_history_file_with_one_invalid_timestamp_is_rejected(spark, store):
    header = "pm25_brute,datetime_debut,depasse_seuil_24h\n"
    files = {
        "processed/a.csv": header + "1.5,2024-01-02 12:00:00,1.0\n2,,0.5\n",
        "processed/b.csv": header
        + "3,2024-01-02 12:00:00,0\n4,2024/01/02 12:00:00,0\n",
        "processed/c.csv": header,
        "processed/d.csv": "",
    }
    collection.load_history_files(landed_files(spark, files), store)
    assert [row[1:] for row in collect_sorted_tuples(store.read("files"))] == [
        ("ok", 2, 3, NOON, NOON),
        ("bad_time", None, None, None, None),
        ("ok", 0, 3, None, None),
        ("missing_column", None, None, None, None),
    ]
    assert collect_sorted_tuples(
        store.read("history"), "pm25_brute", "depasse_seuil_24h"
    ) == [(1.5, 1), (2.0, None)]


def test_weather_catalogue_tolerates_malformed_pages_and_entries(spark, store):
    resource = {"title": "HOR_75 2024", "url": "first"}
    duplicate_resource = resource | {"url": "again", "format": None}
    valid_body = json.dumps({"resources": [{"title": "H_91_2021.csv.gz"}]})
    bodies = [
        json.dumps(
            {
                "resources": [
                    None,
                    7,
                    {"title": "HOR_13_2024"},
                    resource,
                    duplicate_resource,
                ]
            }
        ),
        valid_body,
        None,
        valid_body[:-1],
        valid_body + " trailing",
        valid_body.replace('"', "'"),
        f"[{valid_body}]",
        '{"resources": {"title": "HOR_75 2024"}}',
    ]
    pages_df = create_input_df(
        spark,
        "weather_catalog",
        ({"page_id": n, "body": body} for n, body in enumerate(bodies)),
    )
    collection.collect_weather_resources(
        pages_df, landed_files(spark, {"weather/H_91_2021.csv.gz": ""}), store
    )
    assert collect_sorted_tuples(store.read("resources")) == [
        ("HOR_75_2024.csv.gz", "first", 2, "fetch"),
        ("H_91_2021.csv.gz", "", 1, "skip"),
    ]
    assert collect_sorted_tuples(store.read("to_fetch")) == [
        ("HOR_75_2024.csv.gz", "first")
    ]
    assert collect_sorted_tuples(store.read("unreadable_pages"), "page_id") == [
        (n,) for n in range(2, len(bodies))
    ]


def test_landing_directory_is_read_as_landed_files_table(spark, tmp_path):
    (tmp_path / "air" / "lot é").mkdir(parents=True)
    (tmp_path / "air" / "lot é" / "a.csv").write_text("12345")
    files_df = list_files(spark, str(tmp_path))
    assert collect_sorted_tuples(landing.inventory(files_df)) == [
        ("air/lot é/a.csv", "air", "a.csv", 5, 5e-6, 1)
    ]
    assert collect_sorted_tuples(
        landing.collection_summary(files_df), "source", "files", "ok"
    ) == [
        ("air", 1, True),
        ("register", 0, False),
        ("weather", 0, False),
    ]


def test_raw_rows_are_numbered_by_path_and_position(spark):
    files_df = landed_files(
        spark,
        {
            "air/b.csv": READINGS_CSV_HEADER + ";c\n;d\n",
            "air/a.csv": READINGS_CSV_HEADER + ";a\n\n;b\n",
        },
    )
    raw_df = landing.to_raw_table(
        ParsedFiles(files_df, landing.MEASUREMENT_LAYOUT), "air_readings"
    )
    assert raw_df.dtypes == create_input_df(spark, "air_readings", []).dtypes
    assert [
        code for _, code in collect_sorted_tuples(raw_df, "line_id", "code_site")
    ] == list("abcd")


def test_directory_input_matches_table_input_with_empty_and_hidden_files(
    spark, tmp_path
):
    export_csv = READINGS_CSV_HEADER + "n/d;FR04A;É;1\n"
    contents = {
        export_path("lot é [1] %20+"): export_csv.encode("latin-1"),
        export_path("_draft"): "\ufeff" + export_csv,
        export_path("broken lines"): export_csv + 'n/d;FR04B;"two\nlines";2',
        export_path("empty"): "",
        "air/.hidden.csv": export_csv,
        "air/_DONE": "done",
    }
    results = []
    for files_df in (
        landed_files(spark, contents),
        list_files(spark, write_files(tmp_path / "landing", contents)),
    ):
        ingestion_store, load_store = (
            Store(spark, str(tmp_path / f"{job}{len(results)}"))
            for job in ("collect", "load")
        )
        collection.collect_measurement_exports(files_df, ingestion_store)
        collection.load_measurement_files(files_df, load_store)
        tables = [
            landing.inventory(files_df),
            landing.collection_summary(files_df),
            ingestion_store.read("exports"),
        ]
        results.append(
            [
                collect_sorted_tuples(table)
                for table in [*tables, *map(load_store.read, load_store.tables)]
            ]
        )
    assert results[0] == results[1]
    assert [len(table) for table in results[1]] == [6, 3, 4, 5, 1]


def test_large_file_is_split_across_tasks_preserving_order_and_encoding(
    spark, tmp_path
):
    # Only the last line is invalid UTF-8, which identifies the file as Latin-1.
    names = [*(f"Ã© {i}" for i in range(30_000)), "é"]
    content = READINGS_CSV_HEADER + "".join(
        f'n/d;"FR04;A";{name};1\r\n' for name in names
    )
    files_df = list_files(
        spark, write_files(tmp_path, {"air/large.csv": content.encode("latin-1")})
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}), executed(
        spark
    ) as execution:
        parsed = ParsedFiles(files_df, landing.READING_LAYOUT)
    assert 0 < max(execution.rows_scanned("large.csv")) < len(names) / 2
    assert [
        name for _, name in collect_sorted_tuples(parsed.rows(), "record", "nom_site")
    ] == names
    assert collect_sorted_tuples(parsed.verdicts(), "problem", "n_rows") == [
        (None, len(names))
    ]


def test_parsing_matches_python_csv_module_for_regular_and_ragged_files(spark):
    rng = random.Random(0)
    fields = [
        "",
        "x",
        " é ",
        '""',
        '"a;b"',
        '"a""b"',
        'a"b',
        '"a"b',
        '"a\r\nb"',
        "NA",
        "\0",
        "\\",
    ]

    def generate_csv_body(field_counts):
        lines = (
            ";".join(rng.choices(fields, k=rng.choice(field_counts)))
            for _ in range(rng.randrange(6))
        )
        return "".join(
            line + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for line in lines
        ) + rng.choice(["", '1;"2'])

    bodies = {
        f"{i:03d}": generate_csv_body([2] if i % 2 else [1, 2, 3]) for i in range(300)
    }
    bodies["ragged late"] = "1;2\n" * 300_000 + "3\n"
    files_df = landed_files(
        spark, {path: f"a;b\n{text}" for path, text in bodies.items()}
    )
    assert collect_sorted_tuples(
        ParsedFiles(files_df, CsvLayout(["a", "b"], separators=";")).rows()
    ) == [
        (path, record_number, *(field or None for field in [*record, ""][:2]))
        for path, text in bodies.items()
        for record_number, record in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";")), 1
        )
    ]


@pytest.mark.parametrize(
    "job",
    [
        collection.collect_measurement_exports,
        collection.collect_emission_archives,
        collection.load_measurement_files,
        collection.load_weather_files,
        collection.load_history_files,
    ],
)
def test_job_scans_landed_files_once(spark, store, test_data, job):
    files_df = spark.read.parquet(str(test_data / "sf0.001" / "landed_files.parquet"))
    with executed(spark) as execution:
        job(files_df, store)
    assert sum(execution.rows_scanned("landed_files.parquet")) == files_df.count()
