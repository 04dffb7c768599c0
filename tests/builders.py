"""Builders for small test datasets. All stations, plants and values are synthetic."""

import contextlib
import io
import math
import random
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from motecast.sources.tables import SCHEMAS, column_types

START_TIME = datetime(2024, 3, 29)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextlib.contextmanager
def stopped_at(owner: object, step: str) -> Iterator[None]:
    """Simulate a crash by patching ``step`` on ``owner`` to raise, and assert that the block fails with that error."""
    with mock.patch.object(
        owner, step, side_effect=InterruptedError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def build_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in column_types(name).items()
        }
    )
    return pa.Table.from_pylist(list(records), schema)


def create_input_df(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    return spark.createDataFrame(build_arrow_table(name, records), SCHEMAS[name])


def append_input_file(data_dir: Path, name: str, records: Iterable[Mapping]) -> Path:
    """Append a Parquet part file to an input table and return its path."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(build_arrow_table(name, records), file_path)
    return file_path


def landed_files(spark: SparkSession, contents: Mapping[str, bytes | str]) -> DataFrame:
    """Create a ``landed_files`` DataFrame from a path-to-content mapping, encoding text as UTF-8."""
    encoded = {
        path: content.encode() if isinstance(content, str) else content
        for path, content in contents.items()
    }
    return create_input_df(
        spark,
        "landed_files",
        ({"path": path, "content": data} for path, data in encoded.items()),
    )


def write_files(directory: Path, contents: Mapping[str, bytes | str]) -> str:
    """Write a path-to-content mapping as files under ``directory``."""
    for path, content in contents.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def build_zip_archive(members: Mapping[str, bytes | str]) -> bytes:
    """Build a ZIP archive."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def at(hours: float) -> datetime:
    """Return ``START_TIME`` plus ``hours``. Hour 50 falls in the Europe/Paris daylight saving gap."""
    return START_TIME + timedelta(hours=hours)


def make_reading(
    line_id: int,
    station: str | None,
    hours: float | None,
    value: object,
    **overrides: object,
) -> dict:
    """Build a raw ``air_readings`` record."""
    return {
        "line_id": line_id,
        "code_site": station,
        "date_de_debut": "n/d" if hours is None else f"{at(hours):%Y/%m/%d %H:%M:%S}",
        "valeur_brute": None if value is None else str(value),
        **overrides,
    }


def simulate_pollution(hour: int, rng: random.Random) -> float:
    """Sample a noisy low-frequency sine wave, so that recent values are predictive of the next day."""
    return round(16 + 12 * math.sin(hour / 30) + rng.uniform(-3, 3), 2)


def make_edge_case_readings(hours: int = 200) -> list[dict]:
    """Build out-of-order readings with a skewed hour, gaps, duplicates, invalid values and missing coordinates."""
    rng = random.Random(1)
    station_coords = {
        "FR04A": (48.85, 2.35),
        "FR04B": (48.5, -0.01),
        "FR05C": (48.0, 179.99),
        "FR04D": (None, None),
    }
    rows = [("FR04A", 30, rng.randint(0, 40)) for _ in range(hours)] + [
        (None, 1, 5),
        ("FR04E", 3, "nan"),
    ]
    for station in station_coords:
        for hour in range(hours):
            value = rng.choices(
                [simulate_pollution(hour, rng), None, "-1", "12,5", "<2"],
                [90, 4, 2, 2, 2],
            )[0]
            num_copies = rng.choices([0, 1, 2], [3, 94, 3])[0]
            rows += [
                (
                    station,
                    None if hour == 7 else hour,
                    None if 100 <= hour < 130 else value,
                )
            ] * num_copies
    rng.shuffle(rows)
    return [
        make_reading(
            3 * index,
            station,
            hour,
            value,
            nom_site=f"Site {station}",
            type_d_implantation="Urbaine",
        )
        | dict(
            zip(("latitude", "longitude"), station_coords.get(station, (math.nan, 0.0)))
        )
        for index, (station, hour, value) in enumerate(rows)
    ]


def make_edge_case_weather(hours: int = 1100) -> list[dict]:
    """Build weather for two complete stations (one across the antimeridian) and a nearer one with no rain data."""
    rng = random.Random(2)
    station_coords = {"01": (48.7, 2.0), "02": (48.0, -179.99), "03": (48.85, 2.35)}
    observations = [
        (code, hour)
        for code in station_coords
        for hour in [*range(hours), 30, 31]
        if hour % 97 != 50
    ]
    return [
        {
            "line_id": line_id,
            "num_poste": code,
            "nom_usuel": f"Poste {code}",
            "lat": station_coords[code][0],
            "lon": station_coords[code][1],
            "aaaammjjhh": "2024023000" if hour == 9 else f"{at(hour):%Y%m%d%H}",
            "ff": math.nan if hour == 12 else rng.randint(0, 90) / 10,
            "dd": rng.randrange(0, 360, 10),
            "t": "n/d" if hour == 13 else str(rng.randint(-50, 250)),
            "u": rng.randint(30, 100),
            "rr1": None if code == "03" else rng.choice([0, 0, 0, 0.4]),
        }
        for line_id, (code, hour) in enumerate(observations)
    ]


def make_edge_case_register() -> tuple[list[dict], list[dict]]:
    """Build emissions and sites with a duplicate plant, projected coordinates, a missing site and a null ID."""
    positions = [
        ("P1", 2.36, 48.85),
        ("P1", 2.37, 48.85),
        ("P2", 651000.0, 6862000.0),
        ("P3", 0.01, 48.5),
    ]
    sites = [
        {
            "identifiant": plant_id,
            "annee": 2024,
            "code_departement": "75 ",
            "coordonnees_x": x,
            "coordonnees_y": y,
        }
        for plant_id, x, y in [*positions, (None, 2.35, 48.85)]
    ]
    releases = [
        ("P1", "PM10", "3"),
        ("P1", "Poussières", "< seuil"),
        ("P2", "pm10", "4"),
        ("P3", "PM10", "1,5"),
    ]
    emissions = [
        dict(
            zip(
                column_types("plant_emissions"),
                (plant_id, year, "75", "Air", pollutant, kg),
            )
        )
        for plant_id, pollutant, kg in [
            *releases,
            ("P4", "PM10", "-2"),
            (None, "PM10", "1"),
            ("P1", "NOx", "9"),
        ]
        for year in (2023, 2024)
    ]
    return emissions, sites


def make_edge_case_history(hours: int = 1200) -> list[dict]:
    """Build a labelled history for three stations, two sharing a name, with nulls, NaNs and invalid labels."""
    rng = random.Random(3)
    rows = []
    for station_index, (code, name) in enumerate(
        [("S1", 'Gare "Nord", quai 2'), ("S2", "Écoles "), ("S3", "Écoles ")]
    ):
        values = [
            simulate_pollution(hour + 50 * station_index, rng)
            for hour in range(hours + 24)
        ]
        for hour in range(hours):
            row = {
                "datetime_debut": at(hour),
                "code_station": code,
                "nom_station": name,
                "type_station": "Urbaine",
                "lat": 48.0 + station_index,
                "lon": 2.0,
                "pm25_brute": math.nan if hour % 211 == 0 else values[hour],
                "vent_vitesse_ms": rng.randint(0, 90) / 10,
                "vent_direction_deg": rng.randrange(0, 360, 10),
                "temperature_c": rng.randint(-50, 250) / 10,
                "humidite_pct": math.inf if hour == 300 else rng.randint(30, 100),
                "pluie_mm": rng.choice([0, 0, 0, 0.4]),
                "nb_installations_5km": 3,
                "depasse_seuil_24h": (
                    7 if hour == 400 else int(max(values[hour + 1 : hour + 25]) > 25)
                ),
            }
            if rng.random() < 0.03:
                row[rng.choice(list(row))] = None
            rows.append(row)
    rng.shuffle(rows)
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]


def make_edge_case_forecasts() -> list[dict]:
    """Build forecasts with null and invalid labels, a single-class station and a model that always predicts 0."""
    rng = random.Random(4)
    return [
        {
            "modele": model,
            "nom_station": station,
            "datetime_debut": rng.choice([at(0), at(100), at(900), None]),
            "y_true": 0 if station == "calme" else rng.choice([0, 0, 1, 1, None, 2]),
            "y_pred": 0 if model == "never" else rng.choice([0, 1, 1, None]),
        }
        for model in ("tree", "never")
        for station in ("a", "A", "calme", None)
        for _ in range(25)
    ]


def write_edge_case_tables(
    data_dir: Path, reading_hours: int = 200, history_hours: int = 300
) -> str:
    """Write the edge-case input tables to ``data_dir``."""
    emissions, sites = make_edge_case_register()
    append_input_file(data_dir, "air_readings", make_edge_case_readings(reading_hours))
    append_input_file(data_dir, "weather_hours", make_edge_case_weather())
    append_input_file(data_dir, "plant_emissions", emissions)
    append_input_file(data_dir, "plant_sites", sites)
    append_input_file(data_dir, "station_hours", make_edge_case_history(history_hours))
    append_input_file(data_dir, "forecast_log", make_edge_case_forecasts())
    return str(data_dir)
