"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motecast.sources.filesystem import Folder

SCHEMAS = {
    "air_readings": """
        line_id bigint, date_de_debut string, date_de_fin string, organisme string,
        code_zas string, zas string, code_site string, nom_site string,
        type_d_implantation string, polluant string, type_d_influence string,
        reglementaire string, type_d_evaluation string, type_de_valeur string, valeur string,
        valeur_brute string, unite_de_mesure string, taux_de_saisie string,
        couverture_temporelle string, couverture_de_donnees string, code_qualite string,
        validite string, latitude double, longitude double""",
    "weather_hours": """
        line_id bigint, num_poste string, nom_usuel string, lat double, lon double, alti double,
        aaaammjjhh string, ff double, dd double, t string, u double, rr1 double, pres string""",
    "plant_sites": """
        identifiant string, annee int, code_departement string, coordonnees_x double,
        coordonnees_y double, code_epsg string""",
    "plant_emissions": """
        identifiant string, annee int, code_departement string, milieu string, polluant string,
        quantite string""",
    "station_hours": """
        row_id bigint, datetime_debut timestamp_ntz, code_station string, nom_station string,
        type_station string, lat double, lon double, pm25_brute double, vent_vitesse_ms double,
        vent_direction_deg double, temperature_c double, humidite_pct double, pluie_mm double,
        nb_installations_5km bigint, depasse_seuil_24h int""",
    "forecast_log": """
        modele string, code_station string, nom_station string, datetime_debut timestamp_ntz,
        y_true int, y_pred int""",
    "landed_files": "path string, content binary",
    "weather_catalog": "page_id bigint, body string",
}

# Source tables for the consolidated dataset.
RAW_SOURCES = ("air_readings", "weather_hours", "plant_emissions", "plant_sites")


def column_types(name: str) -> dict[str, str]:
    """Map each column of a table to its declared type, in schema order."""
    return dict(field.split() for field in SCHEMAS[name].split(","))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def compute_tables_fingerprint(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> str:
    """Return a digest that changes when a file in any of the given tables is added, removed or rewritten."""
    listings = [
        sorted(Folder(spark, table_path(data_dir, name)).files()) for name in names
    ]
    return hashlib.sha256(repr(listings).encode()).hexdigest()[:16]


def validate_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise if any of the given tables is missing or fails schema validation."""
    for name in names:
        validate_schema(spark.read.parquet(table_path(data_dir, name)).schema, name)


def validate_schema(schema: StructType, name: str) -> None:
    """Raise ``ValueError`` unless ``schema`` has every column of the named table with its declared type."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
        for column, expected_type in column_types(name).items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise ValueError(f"Table {name}: {'; '.join(errors)}.")
