"""Transactional store that keeps job output consistent across interruptions, retries and reruns.

Data is written to new folders, and a small versioned manifest then records each table's folders
along with the job's progress. Until the manifest is committed, readers see the previous snapshot of all
tables. Nothing is overwritten or deleted; ``superseded_folders`` lists what a retention job may remove.
A store supports only one writer at a time.

    <location>/_commits/0000000002.json
    <location>/<table>/write=<id>/[<column>=<value>/]part-*
    <location>/<published table>/part-*.csv
"""

from __future__ import annotations

import bisect
import contextlib
import copy
import functools
import itertools
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, concat, concat_ws, lit
from pyspark.sql.types import StructType

from motecast.concurrency import run_concurrently
from motecast.scratch import create_local_table
from motecast.sources.delimited import csv_reader, csv_writer
from motecast.sources.filesystem import Folder

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Staging area for published tables, which also retains their previous versions.
_VERSIONS_FOLDER = "_editions"
# Number of appended folders in the same tier that are compacted into one.
_MERGED_AT_ONCE = 8
# Maximum number of partition files that a task writes concurrently.
_OPEN_FILES = 32
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_log = logging.getLogger(__name__)


class Store:
    """The tables at one output location, as of the latest commit."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self._manifest = {"version": 0, "settings": {}, "progress": {}, "tables": {}}
        if version := _find_latest_version(self._folder):
            self._manifest = json.loads(self._folder.read_text(_manifest_name(version)))

    @property
    def location(self) -> str:
        """The fully qualified URI of the store's root folder."""
        return self._folder.uri

    @property
    def progress(self) -> Mapping[str, object]:
        """The job progress recorded by all commits so far."""
        return self._manifest["progress"]

    @property
    def tables(self) -> list[str]:
        """The names of the stored tables."""
        return sorted(self._manifest["tables"])

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of a table, unaffected by later commits."""
        if table not in self.tables:
            raise KeyError(
                f"{self.location} holds {self.tables}, but no table {table!r}."
            )
        return _load_table(
            self.spark, f"{self.location}/{table}", self._manifest["tables"][table]
        )

    def get(self, table: str) -> DataFrame | None:
        """Return a table, or None if it has not been written yet."""
        return self.read(table) if table in self.tables else None

    def get_partitions(self, table: str, partitions_df: DataFrame) -> DataFrame | None:
        """Read only the partitions listed in ``partitions_df``, a DataFrame of partition column values."""
        if table not in self.tables:
            return None
        partition_path = concat_ws(
            "/",
            *(concat(lit(f"{column}="), column) for column in partitions_df.columns),
        )
        requested_paths = set(partitions_df.agg(collect_set(partition_path)).first()[0])
        entry = self._manifest["tables"][table]
        folders = [
            folder
            for folder in entry["folders"]
            if folder.partition("/")[2] in requested_paths
        ]
        return _load_table(
            self.spark, f"{self.location}/{table}", {**entry, "folders": folders}
        )

    def folders(self, table: str) -> list[str]:
        """Return a table's current data folders, for tools that read the files directly."""
        return [
            f"{self.location}/{table}/{name}".rstrip("/")
            for name in self._manifest["tables"][table]["folders"]
        ]

    def publish_csv(self, table: str, rows: DataFrame) -> None:
        """Replace the folder ``<location>/<table>`` with ``rows`` as CSV, for tools that do not read the manifest.

        The files are staged and then swapped in; the previous version becomes a superseded folder.
        """
        staging_path = f"{_VERSIONS_FOLDER}/{table}-{uuid.uuid4().hex}"
        csv_writer(rows).save(f"{self.location}/{staging_path}")
        with self.commit() as commit:
            if self._folder.count(table):
                self._folder.move(table, f"{staging_path}-before")
            self._folder.move(staging_path, table)
            commit.record(table, _build_manifest_entry(rows, [""], csv=True), kept=[])

    def superseded_folders(self) -> list[str]:
        """Return the unreferenced folders left by replaced partitions and aborted writes."""
        referenced = {
            f"{table}/{name}"
            for table, entry in self._manifest["tables"].items()
            for name in entry["folders"]
        }

        def find_unreferenced(pattern: str) -> Iterator[str]:
            for name in self._folder.glob(pattern):
                if any(folder.startswith(f"{name}/") for folder in referenced):
                    yield from find_unreferenced(f"{name}/*=*")
                elif name not in referenced:
                    yield f"{self.location}/{name}"

        return [
            *find_unreferenced("*/write=*"),
            *find_unreferenced(f"{_VERSIONS_FOLDER}/*"),
        ]

    def fix_setting(self, name: str, value: str) -> None:
        """Pin a setting with the next commit, or raise if the store was written with a different value."""
        stored_value = self._manifest["settings"].setdefault(name, value)
        if stored_value != value:
            raise ValueError(
                f"{self.location} was written with {name} {stored_value}, not {value}; use a new location."
            )

    @contextlib.contextmanager
    def commit(self, progress: Mapping[str, object] | None = None) -> Iterator[Commit]:
        """Atomically commit the block's writes and ``progress``; commit nothing if the block raises."""
        manifest = copy.deepcopy(self._manifest)
        yield Commit(self.spark, self._folder, manifest["tables"])
        manifest["version"] += 1
        manifest["progress"].update(progress or {})
        self._folder.create_text(
            _manifest_name(manifest["version"]), json.dumps(manifest)
        )
        self._manifest = manifest
        _log.info("Committed version %d of %s", manifest["version"], self.location)


class Commit:
    """The write operations of one commit. Returned DataFrames read the written rows back from storage."""

    def __init__(self, spark: SparkSession, folder: Folder, tables: dict) -> None:
        self._spark = spark
        self._folder = folder
        self._tables = tables

    def drop(self, *tables: str) -> None:
        """Remove tables from the manifest; their files become superseded."""
        for table in tables:
            self._tables.pop(table, None)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``."""
        self.drop(table)
        return self.append(table, rows)

    def replace_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and overwrite several independent tables concurrently."""

        def build_and_replace(table: str) -> DataFrame:
            return self.replace(table, builders[table]())

        actions = (functools.partial(build_and_replace, table) for table in builders)
        return dict(zip(builders, run_concurrently(self._spark, actions)))

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        csv: bool = False,
    ) -> DataFrame:
        """Append ``rows`` to a table, as Parquet or CSV."""
        return self._add(
            table, self._write(table, rows, partition_by, csv), partition_by
        )

    def append_or_set_aside(
        self,
        table: str,
        quarantine_table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        most_partitions: int | None = None,
    ) -> None:
        """Append ``rows`` to a table, routing those with a null first partition column to ``quarantine_table``.

        Both are written in one pass; the null partition's folder is then moved to the quarantine table.
        If the upper bound ``most_partitions`` is below the concurrent writer limit, the shuffle and sort are skipped.
        """
        if most_partitions is not None and most_partitions < _OPEN_FILES:
            with _with_concurrent_writers(rows) as isolated_df:
                new_entry = self._write(
                    table, isolated_df, partition_by, csv=False, gather=False
                )
        else:
            new_entry = self._write(table, rows, partition_by, csv=False)
        [folder] = new_entry["folders"]
        null_partition = f"{table}/{folder}/{partition_by[0]}={_NULL_PARTITION}"
        has_null_partition = bool(self._folder.glob(null_partition))
        if has_null_partition:
            self._folder.move(null_partition, f"{quarantine_table}/{folder}")
        quarantine_entry = _build_manifest_entry(
            rows.drop(*partition_by), [folder] if has_null_partition else [], csv=False
        )
        self._add(table, new_entry, partition_by)
        self._add(quarantine_table, quarantine_entry, partition_by=())

    def replace_partitions(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows``, leaving other partitions' files in place."""
        if any("/" not in name for name in self._folders_of(table)):
            raise ValueError(f"Table {table!r} was not written partition by partition.")
        new_entry = self._write(table, rows, partition_by, csv=False)
        pattern = "/".join(
            [*new_entry["folders"], *(f"{column}=*" for column in partition_by)]
        )
        new_entry["folders"] = Folder(
            rows.sparkSession, f"{self._folder.uri}/{table}"
        ).glob(pattern)
        replaced_partitions = {name.split("/", 1)[1] for name in new_entry["folders"]}
        retained_folders = [
            name
            for name in self._folders_of(table)
            if name.split("/", 1)[1] not in replaced_partitions
        ]
        return self.record(table, new_entry, retained_folders)

    def record(self, table: str, new_entry: dict, kept: list[str]) -> DataFrame:
        """Register a table in the manifest with the ``kept`` folders plus those in ``new_entry``."""
        self._tables[table] = {**new_entry, "folders": kept + new_entry["folders"]}
        return _load_table(self._spark, f"{self._folder.uri}/{table}", new_entry)

    def _add(
        self, table: str, new_entry: dict, partition_by: Sequence[str]
    ) -> DataFrame:
        """Append folders with tiered compaction: every 8 folders in a tier merge into one in the next tier.

        After n appends a table has at most about 7 * log8(n) folders, and no row is rewritten more than log8(n) times.
        """
        n_appends = self._tables.get(table, {}).get("appends", 0) + len(
            new_entry["folders"]
        )
        appended_df = self.record(
            table, {**new_entry, "appends": n_appends}, self._folders_of(table)
        )
        n_to_compact = 1
        while new_entry["folders"] and n_appends % _MERGED_AT_ONCE == 0:
            n_appends = n_appends // _MERGED_AT_ONCE
            n_to_compact = n_to_compact + _MERGED_AT_ONCE - 1
        if n_to_compact > 1:
            entry = self._tables[table]
            recent_df = _load_table(
                self._spark,
                f"{self._folder.uri}/{table}",
                {**entry, "folders": entry["folders"][-n_to_compact:]},
            )
            entry["folders"][-n_to_compact:] = self._write(
                table, recent_df, partition_by, entry["csv"]
            )["folders"]
        return appended_df

    def _folders_of(self, table: str) -> list[str]:
        return self._tables[table]["folders"] if table in self._tables else []

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        csv: bool,
        gather: bool = True,
    ) -> dict:
        folder = f"write=w{uuid.uuid4().hex}"
        if partition_by and gather:
            # Rebalance to write few files per partition while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", *partition_by)
        writer = csv_writer(rows) if csv else rows.write.format("parquet")
        writer.partitionBy(*partition_by).save(f"{self._folder.uri}/{table}/{folder}")
        return _build_manifest_entry(rows, [folder], csv)


@contextlib.contextmanager
def _with_concurrent_writers(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` in an isolated session with concurrent file writers, so other threads' writes are unaffected."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        _OPEN_FILES_SETTING: str(_OPEN_FILES),
    }.items():
        if isolated_session.conf.get(name, None) != value:
            isolated_session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _manifest_name(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest manifest version by binary search, avoiding a full listing. Versions are contiguous from 1."""

    def is_missing(version: int) -> bool:
        return not folder.count(_manifest_name(version))

    upper_bound = next(
        2**exponent for exponent in itertools.count() if is_missing(2**exponent)
    )
    return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)


def _build_manifest_entry(rows: DataFrame, folders: list[str], csv: bool) -> dict:
    """Build a table's manifest entry: its format, schema and data folders."""
    return {
        "csv": csv,
        "schema": rows.schema.toNullable().jsonValue(),
        "folders": folders,
    }


def _load_table(spark: SparkSession, base_path: str, entry: Mapping) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    if not entry["folders"]:
        return create_local_table(spark, [], schema.toDDL())
    reader = (
        csv_reader(spark, schema)
        if entry["csv"]
        else spark.read.format("parquet").schema(schema)
    )
    return reader.load(
        [f"{base_path}/{name}" for name in entry["folders"]], basePath=base_path
    ).select(*schema.names)
