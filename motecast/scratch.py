"""Intermediate results, materialized to the cluster's shared storage so that they survive executor loss."""

import atexit
import functools
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motecast.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()
_APP_SCRATCH_FOLDERS: dict[tuple[str, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``, or else the context's checkpoint directory.

    If neither is set, local mode falls back to a temporary folder; any other master raises.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return _create_temp_folder()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is cleaned up when the application exits."""
    with _SETUP_LOCK:
        cache_key = spark.sparkContext.applicationId, shared_folder(spark)
        if cache_key not in _APP_SCRATCH_FOLDERS:
            _APP_SCRATCH_FOLDERS[cache_key] = Folder(
                spark, shared_folder(spark)
            ).create_temporary_child("motecast")
    return f"{_APP_SCRATCH_FOLDERS[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, to avoid recomputation when a plan reuses them."""
    sc = rows.sparkSession.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the named numeric aggregates in the same pass."""
    # An ``Observation`` would make the session, and therefore MLlib's fitted regression models, unserializable.
    observed_df = rows.observe(
        "totals", *(column.alias(name) for name, column in aggregates.items())
    )
    materialized_df = materialize(observed_df)
    return materialized_df, json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("totals").json()
    )


def materialize_columns(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Prefer this for large tables whose readers benefit from column pruning."""
    location = scratch_location(rows.sparkSession, "table")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize_as_literal(summary_df: DataFrame) -> DataFrame:
    """Collect a summary of bounded size to the driver and embed it in later plans as a local relation."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via an Arrow table, which unlike a list needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@functools.cache
def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="motecast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()
