"""Training rows stored as Arrow batches for repeated reads by Python tasks.

Spark serialises rows for Python value by value, which costs more than the computation in most passes.
Packed rows are converted once and stored as compressed Arrow batches that later passes read whole.
"""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from motecast.domain import FEATURES, LABEL
from motecast.operators.reshape import union_all
from motecast.scratch import materialize

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def keyed(rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Select the label and the features, with a hash of the ID columns as ``key``."""
    return rows.select(
        xxhash64(*ids).alias("key"),
        LABEL,
        *(col(name).cast("double") for name in FEATURES)
    )


class PackedRows:
    """The ``keyed`` rows as compressed Arrow batches, materialised on first access."""

    def __init__(self, rows: DataFrame, ids: Sequence[str]) -> None:
        self._rows, self._ids = rows, ids
        self._stored: DataFrame | None = None
        self._lock = threading.Lock()

    def stored(self) -> DataFrame:
        """Return the materialised DataFrame, with one serialised Arrow ``batch`` per row."""
        with self._lock:
            if self._stored is None:
                self._stored = materialize(
                    keyed(self._rows, self._ids).mapInArrow(_pack, "batch binary")
                )
            return self._stored


def map_packed(
    parts: Sequence[PackedRows], batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to the ``keyed`` rows of all parts with ``mapInArrow``."""
    return union_all(part.stored() for part in parts).mapInArrow(
        lambda batches: batch_fn(_unpack(batches)), schema
    )


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(
                payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )
