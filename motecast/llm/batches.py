"""Helpers for iterating over a task's Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Small enough for vectorised operations on a chunk to stay in the CPU cache.
MAX_CHUNK_BYTES = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 3 MB, unless the session already sets a limit.

    A task holds several copies of a batch outside the JVM heap, and batches of whole documents reach
    Spark's default of 64 MB. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "3m")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes of a string or binary column."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        yield from _split_batch_by_key(batch, [(np.cumsum(lengths) - lengths) // size])
    # Python workers are reused across tasks, and the pool would keep each at its peak memory usage.
    pa.default_memory_pool().release_unused()


def groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each group of consecutive rows with equal integer ``key_cols``, even if it spans batches."""
    buffer, current_key = [], None
    for batch in batches:
        for chunk in _split_batch_by_key(
            batch, [batch[name].to_numpy() for name in key_cols]
        ):
            key = [chunk[name][0].as_py() for name in key_cols]
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(chunk)
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    if batch.num_rows:
        boundaries = (
            np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)
