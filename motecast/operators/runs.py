"""Vectorized window computations on sorted Arrow batches.

Spark's window operator copies every row once per level of window functions, and re-aggregates a
sliding frame for every row. Here slices are repartitioned into tasks of bounded size; each task
sorts its partition once and then applies any number of steps to the column arrays.
"""

import functools
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from motecast.operators.slicing import SLICE, Slices

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000


class SortedRuns:
    """The ``columns`` of one partition, sorted so that each slice is a contiguous, ordered run of rows.

    ``earlier`` and ``later`` hold each row's number of preceding and following rows within its run.
    """

    def __init__(
        self, rows: pa.RecordBatch, keys: Sequence[str], order_cols: Sequence[str]
    ) -> None:
        key_codes = {
            name: pc.dictionary_encode(rows[name], null_encoding="encode").indices
            for name in keys
        }
        sort_keys = pa.record_batch(
            key_codes | {name: rows[name] for name in order_cols}
        )
        sort_indices = pc.sort_indices(
            sort_keys,
            [(name, "ascending") for name in (*keys, *order_cols)],
            null_placement="at_start",
        )
        self.columns = dict(zip(rows.schema.names, rows.take(sort_indices).columns))
        key_changed = np.any(
            [
                np.diff(codes.take(sort_indices).to_numpy()) != 0
                for codes in key_codes.values()
            ],
            axis=0,
        )
        run_bounds = np.concatenate(
            [[0], np.flatnonzero(key_changed) + 1, [rows.num_rows]]
        )
        self.numbers = np.arange(rows.num_rows)
        self.earlier = self.numbers - np.repeat(run_bounds[:-1], np.diff(run_bounds))
        self.later = np.repeat(run_bounds[1:], np.diff(run_bounds)) - self.numbers - 1

    def values(
        self, column: str, fill_value: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a column as doubles, with nulls replaced by ``fill_value``, and its validity mask."""
        values = self.columns[column].cast(pa.float64(), safe=False)
        return values.fill_null(
            fill_value
        ).to_numpy().copy(), values.is_valid().to_numpy(zero_copy_only=False)

    def shifted(self, values: np.ndarray, offset: int, fill_value: float) -> np.ndarray:
        """Lag ``values`` by ``offset`` rows, or lead if negative, using ``fill_value`` outside a row's run."""
        in_bounds = self.earlier >= offset if offset >= 0 else self.later >= -offset
        return np.where(in_bounds, np.roll(values, offset), fill_value)

    def largest(
        self, values: np.ndarray, offsets: Iterable[int], fill_value: float
    ) -> np.ndarray:
        """Return the element-wise maximum of ``values`` shifted by each of ``offsets``."""
        return functools.reduce(
            np.maximum, (self.shifted(values, offset, fill_value) for offset in offsets)
        )


Step = Callable[[SortedRuns], pa.Array]


def compute_by_slice(
    rows: DataFrame, slices: Slices, steps: Mapping[str, tuple[Step, DataType]]
) -> DataFrame:
    """Compute one column per step, in order and with a single shuffle. Build ``slices`` with ``in_memory=True``."""
    overlapped_df = slices.overlap(rows)
    keys = [*slices.series.keys, SLICE]
    order_cols = [*slices.series.order, *slices.series.ids]
    fields = {field.name: field for field in overlapped_df.schema}
    schema = StructType(
        list(
            (
                fields
                | {name: StructField(name, dtype) for name, (_, dtype) in steps.items()}
            ).values()
        )
    )
    arrow_steps = [
        (name, step, to_arrow_type(dtype)) for name, (step, dtype) in steps.items()
    ]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if nonempty_batches := [batch for batch in batches if batch.num_rows]:
            runs = SortedRuns(pa.concat_batches(nonempty_batches), keys, order_cols)
            nonempty_batches.clear()
            for name, step, arrow_type in arrow_steps:
                runs.columns[name] = step(runs).cast(arrow_type)
            yield from pa.table(runs.columns).to_batches(_BATCH_ROWS)

    return slices.release(
        slices.spread(overlapped_df, *keys).mapInArrow(process_partition, schema)
    )
