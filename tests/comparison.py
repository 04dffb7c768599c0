"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match; floating-point values may differ by ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name}: the nulls differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            differences = [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ]
            assert (
                not differences
            ), f"{name}: {len(differences)} values differ, such as {differences[:3]}"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors do not determine the row order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [
        (field.name, "ascending")
        for field in fields
        if not pa.types.is_nested(field.type)
    ]
    return table.take(pc.sort_indices(table, sort_keys))
