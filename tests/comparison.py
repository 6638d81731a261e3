"""Helpers for comparing Spark results with DuckDB query results and with each other."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_duckdb_statement(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats have a tolerance for summation order."""
    actual, expected = (
        _sort_rows(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-12
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}, expected\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_close(
    actual: Sequence[float | None], expected: Sequence[float | None], tolerance: float
) -> None:
    """Assert that null positions match and non-null values agree within a relative tolerance."""
    assert [value is None for value in actual] == [value is None for value in expected]
    np.testing.assert_allclose(
        np.array(actual, dtype=float), np.array(expected, dtype=float), rtol=tolerance
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as sorted tuples, or as scalars for a single column. Nulls sort first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_parquet_mtimes(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``folder`` to its modification time."""
    paths = (path for path in Path(folder).rglob("*.parquet") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
