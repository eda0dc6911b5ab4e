"""Helpers for comparing a job's output with its DuckDB reference query."""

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
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    table = pa.table(columns, table.column_names)
    sort_keys = pa.table(
        [pc.round(c, 5) if pa.types.is_floating(c.type) else c for c in table],
        table.column_names,
    )
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.take(
        pc.sort_indices(sort_keys, [(name, "ascending") for name in sort_columns])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        diff_idx = np.flatnonzero(
            ~equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )[:2]
        assert not len(
            diff_idx
        ), f"{name}: {actual.take(diff_idx).to_pylist()} instead of {expected.take(diff_idx).to_pylist()}"
