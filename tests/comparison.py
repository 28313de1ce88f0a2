"""Helpers for running reference SQL in DuckDB and comparing the results with Spark's."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert left.column_names == right.column_names
    assert [_normalize_type(field.type) for field in left.schema] == [
        _normalize_type(field.type) for field in right.schema
    ]
    assert left.num_rows == right.num_rows
    left, right = _sort_table(left), _sort_table(right)
    for name in left.column_names:
        left_col = left[name]
        right_col = right[name].cast(left[name].type)
        if pa.types.is_floating(left_col.type):
            assert left_col.is_null().equals(
                right_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left_col.to_numpy(),
                right_col.to_numpy(),
                rtol=1e-8,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert left_col.equals(right_col), f"values differ in {name}"


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    return "string" if "string" in str(arrow_type) else str(arrow_type)


def _sort_table(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_cols
    }
    sort_keys |= {
        f"rounded {name}": pc.add(pc.round(table[name], 7), 0.0) for name in float_cols
    }
    sort_keys |= {name: table[name] for name in float_cols}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
