"""Adapters that turn NumPy routines into Spark functions over Arrow batches.

Filters on other columns pass these functions and reach the scan. A filter on the result would call the routine
a second time, so callers fence that one column with ``computed_once``.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, DoubleType


def apply_column_kernel(
    kernel: Callable[..., np.ndarray], *columns: Column, **settings
) -> Column:
    """Apply ``kernel`` to whole batches of numeric columns. Null goes in as NaN, and NaN comes out as null."""

    def run(*arrays: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            return pa.array(
                kernel(*map(_numbers, arrays), **settings), from_pandas=True
            )

    return _make_arrow_udf(run, kernel.__name__, DoubleType())(*columns)


def apply_array_kernel(
    kernel: Callable, points: Column, returns: str, **settings
) -> Column:
    """Apply ``kernel`` to each array of structs in ``points``, passing one NumPy array per struct field."""
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def run(lists: pa.Array) -> pa.Array:
        fields = [_numbers(field) for field in lists.values.flatten()]
        spans = pairwise(lists.offsets.to_pylist())
        with np.errstate(all="ignore"):
            results = [
                kernel(*(field[start:end] for field in fields), **settings)
                for start, end in spans
            ]
        return pa.array(results, arrow_type)

    return _make_arrow_udf(run, kernel.__name__, result_type)(points)


def _numbers(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def _make_arrow_udf(
    run: Callable, name: str, result_type: DataType
) -> Callable[..., Column]:
    run.__name__ = name
    return arrow_udf(run, result_type)
