"""Numeric column helpers: finiteness checks, null-safe sums and linear interpolation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit


def is_finite(name: str) -> Column:
    """Check that a column is finite: false for NaN and infinities, null for null. Spark orders NaN above infinity."""
    return F.abs(name) < float("inf")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def interpolate(x: str, y: str, at: str) -> Column:
    """Build an aggregate that linearly interpolates ``y`` at ``x = at`` from the nearest rows on either side.

    The arguments are SQL expressions, and ``at`` must be constant within a group. Rows with a null
    ``x`` are ignored and nothing is extrapolated. The aggregation buffer is small and fixed in size.
    """
    below = f"IF({x} <= {at}, {x} - ({at}), NULL)"
    above = f"IF({x} >= {at}, {x} - ({at}), NULL)"
    y0 = f"max_by({y}, {below})"
    y1 = f"min_by({y}, {above})"
    return expr(
        f"{y0} + ({y1} - {y0}) * coalesce(try_divide(max({below}), max({below}) - min({above})), 0)"
    )
