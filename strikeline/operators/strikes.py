"""Cross-strike operators for closing quotes. Each group holds the listed strikes of one expiry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct, when

from strikeline.keys import EXPIRY_KEY

_OPTION_TYPE_NAMES = {"C": "call", "P": "put"}


def pair_calls_and_puts(
    closing_quotes: DataFrame, from_both: Sequence[str], from_call: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per strike with a call and a put, with ``from_both`` as ``call_<name>`` and ``put_<name>``."""

    def get_value_for_type(opt_type: str, name: str) -> Column:
        return expr(f"max(IF(opt_type = '{opt_type}', {name}, NULL))")

    pairs_df = closing_quotes.groupBy(*EXPIRY_KEY, "strike").agg(
        count("*").alias("_sides"),
        *(
            get_value_for_type(opt_type, name).alias(f"{prefix}_{name}")
            for name in from_both
            for opt_type, prefix in _OPTION_TYPE_NAMES.items()
        ),
        *(get_value_for_type("C", name).alias(name) for name in from_call),
    )
    return pairs_df.filter("_sides = 2").drop("_sides")


def with_nearest_knots(
    df: DataFrame, keys: Sequence[str], x: str, y: str, is_knot: Column
) -> DataFrame:
    """Linearly interpolate at every row, using the ``is_knot`` rows of the same group as knots.

    Adds ``below`` and ``above``, the ``(x, y)`` of the nearest knots at or on either side of the row's ``x``,
    and ``on_curve``, the interpolated value. Each is null if a knot it needs is missing (no extrapolation).
    """
    knot = when(is_knot, struct(col(x).alias("x"), col(y).alias("y")))
    window = Window.partitionBy(*keys)
    bracketed_df = df.withColumns(
        {
            "below": F.max(knot).over(window.orderBy(x)),
            "above": F.min(knot).over(window.orderBy(desc(x))),
        }
    )
    weight = f"coalesce(try_divide({x} - below.x, above.x - below.x), 0)"
    return bracketed_df.withColumn(
        "on_curve", expr(f"below.y + (above.y - below.y) * {weight}")
    )


def with_total_variance(points: DataFrame) -> DataFrame:
    """Add log forward moneyness ``k`` and total variance ``total_var``, which are comparable across expiries."""
    return points.withColumns(
        {
            "k": expr("ln(strike / spot) - (rf_rate - div_rate) * (dte / 365)"),
            "total_var": expr("iv * iv * (dte / 365)"),
        }
    )
