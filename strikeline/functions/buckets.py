"""Term and moneyness buckets used as reporting dimensions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def term() -> Column:
    """Bucket days to expiry as ``short`` (under 30), ``middle`` (30 to 360) or ``long`` (otherwise)."""
    return expr(
        "CASE WHEN dte < 30 THEN 'short' WHEN dte <= 360 THEN 'middle' ELSE 'long' END"
    )


def moneyness() -> Column:
    """Bucket strikes as ``low``, ``near`` (within 5% of spot) or ``high``; ``unknown`` for invalid inputs."""
    ratio = expr(
        "CASE WHEN strike > 0 AND undly_price > 0 THEN try_divide(strike, undly_price) END"
    )
    return (
        when(ratio.isNull(), "unknown")
        .when(ratio < 0.95, "low")
        .when(ratio > 1.05, "high")
        .otherwise("near")
    )
