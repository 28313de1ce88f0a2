"""Risk aggregates over valued lots. All are plain sums, so even the largest book is pre-aggregated map-side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from strikeline.keys import BOOK_DAY_KEY
from strikeline.operators.rollup import roll_up

LADDER_TENOR_DAYS = (7, 30, 90, 180, 360)


def book_risk_rollup(valued_lots: DataFrame) -> DataFrame:
    """Roll up daily value and risk to the book-symbol, book and firm levels, netting longs and shorts."""
    return roll_up(
        valued_lots,
        grains={"firm": "as_of", "book": "book_id", "symbol": "symbol"},
        amounts={
            "position_count": "1",
            "invalid_count": "IF(valid, 0, 1)",
            "market_value": "fairvalue * shares",
            "cash_delta": "delta * mark_spot",
            "cash_gamma": "gamma * mark_spot * mark_spot / 100",
            "vega": "vega",
            "wtvega": "wtvega",
            "theta": "theta",
        },
    )


def vega_ladder(
    valued_lots: DataFrame, tenors: Sequence[int] = LADDER_TENOR_DAYS
) -> DataFrame:
    """Bucket each book's vega by tenor, splitting each lot linearly between the two adjacent tenors."""

    def build_weight_expr(index: int) -> str:
        adjacent_tenors = [
            tenors[i] for i in (index - 1, index + 1) if 0 <= i < len(tenors)
        ]
        linear_weights = ", ".join(
            f"(dte - {days}) / ({tenors[index]} - {days})" for days in adjacent_tenors
        )
        return f"greatest(least(1, {linear_weights}), 0)"

    return (
        valued_lots.filter("valid")
        .groupBy(*BOOK_DAY_KEY)
        .agg(
            *(
                expr(f"sum(vega * {build_weight_expr(index)})").alias(f"vega_{days}")
                for index, days in enumerate(tenors)
            ),
            F.sum("vega").alias("total_vega"),
            F.sum("wtvega").alias("total_wtvega"),
        )
    )
