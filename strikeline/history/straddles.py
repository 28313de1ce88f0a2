"""Backtest of selling the front at-the-money straddle and rolling it at each expiry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    map_from_entries,
    sort_array,
    struct,
)

from strikeline.keys import EXPIRY_KEY, SYMBOL_DAY_KEY

# Whether a day's straddle is sold depends on the previous trade, so each symbol's dates are processed sequentially.
_ROLL_EXPR = """aggregate(offers, slice(offers, 1, 1), (sold, offer) ->
               IF(offer.open_dt >= element_at(sold, -1).exp_dt, array_append(sold, offer), sold))"""


def straddle_roll_history(closing: DataFrame, multiplier: int = 100) -> DataFrame:
    """Return one row per trade. ``closing`` must include ``spot``; a trade settles only if its expiry date has one."""
    candidate = expr(
        "nvl2(front, struct(trade_dt AS open_dt, front.exp_dt, front.strike, front.premium), NULL)"
    )
    by_symbol = (
        _select_front_straddles(closing)
        .groupBy("symbol")
        .agg(
            sort_array(collect_list(candidate)).alias("offers"),
            map_from_entries(collect_list(struct("trade_dt", "spot"))).alias("spots"),
        )
    )
    trades = by_symbol.selectExpr(
        "symbol", "spots", f"posexplode({_ROLL_EXPR}) AS (position, trade)"
    ).selectExpr(
        "symbol",
        "position + 1 AS trade_no",
        "trade.*",
        "try_element_at(spots, trade.exp_dt) AS settle_spot",
    )
    settled = trades.withColumn(
        "pnl", multiplier * expr("premium - abs(settle_spot - strike)")
    )
    running_window = Window.partitionBy("symbol").orderBy("trade_no")
    return settled.withColumn(
        "running_pnl", expr("sum(coalesce(pnl, 0))").over(running_window)
    )


def _select_front_straddles(closing: DataFrame) -> DataFrame:
    """Return the spot and the earliest-expiry straddle nearest to it, if any, per symbol and day."""
    strikes = closing.groupBy(*EXPIRY_KEY, "strike", "spot").agg(
        count("*").alias("sides"), F.sum("mid").alias("premium")
    )
    straddle = "IF(sides = 2 AND exp_dt > trade_dt, struct(exp_dt, abs(strike - spot), strike, premium), NULL)"
    return strikes.groupBy(*SYMBOL_DAY_KEY, "spot").agg(
        F.min(expr(straddle)).alias("front")
    )
