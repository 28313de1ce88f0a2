"""Screens for option sellers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, posexplode, row_number, size

from strikeline.kernels.arrow import apply_array_kernel
from strikeline.kernels.spreads import best_credit_spreads
from strikeline.keys import CHAIN_KEY
from strikeline.operators.closing import is_out_of_the_money
from strikeline.operators.frames import prevent_filter_pushdown
from strikeline.operators.valuation import with_measures

_SPREAD_SCHEMA = "short_strike double, long_strike double, credit double, max_loss double, reward_ratio double"


def decay_screen(smiles: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` traded options per trade date and option type, by daily decay relative to price.

    Spark applies the rank limit within each partition before the shuffle, so no task processes a whole day.
    """
    rank_window = Window.partitionBy("trade_dt", "opt_type").orderBy(
        F.round("decay_rate", 6), "quote_id"
    )
    traded = with_measures(
        smiles.filter("volume > 0 AND bid > 0"), ["theta", "decay_rate"]
    )
    ranked = traded.withColumn("decay_rank", row_number().over(rank_window))
    quote_cols = (
        "quote_id",
        "symbol",
        "exp_dt",
        "strike",
        "mid",
        "iv",
        "theta",
        "decay_rate",
    )
    return ranked.filter(col("decay_rank") <= top_n).select(
        "trade_dt", "opt_type", "decay_rank", *quote_cols
    )


def credit_spread_screen(closing: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each chain's ``top_n`` out-of-the-money vertical spreads by ratio of credit to maximum loss.

    A spread sells the nearer strike at its bid and buys the farther at its ask. ``closing`` must include ``spot``.
    """
    leg = expr("struct(strike, IF(opt_type = 'C', strike, -strike), bid, ask)")
    # Pushing the dte filter down to the scan would force a separate scan and shuffle for the spot prices.
    chains = (
        prevent_filter_pushdown(closing, "dte")
        .filter(is_out_of_the_money() & expr("dte > 0 AND bid > 0 AND bid <= ask"))
        .groupBy(*CHAIN_KEY)
        .agg(collect_list(leg).alias("legs"))
        .filter(size("legs") > 1)
    )
    top_spreads = apply_array_kernel(
        best_credit_spreads,
        col("legs"),
        f"array<struct<{_SPREAD_SCHEMA}>>",
        count=top_n,
        least=0.000001,
        decimals=9,
    )
    spreads = chains.select(
        *CHAIN_KEY, posexplode(top_spreads).alias("position", "spread")
    )
    return spreads.selectExpr(*CHAIN_KEY, "position + 1 AS spread_rank", "spread.*")
