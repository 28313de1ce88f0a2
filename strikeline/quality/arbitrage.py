"""Checks on closing prices for strike arbitrage, calendar arbitrage and put-call parity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, array_compact, col, explode, expr, lead

from strikeline.keys import CHAIN_KEY, CONTRACT_DAY_KEY, EXPIRY_KEY, SYMBOL_DAY_KEY
from strikeline.operators.quotes import is_two_sided
from strikeline.operators.strikes import (
    pair_calls_and_puts,
    with_nearest_knots,
    with_total_variance,
)
from strikeline.workspace import materialize

# Smaller differences are treated as rounding error.
TOLERANCE = 0.000001


def strike_arbitrage(closing_quotes: DataFrame) -> DataFrame:
    """Find vertical spreads and butterflies on adjacent strikes that pay a credit at the quoted bids and asks."""
    chain_window = Window.partitionBy(*CHAIN_KEY).orderBy("strike")
    adjacent_strikes_df = closing_quotes.filter(is_two_sided()).withColumns(
        {
            f"{name}{offset + 1}": lead(name, offset).over(chain_window)
            for name in ("strike", "bid", "ask")
            for offset in (1, 2)
        }
    )
    weighted_df = adjacent_strikes_df.withColumn(
        "low_share", expr("(strike3 - strike2) / (strike3 - strike)")
    )
    spreads_df = weighted_df.selectExpr(
        *CHAIN_KEY,
        """stack(2,
            'vertical', strike, NULL, strike2, IF(opt_type = 'C', bid2 - ask, bid - ask2),
            'butterfly', strike, strike2, strike3, bid2 - low_share * ask - (1 - low_share) * ask3
        ) AS (kind, low_strike, middle_strike, high_strike, credit)""",
    )
    return spreads_df.filter(col("credit") > TOLERANCE)


def calendar_arbitrage(smiles: DataFrame) -> DataFrame:
    """Find smile points whose total variance exceeds the next expiry's at the same forward moneyness.

    Each point is exploded into a knot on its own smile and a query point on the next expiry's smile. Sorting
    then places every query point between its bracketing knots, which avoids joining smiles to each other.
    """
    points_df = materialize(
        with_total_variance(smiles).select(
            "quote_id", *CONTRACT_DAY_KEY, "k", "total_var"
        )
    )
    next_expiry = lead("exp_dt").over(
        Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("exp_dt")
    )
    expiries_df = (
        points_df.select(*EXPIRY_KEY).distinct().withColumn("next_exp_dt", next_expiry)
    )
    smile_expiry = explode(array_compact(array("exp_dt", "next_exp_dt")))
    exploded_df = points_df.join(expiries_df, list(EXPIRY_KEY)).withColumn(
        "smile", smile_expiry
    )
    is_knot = col("smile") == col("exp_dt")
    interpolated_df = with_nearest_knots(
        exploded_df, (*SYMBOL_DAY_KEY, "smile"), "k", "total_var", is_knot
    ).filter(~is_knot)
    return interpolated_df.filter(
        col("total_var") - col("on_curve") > TOLERANCE
    ).selectExpr(
        "quote_id",
        *CONTRACT_DAY_KEY,
        "next_exp_dt",
        "total_var",
        "on_curve AS next_total_var",
    )


def put_call_parity(analytics: DataFrame) -> DataFrame:
    """Compute price and volatility deviations from put-call parity for each strike with a solved call and put."""
    pairs_df = pair_calls_and_puts(
        analytics, ("mid", "iv"), from_call=("spot", "dte", "rf_rate", "div_rate")
    )
    return pairs_df.selectExpr(
        *EXPIRY_KEY,
        "strike",
        "call_mid",
        "put_mid",
        "call_iv",
        "put_iv",
        "spot * exp(-div_rate * (dte / 365)) - strike * exp(-rf_rate * (dte / 365)) AS parity_value",
        "call_mid - put_mid - parity_value AS parity_gap",
        "call_iv - put_iv AS iv_gap",
    )
