"""Hedge orders in quoted calls and shares that neutralize a book's gamma, vega and delta per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, min_by, sort_array, struct

from strikeline.keys import BOOK_DAY_KEY, EXPIRY_KEY, SYMBOL_DAY_KEY
from strikeline.operators.frames import with_formulas
from strikeline.operators.skew import salted_join
from strikeline.operators.valuation import with_measures

HEDGE_GREEKS = ("delta", "gamma", "vega")
# Two options can hedge gamma and vega independently only if their vega/gamma ratios differ by at least this factor.
MIN_HEDGE_SEPARATION_RATIO = 1.1

_HEDGE_ORDER_FORMULAS = {
    "near_quote_id": "near.quote_id",
    "far_quote_id": "far.quote_id",
    "far_contracts": """coalesce(try_divide(gamma * near.vega - vega * near.gamma,
                                            near.gamma * far.vega - far.gamma * near.vega), 0)""",
    "near_contracts": "coalesce(try_divide(0 - gamma - coalesce(far_contracts * far.gamma, 0), near.gamma), 0)",
    "hedge_shares": "0 - delta - coalesce(near_contracts * near.delta, 0) - coalesce(far_contracts * far.delta, 0)",
    "residual_vega": "IF(far IS NULL, vega + coalesce(near_contracts * near.vega, 0), 0)",
}


def book_hedge_orders(valued_lots: DataFrame, smiles: DataFrame) -> DataFrame:
    """Compute net Greeks and unrounded buy quantities (near call, far call, shares) per book, day and symbol.

    If no far call is available, only gamma and delta are hedged. If no call is available, only delta is hedged.
    """
    risk = valued_lots.filter("valid AND symbol IS NOT NULL").groupBy(
        *BOOK_DAY_KEY, "symbol"
    )
    risk = risk.agg(*(F.sum(name).alias(name) for name in HEDGE_GREEKS))
    orders = with_formulas(
        salted_join(
            risk,
            _select_hedge_instruments(smiles),
            ["symbol", "as_of"],
            "book_id",
            "left",
        ),
        _HEDGE_ORDER_FORMULAS,
    )
    leg_cols = (
        f"{leg}_{name}" for leg in ("near", "far") for name in ("quote_id", "contracts")
    )
    return orders.select(*risk.columns, *leg_cols, "hedge_shares", "residual_vega")


def _select_hedge_instruments(smiles: DataFrame) -> DataFrame:
    """Select the near and far hedge legs from each expiry's nearest-the-money call.

    The near leg expires first. The far leg is the last to expire with a sufficiently higher vega/gamma ratio.
    """
    calls = with_measures(smiles.filter("opt_type = 'C'"), HEDGE_GREEKS)
    atm_calls = calls.groupBy(*EXPIRY_KEY).agg(
        min_by(struct("exp_dt", "quote_id", *HEDGE_GREEKS), "strike").alias("call")
    )
    daily_calls = atm_calls.groupBy(*SYMBOL_DAY_KEY).agg(
        sort_array(collect_list("call")).alias("calls")
    )
    exceeds_min_ratio = f"try_divide(call.vega, call.gamma) > {MIN_HEDGE_SEPARATION_RATIO}D * try_divide(calls[0].vega, calls[0].gamma)"
    far_expr = f"try_element_at(filter(calls, call -> {exceeds_min_ratio}), -1) AS far"
    return daily_calls.selectExpr(
        "symbol", "trade_dt AS as_of", "calls[0] AS near", far_expr
    )
