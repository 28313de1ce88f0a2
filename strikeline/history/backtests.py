"""Backtests of option strategies on closing quotes. Both take the unfiltered output of ``solve_closing_quotes``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    lead,
    row_number,
    sort_array,
    struct,
    when,
)

from strikeline.history.volatility import realized_vol
from strikeline.keys import CHAIN_KEY, CONTRACT_KEY, CONTRACT_DAY_KEY, SYMBOL_DAY_KEY
from strikeline.operators.closing import is_smile_point
from strikeline.operators.frames import with_formulas
from strikeline.operators.strikes import pair_calls_and_puts
from strikeline.operators.valuation import with_measures
from strikeline.surface.term_structure import compute_daily_vols
from strikeline.workspace import materialize

SIGNAL_DECIMALS = 6

_OUTCOME_FORMULAS = {
    "outcome": """CASE WHEN exit.mid < entry_mid THEN 'target' WHEN exit IS NOT NULL THEN 'stop'
                       WHEN spot IS NOT NULL THEN 'expired' ELSE 'open' END""",
    "exit_dt": "IF(outcome = 'expired', exp_dt, coalesce(exit.trade_dt, latest.trade_dt))",
    "exit_price": """IF(outcome = 'expired', greatest(IF(opt_type = 'C', spot - strike, strike - spot), 0),
                        coalesce(exit.mid, latest.mid))""",
    "days_held": "datediff(exit_dt, trade_dt)",
    "pnl": "100 * (entry_mid - exit_price)",
}


def exit_rule_backtest(
    solved_closing: DataFrame, delta: float = 25, target: float = 0.5, stop: float = 2
) -> DataFrame:
    """Backtest selling each chain's out-of-the-money option nearest to ``delta`` every day.

    A trade exits at the first close at or below ``target`` times its entry price or at or above ``stop`` times,
    otherwise at expiry; without a spot on that date it stays ``open``. Each contract's closes are collected into an
    array (at most one element per day) that is searched for exits, which avoids joining trades to later dates.
    """
    if not target < 1 < stop:
        raise ValueError(
            "The target must lie below the entry price and the stop above it."
        )
    delta_distance = when(
        is_smile_point(), struct(F.abs(F.abs("delta") - delta), "strike")
    )
    is_entry = delta_distance == F.min(delta_distance).over(
        Window.partitionBy(*CHAIN_KEY)
    )
    closes = with_measures(solved_closing, ["delta"]).withColumn("is_entry", is_entry)
    closes = materialize(
        closes.select(*CONTRACT_DAY_KEY, "quote_id", "mid", "spot", "is_entry")
    )

    price_path = sort_array(
        collect_list(struct("trade_dt", "mid", "quote_id", "is_entry"))
    ).alias("path")
    is_exit = f"day.trade_dt > entry.trade_dt AND (day.mid <= entry.mid * {target}D OR day.mid >= entry.mid * {stop}D)"
    entries = expr("explode(filter(path, day -> day.is_entry))")
    trades = (
        closes.groupBy(*CONTRACT_KEY)
        .agg(price_path)
        .withColumn("entry", entries)
        .selectExpr(
            *CONTRACT_KEY,
            "entry.quote_id",
            "entry.trade_dt",
            "entry.mid AS entry_mid",
            f"get(filter(path, day -> {is_exit}), 0) AS exit",
            "element_at(path, -1) AS latest",
        )
    )
    expiry_spots = closes.selectExpr("symbol", "trade_dt AS exp_dt", "spot").distinct()
    outcomes = with_formulas(
        trades.join(expiry_spots, ["symbol", "exp_dt"], "left"), _OUTCOME_FORMULAS
    )
    return outcomes.select(
        "quote_id", *CONTRACT_DAY_KEY, "entry_mid", *_OUTCOME_FORMULAS
    )


def vol_signal_portfolios(
    solved_closing: DataFrame, num_portfolios: int = 5
) -> DataFrame:
    """Bucket each day's symbols into portfolios by implied minus realised volatility and compute straddle returns.

    Each symbol uses the straddle nearest 30 days to expiry, then nearest the spot. Its return runs to the next date
    on which both legs have a close. The ranking has one row per symbol and no look-ahead.
    """
    closes = materialize(
        solved_closing.select(*CONTRACT_DAY_KEY, "dte", "mid", "spot", "iv", "otm")
    )
    signals = realized_vol(compute_daily_vols(closes, terms=[30])).selectExpr(
        *SYMBOL_DAY_KEY, "iv30 - realized_vol AS signal"
    )

    price = col("call_mid") + col("put_mid")
    next_price = lead(price).over(
        Window.partitionBy("symbol", "exp_dt", "strike").orderBy("trade_dt")
    )
    straddles = pair_calls_and_puts(
        closes, ["mid"], from_call=("dte", "spot")
    ).withColumn("gain", next_price / price - 1)
    nearest_return = (
        "min_by(gain, struct(abs(dte - 30), dte, abs(strike - spot), strike)) AS gain"
    )
    symbol_returns = (
        straddles.filter("dte > 0").groupBy(*SYMBOL_DAY_KEY).agg(expr(nearest_return))
    )

    day_window = Window.partitionBy("trade_dt")
    rank = row_number().over(
        day_window.orderBy(F.round("signal", SIGNAL_DECIMALS), "symbol")
    )
    quintile = (
        floor(num_portfolios * (rank - 1) / count("*").over(day_window)) + 1
    ).cast("int")
    ranked = (
        signals.dropna(subset="signal")
        .join(symbol_returns, list(SYMBOL_DAY_KEY))
        .withColumn("quintile", quintile)
    )
    return ranked.groupBy("trade_dt", "quintile").agg(
        count("*").alias("symbol_count"),
        avg("signal").alias("mean_signal"),
        count("gain").alias("return_count"),
        avg("gain").alias("mean_return"),
    )
