"""Close-to-close P&L from holding one contract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lag, lit

from strikeline.keys import CONTRACT_KEY, CONTRACT_DAY_KEY
from strikeline.operators.valuation import with_measures


def pnl_explain(analytics: DataFrame) -> DataFrame:
    """Attribute each period's P&L to the previous close's delta, gamma, vega and theta, plus a residual."""
    return _build_pnl_periods(analytics).selectExpr(
        *CONTRACT_DAY_KEY,
        "prev_dt",
        "actual_pnl",
        "prev_delta * spot_change AS delta_pnl",
        "prev_gamma * spot_change * spot_change / 2 AS gamma_pnl",
        "prev_vega * 100 * iv_change AS vega_pnl",
        "prev_theta * datediff(trade_dt, prev_dt) AS theta_pnl",
        "actual_pnl - delta_pnl - gamma_pnl - vega_pnl - theta_pnl AS unexplained",
    )


def delta_hedged_pnl(analytics: DataFrame) -> DataFrame:
    """Compute delta-hedged P&L and maximum drawdown per contract, rehedging at each close with no transaction costs."""
    running_window = (
        Window.partitionBy(*CONTRACT_KEY)
        .orderBy("trade_dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_pnl = (
        _build_pnl_periods(analytics)
        .withColumn("hedge_gain", expr("-prev_delta * spot_change"))
        .withColumn(
            "running", expr("sum(actual_pnl + hedge_gain)").over(running_window)
        )
        .withColumn("peak", greatest(F.max("running").over(running_window), lit(0.0)))
    )
    return running_pnl.groupBy(*CONTRACT_KEY).agg(
        F.min("prev_dt").alias("first_dt"),
        F.max("trade_dt").alias("last_dt"),
        count("*").alias("period_count"),
        F.sum("actual_pnl").alias("option_pnl"),
        F.sum("hedge_gain").alias("hedge_pnl"),
        (F.sum("actual_pnl") + F.sum("hedge_gain")).alias("hedged_pnl"),
        expr("max(peak - running)").alias("max_drawdown"),
    )


def _build_pnl_periods(analytics: DataFrame) -> DataFrame:
    """Add the previous solved close's Greeks and the changes since then, dropping each contract's first close."""
    contract_window = Window.partitionBy(*CONTRACT_KEY).orderBy("trade_dt")
    greeks = ("delta", "gamma", "vega", "theta")
    lagged = with_measures(analytics, greeks).withColumns(
        {"prev_dt": lag("trade_dt").over(contract_window)}
        | {f"prev_{name}": lag(name).over(contract_window) for name in greeks}
        | {
            f"{name}_change": col(name) - lag(name).over(contract_window)
            for name in ("mid", "spot", "iv")
        }
    )
    return lagged.dropna(subset="prev_dt").withColumn(
        "actual_pnl", expr("pos_size * multiplier * mid_change")
    )
