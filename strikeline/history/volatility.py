"""Realised volatility, volatility risk premium and implied volatility rank."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    lag,
    lit,
    log,
    sqrt,
    unix_date,
)

from strikeline.keys import SYMBOL_DAY_KEY


def with_returns(spots: DataFrame) -> DataFrame:
    """Add ``prev_dt``, the symbol's previous trade date regardless of gaps, and the ``log_return`` since then."""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_dt")
    return spots.withColumns(
        {
            "prev_dt": lag("trade_dt").over(symbol_window),
            "log_return": log(col("spot") / lag("spot").over(symbol_window)),
        }
    )


def realized_vol(spots: DataFrame, window_size: int = 22) -> DataFrame:
    """Compute zero-mean volatility over each symbol's last ``window_size`` returns, annualised by calendar days."""
    trailing_window = (
        Window.partitionBy("symbol").orderBy("trade_dt").rowsBetween(1 - window_size, 0)
    )
    sum_squares = expr("sum(log_return * log_return)").over(trailing_window)
    elapsed_days = expr("sum(datediff(trade_dt, prev_dt))").over(trailing_window)
    return with_returns(spots).withColumns(
        {
            "return_count": count("log_return").over(trailing_window),
            "realized_vol": sqrt(365 * sum_squares / elapsed_days),
        }
    )


def vol_risk_premium(daily_vols: DataFrame) -> DataFrame:
    """Compute each day's ``iv30`` minus the realised volatility over the next 30 days.

    ``days_covered`` identifies windows truncated by the end of the data.
    """
    forward_window = _calendar_window(1, 30)
    forward_stats = with_returns(daily_vols).withColumns(
        {
            "return_count": count("log_return").over(forward_window),
            "days_covered": coalesce(
                datediff(F.max("trade_dt").over(forward_window), "trade_dt"), lit(0)
            ),
            "squares": expr("sum(log_return * log_return)").over(forward_window),
        }
    )
    return forward_stats.dropna(subset="iv30").selectExpr(
        *SYMBOL_DAY_KEY,
        "iv30",
        "return_count",
        "days_covered",
        "sqrt(try_divide(365 * squares, days_covered)) AS later_vol",
        "iv30 - later_vol AS vol_premium",
    )


def iv_rank(vols: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Compute the IV rank and IV percentile of each day's ``iv30`` over the symbol's last ``lookback_days`` days."""
    return vols.withColumn(
        "past", collect_list("iv30").over(_calendar_window(1 - lookback_days, 0))
    ).selectExpr(
        *SYMBOL_DAY_KEY,
        "iv30",
        "bigint(size(past)) AS day_count",
        "array_min(past) AS iv_low",
        "array_max(past) AS iv_high",
        "try_divide(iv30 - iv_low, iv_high - iv_low) AS iv_rank",
        "try_divide(size(filter(past, earlier -> earlier < iv30)), day_count - 1) AS iv_percentile",
    )


def _calendar_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy("symbol")
        .orderBy(unix_date("trade_dt"))
        .rangeBetween(start_offset, end_offset)
    )
