"""Approximate aggregates over the full history, using sketches built per partition and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from strikeline.functions.buckets import term
from strikeline.keys import CONTRACT_KEY
from strikeline.operators.quotes import usable_quotes
from strikeline.operators.running import compute_running_aggregates
from strikeline.workspace import materialize

IV_QUANTILES = {
    "iv_p05": 0.05,
    "iv_p25": 0.25,
    "iv_p50": 0.5,
    "iv_p75": 0.75,
    "iv_p95": 0.95,
}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A sketch of 2**15 registers has a standard error of about 0.6 percent.
SKETCH_BITS = 15


def approx_iv_quantiles(implied_vols: DataFrame) -> DataFrame:
    """Estimate five implied volatility quantiles per symbol and term, and per term across symbols (null symbol)."""
    estimates = percentile_approx("iv", list(IV_QUANTILES.values()), QUANTILE_ACCURACY)
    iv_stats = (
        implied_vols.dropna(subset="iv")
        .withColumn("term", term())
        .groupingSets([["symbol", "term"], ["term"]], "symbol", "term")
        .agg(count("*").alias("row_count"), estimates.alias("estimates"))
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(IV_QUANTILES)
    )
    return iv_stats.selectExpr("symbol", "term", "row_count", *quantile_exprs)


def approx_listed_contracts(quotes: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 30-day and cumulative counts of distinct quoted contracts.

    The feed is scanned once to build one HyperLogLog sketch per day; longer windows union the daily sketches.
    """
    daily_sketches = materialize(
        usable_quotes(quotes)
        .groupBy("trade_dt")
        .agg(
            count("*").alias("quote_rows"),
            hll_sketch_agg(xxhash64(*CONTRACT_KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    rolling_counts = (
        daily_sketches.selectExpr(
            "explode(sequence(0, 29)) AS later", "trade_dt", "sketch"
        )
        .groupBy(date_add("trade_dt", "later").alias("trade_dt"))
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("contracts_30d"))
    )
    daily_counts = daily_sketches.withColumn(
        "contracts_day", hll_sketch_estimate("sketch")
    )
    cumulative = compute_running_aggregates(
        daily_counts, "trade_dt", ["sketch"], hll_union_agg
    )
    return (
        cumulative.withColumn("contracts_ever", hll_sketch_estimate("sketch"))
        .join(rolling_counts, "trade_dt")
        .select(
            "trade_dt", "quote_rows", "contracts_day", "contracts_30d", "contracts_ever"
        )
    )
