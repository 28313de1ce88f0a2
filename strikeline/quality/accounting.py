"""Audit the quotes that preparation drops or duplicates. Join sizes come from counts, not row-level joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, year

from strikeline.keys import CHAIN_KEY, SYMBOL_DAY_KEY
from strikeline.operators.chains import MIN_DEPTH
from strikeline.operators.frames import with_formulas
from strikeline.operators.quotes import drop_zero_or_null_mids, has_nonzero_mid


def quote_drop_funnel(
    quotes: DataFrame,
    rates: DataFrame,
    dividends: DataFrame,
    min_depth: int = MIN_DEPTH,
) -> DataFrame:
    """Count the rows remaining after each preparation step, per symbol and trade date, including null keys."""
    chain_counts_df = quotes.groupBy(*CHAIN_KEY).agg(
        count("*").alias("raw_rows"), count_if(has_nonzero_mid()).alias("with_mid")
    )
    step_formulas = {
        "with_rate": "with_mid * rate_rows",
        "with_dividend": "with_rate * dividend_rows",
        "kept_rows": f"IF(exp_dt IS NOT NULL AND with_dividend >= {min_depth}, with_dividend, 0)",
    }
    funnel_df = with_formulas(
        _with_market_match_counts(chain_counts_df, rates, dividends), step_formulas
    )
    return funnel_df.groupBy(*SYMBOL_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("raw_rows", "with_mid", *step_formulas))
    )


def market_data_gaps(
    quotes: DataFrame, rates: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Report missing, duplicate or null rates and dividends, with one row per quoted symbol, day and problem."""
    filtered_df = drop_zero_or_null_mids(quotes).dropna(subset=SYMBOL_DAY_KEY)
    daily_counts_df = _with_market_match_counts(
        filtered_df.groupBy(*SYMBOL_DAY_KEY).agg(count("*").alias("quote_rows")),
        rates,
        dividends,
    )
    checks = [
        f"'{problem}_{source}', {source}_rows, {source}_{condition}"
        for source in ("rate", "dividend")
        for problem, condition in (
            ("no", "rows = 0"),
            ("repeated", "rows > 1"),
            ("empty", "blanks > 0"),
        )
    ]
    unpivot_expr = (
        f"stack({len(checks)}, {', '.join(checks)}) AS (problem, source_rows, applies)"
    )
    return (
        daily_counts_df.selectExpr(*SYMBOL_DAY_KEY, unpivot_expr, "quote_rows")
        .filter("applies")
        .drop("applies")
    )


def _with_market_match_counts(
    df: DataFrame, rates: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Add counts of the matching rate and dividend rows, and of the matches that have null values."""
    rate_counts_df = rates.groupBy(col("rate_dt").alias("trade_dt")).agg(
        count("*").alias("rate_rows"),
        expr("count_if(r_1m IS NULL OR r_12m IS NULL)").alias("rate_blanks"),
    )
    dividend_counts_df = dividends.groupBy("symbol", "div_year").agg(
        count("*").alias("dividend_rows"),
        expr("count_if(div_value IS NULL)").alias("dividend_blanks"),
    )
    return (
        df.withColumn("div_year", year("trade_dt"))
        .join(rate_counts_df, "trade_dt", "left")
        .join(dividend_counts_df, ["symbol", "div_year"], "left")
        .fillna(0, ["rate_rows", "dividend_rows"])
    )
