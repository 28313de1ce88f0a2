"""Market data as of the trade date, for research that must avoid look-ahead bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, struct

from strikeline.functions.numeric import interpolate
from strikeline.keys import SYMBOL_DAY_KEY
from strikeline.operators.chains import filter_pairable_quotes
from strikeline.operators.market_data import TENOR_DAYS, with_annualized_rates
from strikeline.operators.running import as_of, forward_fill
from strikeline.operators.skew import salted_lookup_join
from strikeline.workspace import materialize


def point_in_time_rates(
    quotes: DataFrame, rates: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Join each distinct quote to the latest complete rate curve and dividend yield on or before its trade date.

    Ties on date resolve to the highest value. No staleness limit or chain depth filter applies, and unmatched
    quotes are kept with nulls.
    """
    curves = (
        rates.dropna(subset=["rate_dt", "r_1m", "r_12m"])
        .groupBy(col("rate_dt").alias("trade_dt"))
        .agg(F.max(struct("rate_dt", "r_1m", "r_12m")).alias("curve"))
    )
    yields = (
        dividends.dropna(subset="div_value")
        .groupBy("symbol", "div_dt")
        .agg(F.max("div_value").alias("div_value"))
    )

    def join_market_data_as_of(salt_buckets: DataFrame) -> DataFrame:
        salt_buckets = materialize(salt_buckets.drop("slice_rows"))
        daily_curves = _join_as_of(
            salt_buckets.select("trade_dt").distinct(), curves
        ).select("trade_dt", "curve.*")
        # Safe to broadcast: one row per trade date, regardless of the number of quotes.
        return as_of(salt_buckets, yields, ["symbol"], "trade_dt", "div_dt").join(
            broadcast(daily_curves), "trade_dt", "left"
        )

    eligible_quotes = filter_pairable_quotes(quotes).select(
        "quote_id", *SYMBOL_DAY_KEY, "dte"
    )
    joined = salted_lookup_join(
        eligible_quotes.distinct(), SYMBOL_DAY_KEY, "quote_id", join_market_data_as_of
    )
    return with_annualized_rates(joined).select(
        *eligible_quotes.columns, "rate_dt", "rf_rate", "div_dt", "div_rate"
    )


def full_curve_rates(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the rate for each quoted trade date and term from the last known value of each tenor.

    ``curve_rate`` is a fraction, interpolated linearly in days between tenors, with flat extrapolation at both ends.
    """
    tenors = [name for name in TENOR_DAYS if name in rates.columns]
    terms = (
        quotes.filter("dte > 0")
        .groupBy("trade_dt", "dte")
        .agg(count("*").alias("quote_rows"))
    )
    curves = rates.groupBy(col("rate_dt").alias("trade_dt")).agg(
        *(F.max(name).alias(name) for name in tenors)
    )
    stack_args = ", ".join(
        f"nvl2({name}, {TENOR_DAYS[name]}, NULL), {name}" for name in tenors
    )
    points = _join_as_of(terms, curves).selectExpr(
        "*", f"stack({len(tenors)}, {stack_args}) AS (days, rate)"
    )
    nearest_rate = expr("min_by(rate, abs(days - dte))")
    rate_pct = coalesce(interpolate("days", "rate", at="dte"), nearest_rate)
    return points.groupBy(*terms.columns).agg((rate_pct / 100).alias("curve_rate"))


def _join_as_of(df: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Add the last known value of each ``daily_values`` column as of each row's trade date, inclusive."""
    value_cols = [name for name in daily_values.columns if name != "trade_dt"]
    timeline = df.withColumn("_asked", lit(True)).unionByName(
        daily_values, allowMissingColumns=True
    )
    return (
        forward_fill(timeline, "trade_dt", value_cols).filter("_asked").drop("_asked")
    )
