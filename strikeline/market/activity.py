"""Trading activity and liquidity metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit, struct, trunc, try_divide

from strikeline.functions.buckets import moneyness, term
from strikeline.keys import CONTRACT_DAY_KEY
from strikeline.operators.frames import prevent_filter_pushdown
from strikeline.operators.quantiles import exact_quantiles
from strikeline.operators.quotes import is_two_sided, usable_quotes
from strikeline.operators.rollup import roll_up


def activity_rollup(closing_quotes: DataFrame, multiplier: int = 100) -> DataFrame:
    """Roll up daily volume, open interest, premium and put-call ratio at the expiry, symbol and market levels."""
    clamped_quotes = closing_quotes.withColumns(
        {name: greatest(name, lit(0)) for name in ("volume", "open_int")}
    )
    totals = roll_up(
        clamped_quotes,
        grains={"market": "trade_dt", "symbol": "symbol", "expiry": "exp_dt"},
        amounts={
            "contract_count": "1",
            "call_volume": "IF(opt_type = 'C', volume, 0)",
            "put_volume": "IF(opt_type = 'P', volume, 0)",
            "total_open_int": "open_int",
            "premium": f"{multiplier}D * volume * mid",
        },
    )
    return totals.withColumn("put_call_ratio", try_divide("put_volume", "call_volume"))


def liquidity_by_bucket(quotes: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile relative bid-ask spread by symbol, month, term and moneyness."""
    buckets = {
        "trade_month": trunc("trade_dt", "month"),
        "term": term(),
        "moneyness": moneyness(),
    }
    group_keys = ("symbol", *buckets)
    spreads = (
        _filter_two_sided_quotes(quotes)
        .withColumns(buckets)
        .selectExpr(
            "quote_id",
            *group_keys,
            "(ask - bid) / mid AS spread",
            "int(bid = 0) AS no_bids",
        )
        .distinct()
    )
    quantiles = {"median_spread": 0.5, "p90_spread": 0.9}
    return exact_quantiles(
        spreads, group_keys, "spread", quantiles, sums=["no_bids"]
    ).selectExpr(
        *group_keys,
        "row_count AS quote_count",
        *quantiles,
        "no_bids / row_count AS no_bid_share",
    )


def best_bid_offer(quotes: DataFrame) -> DataFrame:
    """Return the highest bid and lowest ask per contract and day, using each dealer's latest two-sided quote.

    Price ties go to the earlier quote. The market is ``locked`` when the bid equals the ask and ``crossed`` when
    the bid exceeds it, which implies an arbitrage between dealers.
    """
    latest_quotes = (
        _filter_two_sided_quotes(quotes)
        .groupBy(*CONTRACT_DAY_KEY, "dealer")
        .agg(F.max(struct("sent_at", "quote_id", "bid", "ask")).alias("last"))
        .select(*CONTRACT_DAY_KEY, "dealer", "last.*")
    )
    best_quotes = latest_quotes.groupBy(*CONTRACT_DAY_KEY).agg(
        count("*").alias("dealer_count"),
        F.max("bid").alias("best_bid"),
        expr("min_by(dealer, struct(-bid, sent_at, quote_id))").alias("bid_dealer"),
        F.min("ask").alias("best_ask"),
        expr("min_by(dealer, struct(ask, sent_at, quote_id))").alias("ask_dealer"),
    )
    state_expr = "CASE WHEN best_bid > best_ask THEN 'crossed' WHEN best_bid = best_ask THEN 'locked' ELSE 'normal' END"
    return best_quotes.withColumn("market_state", expr(state_expr))


def _filter_two_sided_quotes(quotes: DataFrame) -> DataFrame:
    return prevent_filter_pushdown(usable_quotes(quotes), "bid", "ask").filter(
        is_two_sided()
    )
