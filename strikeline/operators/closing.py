"""Closing quotes, one per contract and day, used by the surface, history and market jobs.

Partial aggregation reduces the feed to one row per contract, day and input partition before the shuffle,
however often a contract is quoted. Windows over an expiry or chain run only after that step and share one
partitioning by expiry. Spot prices are computed from counts per price, so no task holds a whole symbol-day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    struct,
    when,
)

from strikeline.keys import CHAIN_KEY, CONTRACT_DAY_KEY, EXPIRY_KEY, SYMBOL_DAY_KEY
from strikeline.operators.chains import MIN_DEPTH, filter_pairable_quotes
from strikeline.operators.frames import prevent_filter_pushdown
from strikeline.operators.market_data import join_market_data, with_annualized_rates
from strikeline.operators.quotes import (
    is_usable,
    usable_quotes,
    with_contract_terms,
    with_days_to_expiry,
)
from strikeline.operators.valuation import with_implied_vol


def closing_quotes(quotes: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest usable quote per contract and day, ordered by ``sent_at`` and then ``quote_id``.

    ``extra_cols`` lists additional quote columns to keep. ``quote_count`` is the number of distinct candidate
    quotes; Spark prunes it from the plan unless it is selected.
    """
    latest = (
        usable_quotes(quotes)
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(
            F.max(_recency_sort_key(extra_cols)).alias("closing"),
            count_distinct("quote_id").alias("quote_count"),
        )
    )
    return with_days_to_expiry(
        latest.select(*CONTRACT_DAY_KEY, "closing.*", "quote_count")
    )


def with_spot(closing: DataFrame) -> DataFrame:
    """Add ``spot``, the lower median of the closing quotes' underlying prices per symbol and day."""
    # Spark would infer this filter on only one side of the join, preventing reuse of the feed's shuffle exchange.
    dated_quotes = closing.filter("exp_dt IS NOT NULL")
    return _join_spots(dated_quotes, dated_quotes)


def compute_daily_spots(closing: DataFrame) -> DataFrame:
    """Return one row per symbol and day with its ``spot``."""
    price_counts = _with_median_candidate(
        closing.groupBy(*SYMBOL_DAY_KEY, "undly_price").count()
    )
    return price_counts.groupBy(*SYMBOL_DAY_KEY).agg(F.min("upper_half").alias("spot"))


def solve_closing_quotes(
    quotes: DataFrame,
    rates: DataFrame,
    dividends: DataFrame,
    extra_cols: Sequence[str] = (),
    min_depth: int = MIN_DEPTH,
) -> DataFrame:
    """Return every closing quote with its ``spot``, contract terms, rates and ``iv``, scanning the feed once.

    ``iv`` is null if preparation would drop the quote or the solver finds no solution. If several market data
    matches are solved, the one with the highest ``rf_rate``, then ``div_rate``, is kept. ``otm`` flags calls struck
    at or above the spot and puts struck below it; an expiry's solved ``otm`` quotes form its smile.
    """
    # Unusable quotes cannot be selected as closing quotes, but still count towards chain depth.
    eligible_quotes = filter_pairable_quotes(quotes).filter(
        "dte >= 0 AND opt_type IN ('C', 'P')"
    )
    contracts = (
        prevent_filter_pushdown(eligible_quotes, "undly_price", "strike")
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(
            F.max(when(is_usable(), _recency_sort_key(extra_cols))).alias("closing"),
            count("*").alias("_quote_rows"),
        )
    )
    # Prevent column pruning so that the spot and quote branches reuse the same shuffle exchange.
    contracts = prevent_filter_pushdown(contracts, "closing", "_quote_rows")
    closing = with_days_to_expiry(
        contracts.select(*CONTRACT_DAY_KEY, "closing.*", "_quote_rows")
    )
    # Run the solver first because Spark loses partitioning information there. Solving thin chains is cheaper than a shuffle.
    solved = with_implied_vol(
        with_annualized_rates(join_market_data(closing, rates, dividends, "left"))
    )

    chain_window = Window.partitionBy(*CHAIN_KEY).orderBy(
        "strike", "_unsolved", desc("rf_rate"), desc("div_rate")
    )
    full_chain_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = _join_spots(
        solved.withColumn("_unsolved", col("iv").isNull()), closing
    ).withColumns(
        {
            "_chain_size": F.sum("_quote_rows").over(full_chain_window),
            "_strike_before": lag("strike").over(chain_window),
        }
    )
    deduplicated = ranked.filter(
        "mid IS NOT NULL AND strike IS DISTINCT FROM _strike_before"
    ).withColumns(
        {
            "iv": when(col("_chain_size") >= min_depth, col("iv")),
            "otm": is_out_of_the_money(),
        }
    )
    return with_contract_terms(
        deduplicated.drop(
            "_quote_rows", "_unsolved", "_chain_size", "_strike_before", "iv_status"
        )
    )


def closing_analytics(solved_closing: DataFrame) -> DataFrame:
    """Filter the output of ``solve_closing_quotes`` to rows with an implied volatility."""
    return solved_closing.filter(col("iv").isNotNull())


def smile_points(solved_closing: DataFrame) -> DataFrame:
    """Filter the output of ``solve_closing_quotes`` to smile points, at most one per expiry and strike."""
    return solved_closing.filter(is_smile_point())


def is_smile_point() -> Column:
    """Return a predicate for rows of ``solve_closing_quotes`` that are solved and out of the money."""
    return expr("otm AND iv IS NOT NULL")


def is_out_of_the_money() -> Column:
    """Return a predicate for calls struck at or above the spot and puts struck below it."""
    return expr("IF(opt_type = 'C', strike >= spot, strike < spot)")


def _recency_sort_key(extra_cols: Sequence[str]) -> Column:
    return struct("sent_at", "quote_id", "undly_price", "mid", *extra_cols)


def _join_spots(df: DataFrame, closing: DataFrame) -> DataFrame:
    """Compute daily spots from ``closing``, attach them to each day's expiries and join to ``df`` on the expiry key."""
    prices_and_expiries = (
        "stack(2, undly_price, NULL, NULL, exp_dt) AS (undly_price, exp_dt)"
    )
    grouped = closing.selectExpr(*SYMBOL_DAY_KEY, prices_and_expiries).groupBy(
        *EXPIRY_KEY, "undly_price"
    )
    median_candidates = _with_median_candidate(
        grouped.agg(count("undly_price").alias("count"))
    )
    spots = median_candidates.select(
        *EXPIRY_KEY,
        F.min("upper_half").over(Window.partitionBy(*SYMBOL_DAY_KEY)).alias("spot")
    )
    return df.join(spots.hint("shuffle_hash"), list(EXPIRY_KEY))


def _with_median_candidate(price_counts: DataFrame) -> DataFrame:
    """Add ``upper_half``: the price if its cumulative ``count`` is at least half the day's total, otherwise null."""
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY)
    is_median_candidate = 2 * F.sum("count").over(
        day_window.orderBy("undly_price")
    ) >= F.sum("count").over(day_window)
    return price_counts.withColumn(
        "upper_half", when(is_median_candidate, col("undly_price"))
    )
