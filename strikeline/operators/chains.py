"""Quote preparation: join market data and filter out chains below the minimum depth.

The market data join and depth count run on an aggregate with one or two rows per chain. The quotes are shuffled
only once, to join with that result, regardless of the size of the market data tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, size

from strikeline.functions.conventions import TEXTBOOK, PricingConvention
from strikeline.keys import CHAIN_KEY, NULLABLE_CHAIN_COLUMNS, SYMBOL_DAY_KEY
from strikeline.operators.market_data import join_market_data, with_annualized_rates
from strikeline.operators.quotes import (
    drop_zero_or_null_mids,
    with_contract_terms,
    with_days_to_expiry,
)
from strikeline.operators.sizing import sized_by_input
from strikeline.operators.skew import salt_from_id, salted_lookup_join

# Chains with fewer rows than this are dropped.
MIN_DEPTH = 40


def prepare_quotes(
    quotes: DataFrame,
    rates: DataFrame,
    dividends: DataFrame,
    convention: PricingConvention = TEXTBOOK,
    min_depth: int = MIN_DEPTH,
) -> DataFrame:
    """Filter typed quotes by chain depth and add contract terms, ``rf_rate`` and ``div_rate`` for the IV solver.

    Returns one row per matching quote, rate curve and dividend yield. Other quote columns pass through.
    """
    joined = pair_quotes_with_market(quotes, rates, dividends, min_depth)
    return with_annualized_rates(with_contract_terms(joined), convention)


def pair_quotes_with_market(
    quotes: DataFrame,
    rates: DataFrame,
    dividends: DataFrame,
    min_depth: int = MIN_DEPTH,
) -> DataFrame:
    """Join eligible quotes to market data, keeping chains with at least ``min_depth`` joined rows."""
    if min_depth <= 1:
        return salted_lookup_join(
            filter_pairable_quotes(quotes),
            SYMBOL_DAY_KEY,
            "quote_id",
            lambda salt_buckets: join_market_data(salt_buckets, rates, dividends),
        )

    def join_and_filter_by_depth(salt_buckets: DataFrame) -> DataFrame:
        chain_size = F.sum("slice_rows").over(Window.partitionBy(*CHAIN_KEY))
        joined = join_market_data(salt_buckets, rates, dividends).withColumn(
            "_chain_size", chain_size
        )
        return joined.filter(col("_chain_size") >= min_depth).drop("_chain_size")

    return salted_lookup_join(
        filter_pairable_quotes(quotes),
        CHAIN_KEY,
        "quote_id",
        join_and_filter_by_depth,
        nullable=NULLABLE_CHAIN_COLUMNS,
    )


def chain_depth(
    quotes: DataFrame,
    rates: DataFrame,
    dividends: DataFrame,
    min_depth: int = MIN_DEPTH,
) -> DataFrame:
    """Count joined rows, distinct quotes and distinct strikes per chain, and flag chains that meet ``min_depth``.

    Duplicates of a quote share a salt bucket, so bucket counts are additive. Only strikes need deduplicating across buckets.
    """
    salted = filter_pairable_quotes(quotes).select(
        *CHAIN_KEY, "quote_id", "strike", salt_from_id("quote_id").alias("_slice")
    )
    salt_buckets = (
        sized_by_input(salted, *CHAIN_KEY, "_slice")
        .groupBy(*CHAIN_KEY, "_slice")
        .agg(
            count("*").alias("quote_rows"),
            size(collect_set("quote_id")).alias("quote_count"),
            # Adding zero normalises -0.0 to 0.0 so that both count as the same strike.
            collect_set(col("strike") + 0.0).alias("strikes"),
        )
    )
    chains = salt_buckets.groupBy(*CHAIN_KEY).agg(
        *(F.sum(name).alias(name) for name in ("quote_rows", "quote_count")),
        expr("bigint(size(array_distinct(flatten(collect_list(strikes)))))").alias(
            "strike_count"
        ),
    )
    chain_counts = (
        join_market_data(chains, rates, dividends)
        .groupBy(*CHAIN_KEY)
        .agg(
            F.sum("quote_rows").alias("chain_size"),
            *(F.max(name).alias(name) for name in ("quote_count", "strike_count")),
        )
    )
    meets_min_depth = (col("chain_size") >= min_depth).alias("kept")
    return with_days_to_expiry(chain_counts).select(
        *CHAIN_KEY, "dte", "chain_size", "quote_count", "strike_count", meets_min_depth
    )


def filter_pairable_quotes(quotes: DataFrame) -> DataFrame:
    """Keep typed quotes that count towards chain depth: those with a symbol, trade date, expiry and non-zero mid."""
    return drop_zero_or_null_mids(quotes).filter(
        "symbol IS NOT NULL AND trade_dt IS NOT NULL AND exp_dt IS NOT NULL"
    )
