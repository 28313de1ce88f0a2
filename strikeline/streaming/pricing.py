"""Prepare and price quotes as they arrive. Rates and dividends are static, typed tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from strikeline.keys import CHAIN_KEY, NULLABLE_CHAIN_COLUMNS
from strikeline.operators.chains import (
    MIN_DEPTH,
    filter_pairable_quotes,
    prepare_quotes,
)
from strikeline.operators.market_data import join_market_data, with_annualized_rates
from strikeline.operators.quotes import QUOTE_FIELDS, parse_quotes
from strikeline.operators.skew import salted_lookup_join, join_on_keys
from strikeline.operators.valuation import with_analytics
from strikeline.sources.parquet import collect_distinct_dates
from strikeline.streaming.batch_table import BatchTable, compute_batch_bounds
from strikeline.streaming.feeds import start_job

_CHAIN_KEY_DDL = "symbol string, trade_dt date, exp_dt date, opt_type string"
_PREPARED_SCHEMA = (
    f"quote_id bigint, {_CHAIN_KEY_DDL}, undly_price double, strike double, mid double,"
    " dte int, rf_rate double, div_rate double"
)
_PRICED_SCHEMA = f"{_PREPARED_SCHEMA}, iv double, iv_status string, delta double, gamma double, vega double, theta double"


def priced_quotes_table(folder: str) -> BatchTable:
    """Return the output table of ``price_quotes``."""
    return BatchTable(f"{folder}/priced", _PRICED_SCHEMA, "trade_dt")


def price_quotes(
    feed: DataFrame,
    rates: DataFrame,
    dividends: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write rates, implied volatility and the main Greeks once per quote, with no minimum chain depth."""
    priced_table = priced_quotes_table(folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounds = compute_batch_bounds(batch_df, "trade_dt")
        prepared_df = prepare_quotes(
            priced_table.unseen(batch_df, "quote_id", bounds, batch_id),
            rates,
            dividends,
            min_depth=1,
        )
        # Add the analytics columns after the shuffle, as they would double its size.
        priced_table.append(
            with_analytics(bounds.cluster(prepared_df, "trade_dt", "quote_id")),
            batch_id,
            clustered=True,
        )

    return start_job(_parse_joinable_quotes(feed), process_batch, folder, every)


def released_quotes_table(folder: str) -> BatchTable:
    """Return the output table of ``release_deep_chains``."""
    return BatchTable(f"{folder}/released", _PREPARED_SCHEMA, "trade_dt")


def release_deep_chains(
    feed: DataFrame,
    rates: DataFrame,
    dividends: DataFrame,
    folder: str,
    every: str | None = None,
    min_depth: int = MIN_DEPTH,
) -> StreamingQuery:
    """Buffer each chain's prepared quotes until it reaches ``min_depth``, then emit them and all later ones.

    The state per chain is its count and fewer than ``min_depth`` buffered rows, regardless of the chain's size.
    """
    released_table = released_quotes_table(folder)
    buffer_table = BatchTable(f"{folder}/held", _PREPARED_SCHEMA, "trade_dt")
    counts_table = BatchTable(
        f"{folder}/arrivals", f"{_CHAIN_KEY_DDL}, arrived bigint", "trade_dt"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        days = collect_distinct_dates(batch_df, "trade_dt")
        prior_counts_df = (
            counts_table.read_days(spark, days, batch_id - 1)
            .groupBy(*CHAIN_KEY)
            .agg(F.sum("arrived").alias("earlier"))
        )

        def build_chain_lookup(slices_df: DataFrame) -> DataFrame:
            new_quote_count = F.sum("slice_rows").over(Window.partitionBy(*CHAIN_KEY))
            enriched_df = join_market_data(slices_df, rates, dividends).withColumn(
                "arrived", new_quote_count
            )
            return join_on_keys(
                enriched_df, prior_counts_df, CHAIN_KEY, "left", NULLABLE_CHAIN_COLUMNS
            ).fillna(0, "earlier")

        meets_min_depth = expr(f"earlier + arrived >= {min_depth}")
        joined_df = salted_lookup_join(
            batch_df,
            CHAIN_KEY,
            "quote_id",
            build_chain_lookup,
            nullable=NULLABLE_CHAIN_COLUMNS,
        )
        prepared_df = with_annualized_rates(joined_df).persist()
        try:
            chain_counts_df = prepared_df.select(
                *CHAIN_KEY, "earlier", "arrived"
            ).distinct()
            counts_table.append(chain_counts_df, batch_id)
            buffer_table.append(prepared_df.filter(~meets_min_depth), batch_id)
            newly_eligible_df = chain_counts_df.filter(
                meets_min_depth & (col("earlier") < min_depth)
            )
            flushed_df = join_on_keys(
                buffer_table.read_days(spark, days, batch_id - 1),
                newly_eligible_df,
                CHAIN_KEY,
                "semi",
                NULLABLE_CHAIN_COLUMNS,
            )
            released_table.append(
                prepared_df.filter(meets_min_depth).unionByName(
                    flushed_df, allowMissingColumns=True
                ),
                batch_id,
            )
        finally:
            prepared_df.unpersist()

    return start_job(_parse_joinable_quotes(feed), process_batch, folder, every)


def _parse_joinable_quotes(feed: DataFrame) -> DataFrame:
    return filter_pairable_quotes(parse_quotes(feed.select("quote_id", *QUOTE_FIELDS)))
