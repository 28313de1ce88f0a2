"""Ingest source files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from strikeline.operators.market_data import (
    forward_fill_rates,
    parse_dividends,
    parse_rates,
)
from strikeline.operators.quotes import (
    drop_zero_or_null_mids,
    parse_quotes,
    with_contract_terms,
)
from strikeline.sources.csv_files import (
    read_dividend_csv,
    read_quote_csv,
    read_rate_csv,
)
from strikeline.sources.parquet import read_table, write_partitioned
from strikeline.sources.supplier_files import get_latest_deliveries, parse_deliveries
from strikeline.workspace import materialize


def load_quotes(
    spark: SparkSession,
    quote_path: str,
    table_path: str,
    mode: str = "errorifexists",
    symbol: str | None = None,
) -> DataFrame:
    """Parse quotes, drop zero or null mids, write them partitioned by trade date and return the stored table."""
    quotes = drop_zero_or_null_mids(
        parse_quotes(read_quote_csv(spark, quote_path, symbol))
    )
    enriched = with_contract_terms(quotes).selectExpr(
        "*", "year(trade_dt) AS trade_year"
    )
    write_partitioned(enriched, table_path, "trade_dt", mode=mode)
    return read_table(spark, table_path, enriched.schema)


def load_rates(spark: SparkSession, rate_path: str) -> DataFrame:
    """Load the rate file as a typed daily curve with weekday labels, forward-filling sparse tenors."""
    return forward_fill_rates(parse_rates(read_rate_csv(spark, rate_path)))


def load_dividends(
    spark: SparkSession, dividend_path: str, symbol: str | None = None
) -> DataFrame:
    """Load the dividend file as typed yields, with the year as a join key."""
    return parse_dividends(read_dividend_csv(spark, dividend_path, symbol))


def ingest_quote_files(
    deliveries: DataFrame,
    table_path: str,
    quarantine_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the valid rows of each file's latest delivery, and quarantine the rest with their raw text.

    ``overwrite`` replaces the delivered trade date partitions. The quarantine is append-only and stores each
    delivery's rows once. Returns the union of both stored tables, distinguished by ``status``.
    """
    parsed = materialize(parse_deliveries(get_latest_deliveries(deliveries)))
    spark = deliveries.sparkSession
    valid = parsed.filter("status = 'ok'").drop("raw_text")
    invalid = parsed.filter("status <> 'ok'").select(
        "file_id", "file_name", "sent_at", "status", "raw_text"
    )
    write_partitioned(valid, table_path, "trade_dt", mode=mode)
    new_invalid = invalid.join(
        read_table(spark, quarantine_path, invalid.schema),
        ["file_id", "sent_at"],
        "anti",
    )
    write_partitioned(
        new_invalid,
        quarantine_path,
        "status",
        mode="append" if mode == "overwrite" else mode,
    )
    stored = read_table(spark, table_path, valid.schema)
    return stored.unionByName(
        read_table(spark, quarantine_path, invalid.schema), allowMissingColumns=True
    )
