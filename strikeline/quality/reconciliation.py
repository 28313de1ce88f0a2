"""Reconciliation of the quote feed's closing prices against a second supplier's files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from strikeline.keys import CONTRACT_DAY_KEY
from strikeline.operators.quotes import usable_quotes, with_days_to_expiry
from strikeline.quality.arbitrage import TOLERANCE
from strikeline.sources.parquet import write_partitioned
from strikeline.sources.supplier_files import get_latest_deliveries, parse_deliveries
from strikeline.workspace import materialize


def reconcile_suppliers(
    closing_quotes: DataFrame,
    deliveries: DataFrame,
    report_path: str,
    abs_tol: float = 0.05,
    rel_tol: float = 0.02,
) -> DataFrame:
    """Return one row per contract and day in either source, writing non-``agreed`` rows to a new report table.

    The supplier's price is the highest in its latest file for that contract and day. A price break is a
    difference that exceeds both ``abs_tol`` and ``rel_tol`` times the feed price.
    """
    supplier_quotes = usable_quotes(
        with_days_to_expiry(parse_deliveries(get_latest_deliveries(deliveries)))
    )
    latest_df = supplier_quotes.groupBy(*CONTRACT_DAY_KEY).agg(
        F.max(struct("sent_at", "file_id", "mid")).alias("latest")
    )
    supplier_prices_df = latest_df.selectExpr(
        *CONTRACT_DAY_KEY, "latest.file_id", "latest.mid AS file_mid"
    )
    joined_df = closing_quotes.selectExpr(
        *CONTRACT_DAY_KEY, "quote_id", "mid AS feed_mid"
    ).join(supplier_prices_df, list(CONTRACT_DAY_KEY), "full")
    threshold_expr = f"greatest({abs_tol}D, {rel_tol}D * feed_mid)"
    status_expr = f"""CASE WHEN file_id IS NULL THEN 'feed_only' WHEN quote_id IS NULL THEN 'file_only'
                      WHEN abs(file_mid - feed_mid) - {threshold_expr} > {TOLERANCE}D THEN 'price_break' ELSE 'agreed' END"""
    comparison_exprs = (
        "quote_id",
        "feed_mid",
        "file_id",
        "file_mid",
        "file_mid - feed_mid AS mid_gap",
    )
    reconciled_df = materialize(
        joined_df.selectExpr(
            *CONTRACT_DAY_KEY, f"{status_expr} AS status", *comparison_exprs
        )
    )
    write_partitioned(
        reconciled_df.filter("status <> 'agreed'"), report_path, "trade_dt"
    )
    return reconciled_df
