"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strikeline.operators.chains import pair_quotes_with_market, prepare_quotes
from strikeline.operators.closing import with_spot
from strikeline.operators.quotes import QUOTE_FIELDS
from strikeline.operators.valuation import with_implied_vol
from strikeline.quality import (
    accounting,
    anomalies,
    arbitrage,
    reconciliation,
    solver_reports,
    validation,
)
from strikeline.sources.tables import Tables
from strikeline.workspace import new_scratch_path


def quarantine_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw quotes that fail validation, with all their rejection reasons."""
    output_dir = new_scratch_path(spark, "validation")
    raw_quotes = Tables(spark, data_dir).raw("option_quotes")
    quarantined_df = validation.quarantine_quotes(
        raw_quotes, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    return quarantined_df.select("quote_id", *QUOTE_FIELDS, "reasons")


def quote_drop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each preparation step, per symbol and trade date."""
    return accounting.quote_drop_funnel(*Tables(spark, data_dir).market())


def market_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quoted symbols and days whose rate or dividend is missing, duplicated or null."""
    return accounting.market_data_gaps(*Tables(spark, data_dir).market())


def solver_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize implied volatility solver statuses by option type, term and moneyness."""
    return solver_reports.solver_status_summary(
        with_implied_vol(prepare_quotes(*Tables(spark, data_dir).market()))
    )


def convention_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the differences between the legacy and textbook formulas, per trade date and measure."""
    return solver_reports.convention_gap_report(
        pair_quotes_with_market(*Tables(spark, data_dir).market())
    )


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose closing price was unchanged for several days while the underlying moved."""
    return anomalies.stale_quote_runs(with_spot(Tables(spark, data_dir).closing()))


def iv_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose implied volatility is an outlier relative to neighbouring strikes."""
    return anomalies.iv_outliers(Tables(spark, data_dir).smiles())


def strike_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertical spreads and butterflies that could be bought for a credit."""
    return arbitrage.strike_arbitrage(
        Tables(spark, data_dir).closing(carry=("bid", "ask"))
    )


def calendar_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find smile points whose total variance is higher than that of the next expiry."""
    return arbitrage.calendar_arbitrage(Tables(spark, data_dir).smiles())


def put_call_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and volatility deviations from put-call parity for paired calls and puts."""
    return arbitrage.put_call_parity(Tables(spark, data_dir).closing_analytics())


def reconcile_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's closing prices with the second supplier's, reporting matches, breaks and unmatched rows."""
    tables = Tables(spark, data_dir)
    return reconciliation.reconcile_suppliers(
        tables.closing(), tables.raw("quote_files"), new_scratch_path(spark, "breaks")
    )
