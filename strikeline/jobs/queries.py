"""Batch jobs exposed as queries over a data directory. Each runs in a new scratch directory and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from strikeline.jobs import corrections, loading, refresh, versions
from strikeline.operators.quotes import QUOTE_FIELDS
from strikeline.sources.tables import Tables
from strikeline.workspace import new_scratch_path


def ingest_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the supplier's files and return every line, or rejected file, with its status."""
    scratch_dir = new_scratch_path(spark, "supplier")
    deliveries = Tables(spark, data_dir).raw("quote_files")
    stored = loading.ingest_quote_files(
        deliveries, f"{scratch_dir}/quotes", f"{scratch_dir}/quarantine"
    )
    return stored.select("file_id", "status", *QUOTE_FIELDS)


def merge_quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw quotes, merge the correction feed into them, and return the quotes that are not withdrawn."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "corrected-quotes")
    path = f"{scratch_dir}/quotes"
    corrections.store_quotes(tables.raw("option_quotes"), path)
    merged = corrections.merge_corrections(
        tables.raw("quote_corrections"), path, f"{scratch_dir}/set_aside"
    )
    return merged.select("quote_id", *QUOTE_FIELDS, "dealer", "origin", "correction_id")


def restate_corrected_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the implied volatilities, restate them after the corrections, and return the changed rows."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "implied-vols")
    quotes, rates, dividends = tables.market(raw_quotes=True)
    refresh.store_implied_vols(quotes, rates, dividends, path)
    return refresh.restate_corrected_chains(
        quotes, tables.raw("quote_corrections"), rates, dividends, path
    )


def quote_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of every quote, and return each with its validity interval."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "quote-versions")
    versions.load_versions(
        tables.raw("option_quotes"), tables.raw("quote_corrections"), path
    )
    return versions.read_version_history(spark, path)
