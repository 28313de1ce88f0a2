"""Streaming jobs wrapped as queries: each processes all available data in a data folder and returns its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strikeline.sources.tables import Tables
from strikeline.streaming import health, jobs, latest, matching, pricing
from strikeline.workspace import new_scratch_path


def stream_quote_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each quote exactly once, as it arrives."""
    return pricing.priced_quotes_table(
        _run_to_completion(jobs.quote_analytics, spark, data_dir)
    ).read(spark)


def stream_deep_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared quotes whose chain has reached the minimum depth."""
    return pricing.released_quotes_table(
        _run_to_completion(jobs.deep_chains, spark, data_dir)
    ).read(spark)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price of every contract."""
    return latest.latest_quotes(
        spark, _run_to_completion(jobs.latest_quotes, spark, data_dir)
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, unusable, zero-mid and late quotes per dealer and 15-minute window."""
    return health.feed_health(
        spark, _run_to_completion(jobs.feed_health, spark, data_dir)
    )


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections that updated or withdrew a price within 48 hours."""
    return (
        matching.matched_corrections_table(
            _run_to_completion(jobs.correction_match, spark, data_dir)
        )
        .read(spark)
        .drop("sent_dt")
    )


def _run_to_completion(
    job: Callable[[Tables, str], StreamingQuery], spark: SparkSession, data_dir: str
) -> str:
    """Run a job on all available data in a new scratch directory, and return that directory."""
    output_dir = new_scratch_path(spark, job.__name__)
    job(Tables(spark, data_dir), output_dir).awaitTermination()
    return output_dir
