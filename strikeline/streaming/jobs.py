"""Entry points that start each streaming job on a data folder's feeds. ``folder`` holds its tables and checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strikeline.sources.tables import Tables
from strikeline.streaming import health, latest, matching, pricing
from strikeline.streaming.feeds import CORRECTION_SCHEMA, QUOTE_SCHEMA, read_feed


def quote_analytics(
    tables: Tables, folder: str, every: str | None = None
) -> StreamingQuery:
    return pricing.price_quotes(
        _read_quote_stream(tables), tables.rates(), tables.dividends(), folder, every
    )


def deep_chains(
    tables: Tables, folder: str, every: str | None = None
) -> StreamingQuery:
    return pricing.release_deep_chains(
        _read_quote_stream(tables), tables.rates(), tables.dividends(), folder, every
    )


def latest_quotes(
    tables: Tables, folder: str, every: str | None = None
) -> StreamingQuery:
    return latest.track_latest_quotes(_read_quote_stream(tables), folder, every)


def feed_health(
    tables: Tables, folder: str, every: str | None = None
) -> StreamingQuery:
    return health.monitor_feed(_read_quote_stream(tables), folder, every)


def correction_match(
    tables: Tables, folder: str, every: str | None = None
) -> StreamingQuery:
    corrections = _read_table_stream(tables, "quote_corrections", CORRECTION_SCHEMA)
    return matching.match_corrections(
        _read_quote_stream(tables), corrections, folder, every
    )


STREAMS = {
    job.__name__: job
    for job in (
        quote_analytics,
        deep_chains,
        latest_quotes,
        feed_health,
        correction_match,
    )
}


def _read_quote_stream(tables: Tables) -> DataFrame:
    return _read_table_stream(tables, "option_quotes", QUOTE_SCHEMA)


def _read_table_stream(tables: Tables, table: str, schema: str) -> DataFrame:
    # Spark cannot stream from a single file path, so use a glob pattern, which matches a file or a directory.
    return read_feed(tables.spark, tables.path(f"{{{table}}}"), schema)
