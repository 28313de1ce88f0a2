"""Health metrics for each dealer's feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from strikeline.operators.quotes import is_late, is_usable, parse_quotes
from strikeline.streaming.batch_table import (
    BatchTable,
    partition_day,
    compute_batch_bounds,
)
from strikeline.streaming.feeds import start_job

WINDOW_DURATION = "15 minutes"

_WINDOW_KEY_DDL = "dealer string, window_start timestamp"
_SEEN_QUOTES_SCHEMA = f"quote_id bigint, {_WINDOW_KEY_DDL}, unusable boolean, zero_mid boolean, late boolean, sent_dt date"
_COUNT_COLUMNS = ("quote_count", "unusable_count", "zero_mid_count", "late_count")


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``monitor_feed``, summing the counts of all batches per dealer and window."""
    return (
        _window_counts_table(folder)
        .read(spark)
        .groupBy("dealer", "window_start")
        .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
    )


def monitor_feed(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count distinct quotes per dealer and ``sent_at`` window: total, unusable, zero-mid and late.

    Each batch writes only the counts of its new quotes, so its cost does not grow during the day. A window
    appears with its first quote and is updated whenever another one arrives for it.
    """
    seen_table = BatchTable(f"{folder}/seen", _SEEN_QUOTES_SCHEMA, "sent_dt")
    flags = {"unusable": ~is_usable(), "zero_mid": col("mid") == 0, "late": is_late()}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounds = compute_batch_bounds(batch_df, "sent_dt")
        seen_table.append(
            seen_table.unseen(batch_df, "quote_id", bounds, batch_id),
            batch_id,
            clustered=True,
        )
        new_df = seen_table.read_days(
            batch_df.sparkSession, bounds.days, batch_id
        ).filter(col("batch_id") == batch_id)
        counts_df = new_df.groupBy("sent_dt", "dealer", "window_start").agg(
            count("*").alias("quote_count"),
            *(count_if(name).alias(f"{name}_count") for name in flags),
        )
        _window_counts_table(folder).append(counts_df, batch_id)

    flagged_df = parse_quotes(feed).withColumns(
        {
            "window_start": window("sent_at", WINDOW_DURATION)["start"],
            "sent_dt": partition_day("sent_at"),
            **flags,
        }
    )
    return start_job(
        flagged_df.select("quote_id", "dealer", "window_start", "sent_dt", *flags),
        process_batch,
        folder,
        every,
    )


def _window_counts_table(folder: str) -> BatchTable:
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return BatchTable(
        f"{folder}/windows", f"{_WINDOW_KEY_DDL}, {counts_ddl}, sent_dt date", "sent_dt"
    )
