"""Join corrections to their original quotes, regardless of arrival order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, greatest, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from strikeline.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND
from strikeline.functions.parsing import number
from strikeline.streaming.batch_table import (
    BatchTable,
    partition_day,
    compute_batch_bounds,
)
from strikeline.streaming.feeds import start_job

MAX_DELAY_DAYS = 2

_TIMESTAMP_FIELDS_DDL = "sent_at timestamp, sent_dt date"
_CORRECTION_FIELDS_DDL = "correction_id bigint, quote_id bigint, change_kind string"


def matched_corrections_table(folder: str) -> BatchTable:
    """Return the output table of ``match_corrections``, partitioned by the date the correction was sent."""
    schema = f"{_CORRECTION_FIELDS_DDL}, symbol string, old_mid double, new_mid double, delay_seconds bigint, sent_dt date"
    return BatchTable(f"{folder}/matches", schema, "sent_dt")


def match_corrections(
    quote_feed: DataFrame,
    correction_feed: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write each replacement or withdrawal whose timestamp is within ``MAX_DELAY_DAYS`` after its quote's.

    Both feeds are stored partitioned by event date, so the join scans only a few dates. A match is
    emitted by the batch in which the later of its two records arrives.
    """
    matches_table = matched_corrections_table(folder)
    quotes_table = BatchTable(
        f"{folder}/quotes",
        f"quote_id bigint, symbol string, old_mid double, {_TIMESTAMP_FIELDS_DDL}",
        "sent_dt",
    )
    corrections_table = BatchTable(
        f"{folder}/corrections",
        f"{_CORRECTION_FIELDS_DDL}, new_mid double, {_TIMESTAMP_FIELDS_DDL}",
        "sent_dt",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        bounds = compute_batch_bounds(batch_df, "sent_dt")
        is_quote = col("correction_id").isNull()
        for table, predicate, id_col in (
            (quotes_table, is_quote, "quote_id"),
            (corrections_table, ~is_quote, "correction_id"),
        ):
            table.append(
                table.unseen(batch_df.filter(predicate), id_col, bounds, batch_id),
                batch_id,
                clustered=True,
            )

        days = _get_candidate_match_dates(bounds.days)
        quotes_df = (
            quotes_table.read_days(spark, days, batch_id)
            .filter(bounds.quote_ids)
            .selectExpr(
                "quote_id",
                "symbol",
                "old_mid",
                "sent_at AS quoted_at",
                "batch_id AS quote_batch",
            )
        )
        delay_micros = unix_micros("sent_at") - unix_micros("quoted_at")
        matched_df = (
            corrections_table.read_days(spark, days, batch_id)
            .join(quotes_df, "quote_id")
            .filter(greatest("batch_id", "quote_batch") == batch_id)
            .filter(delay_micros.between(0, MAX_DELAY_DAYS * MICROS_PER_DAY))
        )
        matches_table.append(
            matched_df.withColumn(
                "delay_seconds", floor(delay_micros / MICROS_PER_SECOND)
            ),
            batch_id,
        )

    new_mid = when(col("change_kind") == "U", number("mid"))
    corrections_df = correction_feed.filter("change_kind IN ('U', 'D')").select(
        "correction_id", "quote_id", "change_kind", "sent_at", new_mid.alias("new_mid")
    )
    prices_df = quote_feed.select(
        "quote_id", "symbol", "sent_at", number("mid").alias("old_mid")
    )
    events_df = prices_df.unionByName(
        corrections_df, allowMissingColumns=True
    ).withColumn("sent_dt", partition_day("sent_at"))
    return start_job(events_df, process_batch, folder, every)


def _get_candidate_match_dates(days: list[date]) -> list[date]:
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-MAX_DELAY_DAYS, MAX_DELAY_DAYS + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]
