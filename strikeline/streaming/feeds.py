"""Helpers to read feeds as streams and run a handler on each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strikeline.operators.quotes import QUOTE_FIELDS

_QUOTE_FIELDS_DDL = ", ".join(f"{name} string" for name in QUOTE_FIELDS)
QUOTE_SCHEMA = (
    f"quote_id bigint, {_QUOTE_FIELDS_DDL}, bid string, ask string, volume int, open_int int,"
    " dealer string, sent_at timestamp, remark string"
)
CORRECTION_SCHEMA = f"correction_id bigint, quote_id bigint, change_kind string, {_QUOTE_FIELDS_DDL}, sent_at timestamp"

# A backlog is processed in micro-batches of this size, so a restart reprocesses at most one of them.
MAX_BYTES_PER_BATCH = 64 * 1024**3


def read_feed(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive under a directory or glob pattern."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def start_job(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint in ``folder``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the job runs until stopped; otherwise it processes
    the available data and exits. After a failure the last batch is replayed with the same ID, so ``process_batch``
    must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_cached_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
