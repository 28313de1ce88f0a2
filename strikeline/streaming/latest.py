"""Track the latest price of every contract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from strikeline.keys import CONTRACT_KEY
from strikeline.operators.quotes import parse_quotes, usable_quotes
from strikeline.sources.parquet import (
    collect_distinct_dates,
    read_partitions,
    read_table,
    rebalance,
    replace_partitions,
)
from strikeline.streaming.feeds import start_job

BATCHES_PER_MERGE = 64

_SCHEMA = (
    "symbol string, exp_dt date, opt_type string, strike double, trade_dt date, quote_id bigint,"
    " sent_at timestamp, undly_price double, mid double, first_trade_dt date"
)
# In order of precedence: a late quote for an earlier trade date never replaces a newer price.
_PRICE_FIELDS = ("trade_dt", "sent_at", "quote_id", "undly_price", "mid")


def latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``track_latest_quotes``, including batches that have not been merged yet."""
    merged_df, recent_df = (
        read_table(spark, f"{folder}/{table}", _SCHEMA)
        for table in ("latest", "recent")
    )
    return (
        _get_latest_per_contract(merged_df.unionByName(recent_df)).select(
            *merged_df.columns
        )
        if recent_df.inputFiles()
        else merged_df
    )


def track_latest_quotes(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per contract with its latest usable quote and the first date it was quoted.

    Each batch writes only its own latest quotes, to one of ``BATCHES_PER_MERGE`` round-robin slots. Once per
    cycle the slots are merged into the table, which is partitioned by expiry so that expired contracts are never
    rewritten. The merge uses only max and min, so it is idempotent for duplicate quotes and replayed batches.
    Each merge is written to a backup copy first, so a crash while replacing one copy leaves the other intact.
    """
    latest_path, backup_path, recent_path = (
        f"{folder}/{table}" for table in ("latest", "spare", "recent")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if slot := batch_id % BATCHES_PER_MERGE:
            replace_partitions(
                rebalance(
                    _get_latest_per_contract(batch_df).withColumn("slot", lit(slot)),
                    "slot",
                ),
                recent_path,
                "slot",
            )
            return
        updates_df = batch_df.unionByName(
            read_table(batch_df.sparkSession, recent_path, _SCHEMA)
        )
        expiries = collect_distinct_dates(updates_df, "exp_dt")

        def read_expiries(path: str) -> DataFrame:
            return read_partitions(
                batch_df.sparkSession, path, _SCHEMA, "exp_dt", expiries
            )

        merged_df = _get_latest_per_contract(
            updates_df.unionByName(read_expiries(latest_path)).unionByName(
                read_expiries(backup_path)
            )
        )
        replace_partitions(rebalance(merged_df, "exp_dt"), backup_path, "exp_dt")
        replace_partitions(
            rebalance(read_expiries(backup_path), "exp_dt"), latest_path, "exp_dt"
        )

    usable_df = usable_quotes(parse_quotes(feed)).selectExpr(
        *CONTRACT_KEY, *_PRICE_FIELDS, "trade_dt AS first_trade_dt"
    )
    return start_job(usable_df, process_batch, folder, every)


def _get_latest_per_contract(quotes: DataFrame) -> DataFrame:
    agg_exprs = F.max(struct(*_PRICE_FIELDS)).alias("price"), F.min(
        "first_trade_dt"
    ).alias("first_trade_dt")
    return (
        quotes.groupBy(*CONTRACT_KEY)
        .agg(*agg_exprs)
        .select(*CONTRACT_KEY, "price.*", "first_trade_dt")
    )
