"""Resumable, batched backfill of the analytics history.

The output directory holds two tables: ``analytics``, partitioned by trade date, and ``finished``, a checkpoint
of which run completed each date. A date is checkpointed only after its rows are written, and dates without a
checkpoint are overwritten on the next run, so an interruption never loses or duplicates rows.
"""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from strikeline.functions.conventions import TEXTBOOK, PricingConvention
from strikeline.operators.quotes import (
    filter_by_trade_dates,
    get_trade_dates,
    parse_quotes,
)
from strikeline.plans.analytics import option_analytics
from strikeline.sources.parquet import (
    collect_distinct_dates,
    read_table,
    replace_partitions,
)

DAYS_PER_BATCH = 31


def backfill_analytics(
    quotes: DataFrame,
    rates: DataFrame,
    dividends: DataFrame,
    output_dir: str,
    start_date: date = date.min,
    end_date: date = date.max,
    days_per_batch: int = DAYS_PER_BATCH,
    convention: PricingConvention = TEXTBOOK,
    run_no: int | None = None,
) -> list[date]:
    """Backfill the pending trade dates from ``start_date`` to ``end_date`` inclusive and return them.

    Quotes may be raw or typed. ``run_no`` is saved in the checkpoint and defaults to the highest recorded plus one.
    """
    spark = quotes.sparkSession
    completed = read_completed_dates(spark, output_dir)
    unprocessed_dates = collect_distinct_dates(
        get_trade_dates(quotes).join(completed, "trade_dt", "anti"), "trade_dt"
    )
    pending_dates = [day for day in unprocessed_dates if start_date <= day <= end_date]
    if run_no is None:
        run_no = (completed.agg(F.max("run_no")).first()[0] or 0) + 1
    for batch in batched(pending_dates, days_per_batch):
        analytics = option_analytics(
            parse_quotes(filter_by_trade_dates(quotes, batch)),
            rates,
            dividends,
            convention,
        )
        # A batch has few dates, so write the wide rows without shuffling them first.
        replace_partitions(analytics, analytics_path(output_dir), "trade_dt")
        batch_dates = explode(
            lit([day.isoformat() for day in batch]).cast("array<date>")
        )
        checkpoint = spark.range(0, 1, numPartitions=1).select(
            batch_dates.alias("trade_dt"), lit(run_no).alias("run_no")
        )
        checkpoint.write.mode("append").parquet(f"{output_dir}/finished")
    return pending_dates


def read_completed_dates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per completed trade date, with the number of the run that wrote it."""
    return read_table(spark, f"{output_dir}/finished", "trade_dt date, run_no int")


def analytics_path(output_dir: str) -> str:
    """Return the path of the analytics table under ``output_dir``."""
    return f"{output_dir}/analytics"
