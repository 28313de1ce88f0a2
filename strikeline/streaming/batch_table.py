"""A Parquet table with idempotent, exactly-once micro-batch appends."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit
from pyspark.sql.types import StructType

from strikeline.functions.dates import utc_date
from strikeline.operators import sizing
from strikeline.operators.skew import salt_from_id
from strikeline.sources.parquet import (
    read_partitions,
    read_table,
    rebalance,
    replace_partitions,
)


class BatchBounds(NamedTuple):
    """A batch's dates, used for partition pruning, and its quote ID range, used for file skipping."""

    days: list[date]
    quote_ids: Column
    rows_per_day: Sequence[int] = ()

    def cluster(self, df: DataFrame, date_col: str, id_col: str) -> DataFrame:
        """Repartition batch rows by ``date_col`` and an added ``_piece`` salt column to bound the task size."""
        num_salts = ceil(max(self.rows_per_day, default=1) / sizing.ROWS_PER_TASK)
        num_partitions = sizing.task_count(df.sparkSession, sum(self.rows_per_day))
        return df.withColumn("_piece", salt_from_id(id_col, num_salts)).repartition(
            num_partitions, date_col, "_piece"
        )


def partition_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, clamped to the years 1 to 9999."""
    return least(
        greatest(utc_date(timestamp_col), expr(f"DATE '{date.min}'")),
        expr(f"DATE '{date.max}'"),
    )


def compute_batch_bounds(batch_df: DataFrame, date_col: str) -> BatchBounds:
    """Compute a batch's bounds by collecting one summary row per value of ``date_col``."""
    daily_stats = (
        batch_df.groupBy(date_col)
        .agg(F.min("quote_id"), F.max("quote_id"), count("*"))
        .collect()
    )
    if not daily_stats:
        return BatchBounds([], lit(False))
    days, min_ids, max_ids, row_counts = zip(*daily_stats)
    return BatchBounds(
        sorted(days), col("quote_id").between(min(min_ids), max(max_ids)), row_counts
    )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by ``day`` and ``batch_id``. A replayed batch overwrites only its own rows."""

    path: str
    schema: str
    day: str

    def append(self, df: DataFrame, batch_id: int, clustered: bool = False) -> None:
        """Write the table's columns of ``df`` as the batch's full output. Set ``clustered`` if clustered by date."""
        columns = StructType.fromDDL(self.schema).names
        batch_df = df.selectExpr(*columns, f"{batch_id} AS batch_id")
        replace_partitions(
            batch_df if clustered else rebalance(batch_df, self.day),
            self.path,
            self.day,
            "batch_id",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows written so far."""
        return read_table(spark, self.path, self.schema)

    def read_days(
        self, spark: SparkSession, days: Sequence[date], max_batch_id: int
    ) -> DataFrame:
        """Read the rows for ``days`` from batches up to and including ``max_batch_id``, with their ``batch_id``."""
        df = read_partitions(
            spark, self.path, f"{self.schema}, batch_id bigint", self.day, days
        )
        return df.filter(col("batch_id") <= max_batch_id)

    def unseen(
        self, df: DataFrame, id_col: str, bounds: BatchBounds, batch_id: int
    ) -> DataFrame:
        """Deduplicate ``df``, also against earlier batches. Duplicates are identical, so they fall within ``bounds``.

        The result is clustered by date.
        """
        existing_df = self.read_days(df.sparkSession, bounds.days, batch_id - 1).filter(
            bounds.quote_ids
        )
        new_df = df.join(existing_df.select(id_col), id_col, "anti")
        return bounds.cluster(new_df, self.day, id_col).distinct().drop("_piece")
