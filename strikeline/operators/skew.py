"""Salted joins that distribute a hot key across many tasks.

Salts are derived from row IDs, never from random values or row order, so a retried task sends its rows to
the same partitions. Each join keeps a plain shuffle on both sides, which is the plan shape that adaptive
query execution (AQE) needs to split any remaining skew, such as duplicates of a single row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

IDS_PER_SALT_BUCKET = 4096
MAX_SALT_BUCKETS = 4096
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT_BUCKET = 256
BROADCAST_BYTES = 64 * 1024 * 1024


def salt_from_id(
    id_col: str,
    num_buckets: int = MAX_SALT_BUCKETS,
    block_size: int = IDS_PER_SALT_BUCKET,
) -> Column:
    """Assign blocks of ``block_size`` consecutive IDs to ``num_buckets`` salt buckets, round-robin."""
    return expr(f"pmod(try_cast({id_col} AS bigint) div {block_size}, {num_buckets})")


def salted_lookup_join(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    lookup_fn: Callable[[DataFrame], DataFrame],
    how: str = "inner",
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the lookup values that ``lookup_fn`` computes for its key.

    Rows are salted by blocks of consecutive IDs. ``lookup_fn`` receives one row per key and salt bucket,
    with the row count in ``slice_rows``, and may add columns, drop rows or duplicate them. A key whose rows
    arrived together has one or two buckets, so that table is small. A hot key has up to ``MAX_SALT_BUCKETS``,
    each joined independently. If ``df`` has no ``id_col`` column, every key gets a single bucket.
    """
    fallback_salt = pmod(F.hash(*keys), lit(MAX_SALT_BUCKETS))
    salted_df = df.withColumn(
        "_slice", salt_from_id(id_col) if id_col in df.columns else fallback_salt
    )
    join_keys = [*keys, "_slice"]
    lookup_df = lookup_fn(
        salted_df.groupBy(*join_keys).agg(count("*").alias("slice_rows"))
    ).drop("slice_rows")
    # Spark underestimates compressed text and may broadcast too much. Force a sort-merge join, which can spill.
    return join_on_keys(
        salted_df, lookup_df.hint("merge"), join_keys, how, [*nullable, "_slice"]
    ).drop("_slice")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Join a large DataFrame to a smaller lookup table, using a salt derived from each row's ID.

    Each lookup row is replicated once per non-empty salt bucket of its key, so a hot key spans more tasks as it
    grows and unmatched lookup rows are never replicated. ``how`` is inner, left, semi or anti.
    """

    def join_lookup(buckets_df: DataFrame) -> DataFrame:
        return join_on_keys(buckets_df, lookup_df, keys, nullable=nullable)

    return salted_lookup_join(df, keys, id_col, join_lookup, how, nullable)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df``, salting hot keys to distribute them across many tasks.

    ``counts``, which defaults to ``lookup_df``, has one row per key with its frequency in ``df`` as ``count``.
    Up to ``MAX_HOT_KEYS`` of the most frequent keys are broadcast and salted by hashing ``salt_columns``.
    Keys beyond that limit each hold less than 1 / ``MAX_HOT_KEYS`` of the rows and are not salted.
    ``num_partitions`` fixes the partition count, for joins whose output is far larger than their inputs.
    """
    hot_key_buckets = least(
        ceil(col("count") / ROWS_PER_SALT_BUCKET), lit(4 * get_shuffle_partitions(df))
    )
    frequent_keys_df = (lookup_df if counts is None else counts).filter(
        col("count") > ROWS_PER_SALT_BUCKET
    )
    hot_keys_df = broadcast(
        frequent_keys_df.orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, hot_key_buckets.alias("_slices"))
    )
    num_buckets = coalesce("_slices", lit(1))
    left = df.join(hot_keys_df, list(keys), "left").withColumn(
        "_slice", pmod(xxhash64(*salt_columns), num_buckets)
    )
    right = lookup_df.join(hot_keys_df, list(keys), "left").withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    if num_partitions:
        left, right = (
            side.repartition(num_partitions, *keys, "_slice")
            for side in (left, right.hint("merge"))
        )
    return (
        left.drop("_slices")
        .join(right.drop("_slices"), [*keys, "_slice"], how)
        .drop("_slice")
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Hint a broadcast join if a materialized table fits in ``BROADCAST_BYTES``, otherwise a sort-merge join."""
    estimated_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df.hint("merge")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Join on identically named keys, using null-safe equality for those in ``nullable``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        f"{key} {'<=>' if key in nullable else '='} {alias}"
        for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    ).drop(*right_aliases.values())
