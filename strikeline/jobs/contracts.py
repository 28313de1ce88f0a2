"""Closing quotes stored as a contract master and a daily price table, linked by stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, monotonically_increasing_id

from strikeline.keys import CONTRACT_KEY
from strikeline.sources.parquet import (
    collect_distinct_dates,
    read_partitions,
    read_table,
    rebalance,
    replace_partitions,
)
from strikeline.workspace import materialize

_MASTER_SCHEMA = "contract_id bigint, symbol string, exp_dt date, opt_type string, strike double, load_no int"
_PRICES_SCHEMA = (
    "contract_id bigint, trade_dt date, quote_id bigint, undly_price double, mid double"
)


def load_closing_quotes(closing: DataFrame, base_dir: str, load_no: int) -> None:
    """Append new contracts to the master with ids above the current maximum, and upsert the daily prices.

    Prices are keyed by contract and trade date. Only date partitions with new or changed prices are rewritten,
    so the load is idempotent. The master is written first; rerun the load to recover from a crash.
    """
    spark = closing.sparkSession
    closing = materialize(
        closing.select(*CONTRACT_KEY, "trade_dt", "quote_id", "undly_price", "mid")
    )
    master = read_contract_master(spark, base_dir)
    max_id = master.agg(F.max("contract_id")).first()[0] or 0
    new_contracts = (
        closing.select(*CONTRACT_KEY)
        .distinct()
        .join(master, list(CONTRACT_KEY), "anti")
    )
    # Each partition generates ids in its own range. Materialize them before use so they cannot change.
    new_contracts = materialize(
        new_contracts.withColumn(
            "contract_id", monotonically_increasing_id() + (max_id + 1)
        )
    )
    if not new_contracts.isEmpty():
        new_contracts.withColumn("load_no", lit(load_no)).write.mode("append").parquet(
            f"{base_dir}/master"
        )

    stored = read_partitions(
        spark,
        f"{base_dir}/prices",
        _PRICES_SCHEMA,
        "trade_dt",
        collect_distinct_dates(closing, "trade_dt"),
    )
    prices = closing.join(
        read_contract_master(spark, base_dir), list(CONTRACT_KEY)
    ).select(*stored.columns)
    changed = materialize(prices.join(stored, stored.columns, "anti"))
    if changed_dates := collect_distinct_dates(changed, "trade_dt"):
        unchanged = stored.filter(col("trade_dt").isin(changed_dates)).join(
            changed, ["contract_id", "trade_dt"], "anti"
        )
        replace_partitions(
            rebalance(unchanged.unionByName(changed), "trade_dt"),
            f"{base_dir}/prices",
            "trade_dt",
        )


def read_contract_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read every contract with its id and the number of the load that inserted it."""
    return read_table(spark, f"{base_dir}/master", _MASTER_SCHEMA)


def read_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the stored closing price for each ``contract_id`` and trade date."""
    return read_table(spark, f"{base_dir}/prices", _PRICES_SCHEMA)


def compute_contract_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join the master to each contract's quoted date range, number of quoted days and latest mid."""
    coverage = (
        read_daily_prices(spark, base_dir)
        .groupBy("contract_id")
        .agg(
            F.min("trade_dt").alias("first_dt"),
            F.max("trade_dt").alias("last_dt"),
            count("*").alias("quoted_days"),
            max_by("mid", "trade_dt").alias("last_mid"),
        )
    )
    return read_contract_master(spark, base_dir).join(coverage, "contract_id")
