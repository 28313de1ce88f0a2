"""Incrementally refresh stored results by recomputing only the chains that changed.

A chain is the smallest unit that can be recomputed independently, because adding or removing one quote can
change whether the whole chain passes the depth filter. Tables are partitioned by trade date, and only partitions
with actual changes are overwritten. ``quotes`` is always the full feed, raw or parsed. Each job skips inputs
it has already processed, and appends its changes to the table's change log before modifying the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    current_timestamp,
    first,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from strikeline.jobs.corrections import get_latest_corrections
from strikeline.jobs.ledger import ProcessedInputLog, log_path
from strikeline.keys import CHAIN_KEY
from strikeline.operators.chains import filter_pairable_quotes, prepare_quotes
from strikeline.operators.quotes import (
    QUOTE_FIELDS,
    chain_hash,
    filter_by_trade_dates,
    parse_quotes,
)
from strikeline.operators.sizing import sized_by_input
from strikeline.operators.skew import salt_from_id, salted_join
from strikeline.operators.valuation import with_implied_vol
from strikeline.sources.parquet import (
    collect_distinct_dates,
    is_fragmented,
    read_partitions,
    read_table,
    rebalance,
    replace_partitions,
    write_partitioned,
)
from strikeline.workspace import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_CHAIN = 16

_QUOTE_COLUMNS = ("quote_id", *QUOTE_FIELDS)
_ROW_KEY = (*_QUOTE_COLUMNS, "rf_rate", "div_rate")


class AffectedChains:
    """The distinct chains in a DataFrame, used to filter tables. Broadcast only if the estimated size is small.

    Chains are identified by hash. A collision is harmless: it only causes an extra chain to be recomputed.
    """

    def __init__(self, df: DataFrame):
        self._chains = materialize(
            df.select("trade_dt", chain_hash(df).alias("_chain")).distinct()
        )
        chains_per_day = dict(self._chains.groupBy("trade_dt").count().collect())
        self._is_small = (
            sum(chains_per_day.values()) * BYTES_PER_CHAIN <= BROADCAST_BYTES
        )
        self._days = sorted(chains_per_day)

    def quotes(self, feed: DataFrame) -> DataFrame:
        """Filter the feed to these chains and parse only the matching quotes."""
        return parse_quotes(
            self._filter(filter_by_trade_dates(feed, self._days), "semi")
        )

    def stored(self, path: str, schema: StructType) -> DataFrame:
        """Read the rows for these chains from the table at ``path``."""
        return self._filter(
            read_partitions(
                self._chains.sparkSession, path, schema, "trade_dt", self._days
            ),
            "semi",
        )

    def replace(self, path: str, df: DataFrame, changes: DataFrame) -> None:
        """Log ``changes``, then replace these chains' rows with ``df`` in the trade date partitions that changed."""
        changed_dates = collect_distinct_dates(changes, "trade_dt")
        if changed_dates:
            changes.withColumn("logged_at", current_timestamp()).write.mode(
                "append"
            ).parquet(change_log_path(path))
            existing = read_partitions(
                df.sparkSession, path, df.schema, "trade_dt", changed_dates
            )
            unaffected = self._filter(existing, "anti")
            recomputed = filter_by_trade_dates(df, changed_dates)
            if self._is_small and not is_fragmented(existing):
                replace_partitions(
                    unaffected.unionByName(rebalance(recomputed, "trade_dt")),
                    path,
                    "trade_dt",
                )
            else:
                replace_partitions(
                    rebalance(unaffected.unionByName(recomputed), "trade_dt"),
                    path,
                    "trade_dt",
                )

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn("_chain", chain_hash(df))
        chains = self._chains.select("_chain")
        if self._is_small:
            return hashed.join(broadcast(chains), "_chain", how).drop("_chain")
        return salted_join(hashed, chains, ["_chain"], "quote_id", how).drop("_chain")


def change_log_path(path: str) -> str:
    """Return the change log path for the table at ``path``. Each logged change has a ``logged_at`` timestamp."""
    return log_path(path, "changes")


def store_prepared_quotes(
    quotes: DataFrame, rates: DataFrame, dividends: DataFrame, path: str
) -> None:
    """Create the table of prepared quotes that ``refresh_late_chains`` maintains."""
    write_partitioned(
        prepare_quotes(parse_quotes(quotes), rates, dividends), path, "trade_dt"
    )


def refresh_late_chains(
    quotes: DataFrame,
    late: DataFrame,
    rates: DataFrame,
    dividends: DataFrame,
    path: str,
) -> DataFrame:
    """Recompute the chains affected by the ``late`` subset of ``quotes`` and return those whose row count changed.

    ``late`` must include every delivery to date of the quotes it contains. A chain is ``admitted`` when it first
    reaches the minimum depth, which also backfills its on-time quotes.
    """
    # Every delivery of a quote counts towards its chain, so an additional duplicate is a new input.
    input_log = ProcessedInputLog(path, ("quote_id", "count"))
    pending = input_log.pending(
        filter_pairable_quotes(parse_quotes(late))
        .groupBy("quote_id", *CHAIN_KEY)
        .count()
    )
    affected = AffectedChains(pending)
    recomputed = materialize(
        prepare_quotes(materialize(affected.quotes(quotes)), rates, dividends)
    )
    counts = _compare_row_counts(
        _sides(affected.stored(path, recomputed.schema), recomputed), CHAIN_KEY
    ).filter("rows_before <> rows_after")
    change_expr = "IF(rows_before = 0, 'admitted', 'grown') AS change"
    changes = materialize(
        counts.selectExpr(*CHAIN_KEY, change_expr, "rows_before", "rows_after")
    )
    affected.replace(path, recomputed, changes)
    input_log.record(pending)
    return changes


def store_implied_vols(
    quotes: DataFrame, rates: DataFrame, dividends: DataFrame, path: str
) -> None:
    """Create the table of implied volatilities that ``restate_corrected_chains`` maintains."""
    write_partitioned(
        _implied_vols(parse_quotes(quotes), rates, dividends), path, "trade_dt"
    )


def restate_corrected_chains(
    quotes: DataFrame,
    corrections: DataFrame,
    rates: DataFrame,
    dividends: DataFrame,
    path: str,
) -> DataFrame:
    """Recompute the chains that corrected quotes move into or out of, and return ``removed`` and ``added`` rows.

    ``corrections`` is the full feed to date. Removed rows are soft-deleted by setting ``is_current`` to false,
    which keeps an audit trail of previously published results.
    """
    latest_corrections = materialize(get_latest_corrections(corrections))
    input_log = ProcessedInputLog(path, ("correction_id",))
    pending = input_log.pending(latest_corrections)
    new_keys = filter_pairable_quotes(
        parse_quotes(pending.filter("change_kind = 'U'"))
    ).select("quote_id", *CHAIN_KEY)
    # IDs increase over time, so a range filter lets Spark skip the files for most dates.
    in_range = col("quote_id").between(
        *pending.agg(F.min("quote_id"), F.max("quote_id")).first()
    )
    old_keys = (
        read_table(quotes.sparkSession, path, new_keys.schema)
        .filter(in_range)
        .join(pending, "quote_id", "semi")
    )
    affected = AffectedChains(old_keys.unionByName(new_keys))

    unchanged = affected.quotes(quotes.select(*_QUOTE_COLUMNS)).join(
        latest_corrections, "quote_id", "anti"
    )
    replacements = affected.quotes(
        latest_corrections.filter("change_kind = 'U'").select(*_QUOTE_COLUMNS)
    )
    recomputed = materialize(
        _implied_vols(unchanged.unionByName(replacements), rates, dividends)
    )
    existing = affected.stored(path, recomputed.schema)
    # Map-side aggregation would combine very few rows, so repartition first and sort only once.
    counts = _compare_row_counts(
        _sides(existing.filter("is_current"), recomputed).repartition("quote_id"),
        _ROW_KEY,
    )
    changed = counts.filter("rows_before = 0 OR rows_after = 0")
    changes = materialize(
        changed.selectExpr(
            "IF(rows_after = 0, 'removed', 'added') AS change", "example.*"
        )
    )

    removed = (
        changes.filter("change = 'removed'")
        .drop("change")
        .withColumn("is_current", lit(False))
    )
    affected.replace(
        path,
        recomputed.unionByName(removed).unionByName(existing.filter("NOT is_current")),
        changes,
    )
    input_log.record(pending)
    return changes.select("change", *_ROW_KEY, "iv", "iv_status")


def _implied_vols(
    quotes: DataFrame, rates: DataFrame, dividends: DataFrame
) -> DataFrame:
    salted = quotes.select(
        *_QUOTE_COLUMNS, "dte", salt_from_id("quote_id").alias("_slice")
    )
    deduplicated = (
        sized_by_input(salted, "trade_dt", "_slice").distinct().drop("_slice")
    )
    return with_implied_vol(prepare_quotes(deduplicated, rates, dividends)).withColumn(
        "is_current", lit(True)
    )


def _sides(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("_after", lit(False)).unionByName(
        after.withColumn("_after", lit(True))
    )


def _compare_row_counts(tagged_rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return ``rows_before``, ``rows_after`` and an arbitrary ``example`` row for each key."""
    return tagged_rows.groupBy(*keys).agg(
        count_if(~col("_after")).alias("rows_before"),
        count_if("_after").alias("rows_after"),
        first(
            struct(*(f"`{name}`" for name in tagged_rows.drop("_after").columns))
        ).alias("example"),
    )
