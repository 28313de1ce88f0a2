"""Maintain the raw quotes table by merging in the correction feed.

The table is partitioned by ranges of the immutable ``quote_id``, so a merge rewrites only the partitions
affected by new corrections. Each row tracks its latest correction and withdrawn quotes are kept as
tombstones, which makes the merge safe for out-of-order and duplicate corrections.

Quotes are shuffled once, on the initial write. A merge shuffles the corrected rows and copies the rest.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from strikeline.jobs.ledger import ProcessedInputLog
from strikeline.operators.frames import require_columns
from strikeline.operators.quotes import QUOTE_FIELDS
from strikeline.operators.sizing import task_count
from strikeline.operators.skew import IDS_PER_SALT_BUCKET
from strikeline.sources.parquet import (
    is_fragmented,
    read_partitions,
    read_table,
    rebalance,
    write_clustered,
)

IDS_PER_RANGE = 2**20
MAX_RANGES = 2**14
FILES_PER_RANGE = 8
# Approximate merge batch size, which limits how many quote ids are broadcast at a time.
CORRECTIONS_PER_STEP = 2**20

IS_VALID_KIND_EXPR = "coalesce(change_kind IN ('U', 'D'), false)"
ID_RANGE_EXPR = f"int(pmod(quote_id div {IDS_PER_RANGE}, {MAX_RANGES}))"
FILE_BUCKET_EXPR = f"pmod(quote_id div {IDS_PER_SALT_BUCKET}, {FILES_PER_RANGE})"


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return each quote's latest upsert (``U``) or delete (``D``), by ``sent_at`` and then ``correction_id``."""
    columns = ("sent_at", "correction_id", "change_kind", *QUOTE_FIELDS)
    valid = require_columns(
        corrections, ("quote_id", *columns), "the corrections"
    ).filter(IS_VALID_KIND_EXPR)
    return (
        valid.groupBy("quote_id")
        .agg(F.max(struct(*columns)).alias("latest"))
        .select("quote_id", "latest.*")
    )


def deduplicate_by_file(df: DataFrame, row_count: int) -> DataFrame:
    """Add ``id_range`` and ``_file``, repartition by them (sized for about ``row_count`` rows) and deduplicate."""
    bucketed = df.withColumns(
        {"id_range": expr(ID_RANGE_EXPR), "_file": expr(FILE_BUCKET_EXPR)}
    )
    return bucketed.repartition(
        task_count(df.sparkSession, row_count), "id_range", "_file"
    ).distinct()


def store_quotes(raw_quotes: DataFrame, path: str) -> None:
    """Create the table with one row per ``quote_id``."""
    quotes = (
        deduplicate_by_file(raw_quotes, raw_quotes.count())
        .drop("_file")
        .selectExpr(
            "*",
            "'original' AS origin",
            "false AS withdrawn",
            "bigint(NULL) AS correction_id",
            "timestamp(NULL) AS corrected_at",
        )
    )
    write_clustered(quotes, path, "id_range")
    # Write a zero-row file so a merge can read the schema without listing the table, even if the table is empty.
    quotes.drop("id_range").filter("false").write.mode("append").parquet(
        f"{path}/id_range=0"
    )


def merge_corrections(
    corrections: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Merge corrections into the table at ``path`` and return its quotes, excluding withdrawn ones.

    ``corrections`` may be the full feed on every run: those already processed are skipped. Corrections with an
    invalid ``change_kind`` are appended to the table at ``quarantine_path``, once each.
    """
    spark = corrections.sparkSession
    input_log = ProcessedInputLog(path, ("correction_id",))
    schema = spark.read.parquet(f"{path}/id_range=0").schema.add("id_range", "integer")
    pending = input_log.pending(corrections)
    if not pending.isEmpty():
        valid = pending.filter(IS_VALID_KIND_EXPR).withColumn(
            "id_range", expr(f"coalesce({ID_RANGE_EXPR}, -1)")
        )
        for id_ranges in _batch_id_ranges(
            dict(valid.groupBy("id_range").count().collect())
        ):
            stored = read_partitions(spark, path, schema, "id_range", id_ranges)
            _apply_correction_batch(
                valid.filter(col("id_range").between(id_ranges[0], id_ranges[-1])),
                stored,
                path,
            )
        quarantined = read_table(spark, quarantine_path, corrections.schema)
        invalid = (
            pending.filter(f"NOT {IS_VALID_KIND_EXPR}")
            .distinct()
            .join(quarantined, "correction_id", "anti")
        )
        invalid.write.mode("append").parquet(quarantine_path)
        input_log.record(pending)
    return read_table(spark, path, schema).filter("NOT withdrawn")


def _batch_id_ranges(counts: Mapping[int, int]) -> Iterator[list[int]]:
    """Yield sorted id ranges in batches of at most ``CORRECTIONS_PER_STEP`` corrections, unless one range has more."""
    batch, correction_count = [], 0
    for id_range, count in sorted(counts.items()):
        if batch and correction_count + count > CORRECTIONS_PER_STEP:
            yield batch
            batch, correction_count = [], 0
        batch.append(id_range)
        correction_count += count
    if batch:
        yield batch


def _apply_correction_batch(
    corrections: DataFrame, stored: DataFrame, path: str
) -> None:
    changes = get_latest_corrections(corrections).selectExpr(
        "quote_id", "struct(*) AS change"
    )
    corrected_ids = broadcast(corrections.select("quote_id").distinct())
    is_newer = "correction_id IS NULL OR (change.sent_at, change.correction_id) > (corrected_at, correction_id)"
    updates = {name: f"change.{name}" for name in QUOTE_FIELDS} | {
        "origin": "IF(origin IN ('original', 'replaced'), 'replaced', 'inserted')",
        "withdrawn": "change.change_kind = 'D'",
        "correction_id": "change.correction_id",
        "corrected_at": "change.sent_at",
        "id_range": ID_RANGE_EXPR,
    }
    merged = (
        stored.join(corrected_ids, "quote_id", "semi")
        .join(changes, "quote_id", "full")
        .withColumn("applies", expr(f"change IS NOT NULL AND ({is_newer})"))
        .withColumns(
            {
                name: expr(f"IF(applies, {value}, {name})")
                for name, value in updates.items()
            }
        )
    )
    unchanged = stored.join(corrected_ids, "quote_id", "anti")
    output = unchanged.unionByName(
        rebalance(merged.drop("change", "applies"), "id_range")
    )
    write_clustered(
        rebalance(output, "id_range") if is_fragmented(stored) else output,
        path,
        "id_range",
        mode="overwrite",
    )
