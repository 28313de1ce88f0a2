"""An SCD Type 2 audit history of all quote versions, supporting point-in-time queries.

Like the corrected quotes, the table is partitioned by ``quote_id`` range. Each version keeps its source timestamp
so that late corrections can be ordered correctly, and a load overwrites only partitions with new versions.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, row_number

from strikeline.jobs.corrections import (
    ID_RANGE_EXPR,
    IS_VALID_KIND_EXPR,
    deduplicate_by_file,
)
from strikeline.operators.quotes import QUOTE_FIELDS
from strikeline.operators.skew import join_on_keys
from strikeline.sources.parquet import read_partitions, read_table, replace_partitions

_VERSION_KEY = ("quote_id", "correction_id")
_VERSION_COLUMNS = (
    "quote_id",
    "version_kind",
    "correction_id",
    *QUOTE_FIELDS,
    "sent_at",
)
_QUOTE_FIELDS_DDL = ", ".join(f"{name} string" for name in QUOTE_FIELDS)
_HISTORY_SCHEMA = (
    f"quote_id bigint, version_no int, version_kind string, correction_id bigint, {_QUOTE_FIELDS_DDL},"
    " valid_from timestamp, valid_to timestamp, sent_at timestamp"
)


def load_versions(quotes: DataFrame, corrections: DataFrame, path: str) -> None:
    """Merge raw quotes and corrections into the history at ``path``. Loads are idempotent and order-independent."""
    spark = quotes.sparkSession
    originals = quotes.withColumns(
        {"version_kind": lit("original"), "correction_id": expr("bigint(NULL)")}
    )
    changes = corrections.filter(IS_VALID_KIND_EXPR).withColumns(
        {"version_kind": expr("IF(change_kind = 'U', 'corrected', 'withdrawn')")}
        | {name: expr(f"IF(change_kind = 'U', {name}, NULL)") for name in QUOTE_FIELDS}
    )
    incoming = originals.select(*_VERSION_COLUMNS).union(
        changes.select(*_VERSION_COLUMNS)
    )

    def read_matching_partitions(versions: DataFrame) -> DataFrame:
        id_ranges = [
            row[0] for row in versions.selectExpr(ID_RANGE_EXPR).distinct().collect()
        ]
        return read_partitions(
            spark, path, _HISTORY_SCHEMA, "id_range", id_ranges
        ).select(*_VERSION_COLUMNS)

    new_versions = join_on_keys(
        incoming,
        read_matching_partitions(incoming).select(*_VERSION_KEY),
        _VERSION_KEY,
        "anti",
        nullable=["correction_id"],
    )
    existing = read_matching_partitions(new_versions)
    versions = deduplicate_by_file(
        existing.union(new_versions), existing.count() + incoming.count()
    )
    replace_partitions(
        _with_validity_intervals(versions).drop("_file"), path, "id_range"
    )


def read_version_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored versions. Each is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    return read_table(spark, path, _HISTORY_SCHEMA).drop("sent_at")


def quotes_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``, excluding quotes that were withdrawn by then."""
    is_valid = (col("valid_from") <= as_of) & coalesce(
        col("valid_to") > as_of, lit(True)
    )
    return history.filter(is_valid & (col("version_kind") != "withdrawn"))


def _with_validity_intervals(versions: DataFrame) -> DataFrame:
    """Add ``version_no``, ``valid_from`` and ``valid_to``.

    The original always sorts first. A correction with an earlier timestamp takes effect at the original's timestamp.
    """
    # The ID determines the file, so including both lets the window reuse the existing partitioning by file.
    quote_window = Window.partitionBy("quote_id", "id_range", "_file")
    version_window = quote_window.orderBy(
        col("correction_id").isNotNull(), "sent_at", "correction_id"
    )
    numbered = versions.withColumns(
        {
            "version_no": row_number().over(version_window),
            "valid_from": F.max("sent_at").over(version_window),
        }
    )
    return numbered.withColumn("valid_to", lead("valid_from").over(version_window))
