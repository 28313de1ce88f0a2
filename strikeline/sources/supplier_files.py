"""Parse supplier quote files with differing column layouts in a single job.

A delivery is a row with ``file_id``, ``file_name``, ``sent_at`` and the full file contents in ``csv_text``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    desc,
    expr,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    substring,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from strikeline.functions.parsing import compact_date, number
from strikeline.operators.frames import require_columns
from strikeline.operators.quotes import QUOTE_FIELDS
from strikeline.sources.csv_files import QUOTE_HEADER
from strikeline.sources.parquet import qualify_path

# Large files are split into chunks of this many lines, which are parsed in parallel.
LINES_PER_CHUNK = 4096

_LINE_ENDINGS_PATTERN = r"(?:\r?\n)++"
_LEADING_BLANK_LINES_PATTERN = r"\A\uFEFF?(?:\r?\n)*+"
# Matches a comma and the field after it. An unterminated quoted field extends to the end of the line.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'


def read_supplier_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under ``folder`` as deliveries, named by relative path and dated by modification time."""
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        replace("path", lit(f"{qualify_path(spark, folder)}/")).alias("file_name"),
        col("modificationTime").alias("sent_at"),
        col("content").cast("string").alias("csv_text"),
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per file name. Each partition is deduplicated locally before the shuffle."""
    require_columns(
        deliveries, ("file_id", "file_name", "sent_at", "csv_text"), "the deliveries"
    )
    recency_window = Window.partitionBy("file_name").orderBy(
        desc("sent_at"), desc("file_id")
    )
    return (
        deliveries.withColumn("_age", row_number().over(recency_window))
        .filter("_age = 1")
        .drop("_age")
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into one row per data line, or per file with a bad header, each with a ``status``.

    A header is bad unless it contains each quote column exactly once, and a line is ``malformed`` if its field
    count differs from the header's. Invalid rows keep their ``raw_text``; ``ok`` rows contain a typed quote.
    """
    files_df = (
        deliveries.withColumn(
            "lines",
            split(
                regexp_replace("csv_text", _LEADING_BLANK_LINES_PATTERN, ""),
                _LINE_ENDINGS_PATTERN,
            ),
        )
        .withColumn(
            "names",
            transform(
                _split_csv_line(get("lines", 0)),
                lambda name: upper(trim(_unquote_field(name))),
            ),
        )
        .withColumn("known", F.filter("names", lambda name: name.isin(*QUOTE_HEADER)))
        .withColumns(
            {
                "readable": sort_array("known").eqNullSafe(lit(sorted(QUOTE_HEADER))),
                "width": size("names"),
                "places": array(
                    *(
                        array_position("names", name).cast("int") - 1
                        for name in QUOTE_HEADER
                    )
                ),
            }
        )
    )
    lines_expr = (
        "IF(readable, array_remove(slice(lines, 2, size(lines)), ''), array(csv_text))"
    )
    lines_df = (
        files_df.selectExpr("*", f"posexplode({lines_expr}) AS (line_no, text)")
        .repartition("file_id", expr(f"line_no div {LINES_PER_CHUNK}"))
        .withColumn("fields", when(col("readable"), _split_csv_line(col("text"))))
        .withColumn(
            "status",
            expr(
                "IF(readable, IF(size(fields) = width, 'ok', 'malformed'), 'bad_header')"
            ),
        )
    )
    field_exprs = {
        name: expr(f"IF(status = 'ok', fields[places[{i}]], NULL)")
        for i, name in enumerate(QUOTE_FIELDS)
    }
    typed_df = (
        lines_df.withColumns(field_exprs)
        .withColumns(
            {name: nullif(_unquote_field(col(name)), lit("")) for name in QUOTE_FIELDS}
        )
        .withColumns({name: compact_date(name) for name in ("trade_dt", "exp_dt")})
        .withColumns({name: number(name) for name in ("undly_price", "strike", "mid")})
    )
    raw_text_expr = "IF(status = 'ok', NULL, text) AS raw_text"
    return typed_df.selectExpr(
        "file_id", "file_name", "sent_at", "status", *QUOTE_FIELDS, raw_text_expr
    )


def _split_csv_line(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
