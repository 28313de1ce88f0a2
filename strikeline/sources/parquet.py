"""Readers and writers for the partitioned Parquet tables that store job results."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from strikeline.workspace import session_setting

# A task that writes more partitions than this falls back to sorting instead of keeping a file open for each.
MAX_OPEN_FILES = 16
SMALL_FILES_PER_PARTITION = 16
SMALL_FILE_ROWS = 2**16


def write_partitioned(
    df: DataFrame, path: str, *by: str, mode: str = "errorifexists"
) -> None:
    """Write ``df`` partitioned on the ``by`` columns. Overwrite mode replaces only the partitions present in ``df``."""
    write_clustered(rebalance(df, *by), path, *by, mode=mode)


def write_clustered(
    df: DataFrame, path: str, *by: str, mode: str = "errorifexists"
) -> None:
    """Write like ``write_partitioned`` but skip the shuffle, for data where each task holds only a few partitions."""
    with session_setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    ):
        df.write.option("partitionOverwriteMode", "dynamic").partitionBy(*by).mode(
            mode
        ).parquet(path)


def replace_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Overwrite the partitions present in ``df``. They are replaced after all are written, so ``df`` may read them.

    Each task writes one file per partition that it holds, so call ``rebalance`` on unclustered data first.
    """
    write_clustered(df, path, *by, mode="overwrite")


def rebalance(df: DataFrame, *by: str) -> DataFrame:
    """Shuffle so that a small partition goes to one task and a skewed one is split across tasks by size."""
    return df.hint("rebalance", *by)


def is_fragmented(df: DataFrame) -> bool:
    """Return whether the stored partitions have enough small files that their next rewrite should compact them."""
    files = df.inputFiles()
    excess_files = len(files) - SMALL_FILES_PER_PARTITION * len(
        {file.rpartition("/")[0] for file in files}
    )
    return excess_files > 0 and excess_files * SMALL_FILE_ROWS > df.count()


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's table in the column order of ``schema``. The result is empty if nothing has been written yet."""
    return _read_parquet(spark, path, path, schema)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str, by: str, values: Iterable
) -> DataFrame:
    """Like ``read_table``, but list and read only the given date or numeric values of the first partition column."""
    return _read_parquet(
        spark, path, f"{path}/{by}={{{','.join(map(str, values))}}}", schema
    )


def collect_distinct_dates(df: DataFrame, day: str) -> list[date]:
    """Collect a column's sorted, distinct, non-null dates. Their number is bounded regardless of the size of ``df``."""
    return sorted(
        row[0] for row in df.select(day).distinct().collect() if row[0] is not None
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute, and with its file system scheme."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def _read_parquet(
    spark: SparkSession, table: str, pattern: str, schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = _glob_paths(spark, pattern)
    if not paths:
        return (
            spark.range(1)
            .filter("false")
            .select(lit(None).cast(schema.toNullable()).alias("row"))
            .select("row.*")
        )
    df = spark.read.schema(schema).option("basePath", table).parquet(*paths)
    return df.selectExpr(*(f"`{name}`" for name in schema.names))


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, on any file system that Spark can read."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or ()]
