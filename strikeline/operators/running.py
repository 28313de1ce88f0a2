"""Time series operators: running aggregates over a single series and as-of joins by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, least, struct, year


def compute_running_aggregates(
    df: DataFrame,
    date_col: str,
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Replace ``columns`` with their running aggregate over all rows up to and including each row's date.

    ``agg_fn`` must be able to merge its own partial results, like a maximum or a sketch union.
    The series has no partition key, so the window is partitioned by year and each year is seeded with the
    aggregates of the previous years. Rows with a null date are dropped.
    """
    dated_df = df.filter(col(date_col).isNotNull())
    non_null_df = dated_df.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in columns)
    )
    yearly_df = non_null_df.groupBy(year(date_col).alias("_year")).agg(
        *(agg_fn(name).alias(name) for name in columns)
    )
    max_year = non_null_df.agg(F.max(year(date_col))).scalar()
    carryover_df = (
        yearly_df.withColumn("_last_year", max_year)
        .filter("_year < _last_year")
        .selectExpr("explode(sequence(_year + 1, _last_year)) AS _year", *columns)
    )
    running_window = Window.partitionBy("_year").orderBy(
        col(date_col).asc_nulls_first()
    )
    return (
        dated_df.withColumn("_year", least(year(date_col), max_year))
        .unionByName(carryover_df, allowMissingColumns=True)
        .withColumns({name: agg_fn(name).over(running_window) for name in columns})
        .filter(col(date_col).isNotNull())
        .drop("_year")
    )


def forward_fill(df: DataFrame, date_col: str, columns: Sequence[str]) -> DataFrame:
    """Replace each column with its latest non-null value as of the row's date. Ties take the highest value."""
    dated_values_df = df.withColumns(
        {
            name: expr(f"IF({name} IS NULL, NULL, struct({date_col}, {name} AS value))")
            for name in columns
        }
    )
    filled_df = compute_running_aggregates(dated_values_df, date_col, columns, F.max)
    return filled_df.withColumns({name: col(f"{name}.value") for name in columns})


def as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    asked_on: str,
    known_on: str,
) -> DataFrame:
    """As-of join each row to the latest version of its key with ``known_on`` on or before ``asked_on``.

    Both sides are unioned and sorted per key, so there is no range join and no lookback limit. Reduce them
    to a few rows per key and day first. The added columns are null if no version matches or a key is null.
    """
    value_columns = [name for name in versions.columns if name not in keys]
    version_structs_df = versions.dropna(subset=[*keys, known_on]).select(
        *keys, col(known_on).alias(asked_on), struct(*value_columns).alias("_version")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(asked_on, col("_version").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(version_structs_df, allowMissingColumns=True)
        .withColumn("_latest", last("_version", ignorenulls=True).over(running_window))
        .filter(col("_version").isNull())
        .select(*df.columns, "_latest.*")
    )
