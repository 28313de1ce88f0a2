"""Detection of stale closing prices and implied volatility outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lag, lead, when

from strikeline.keys import CONTRACT_KEY, CONTRACT_DAY_KEY, EXPIRY_KEY
from strikeline.operators.frames import with_formulas


def stale_quote_runs(closing_quotes: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive closing quotes whose mid is unchanged while the spot moves."""
    contract_window = Window.partitionBy(*CONTRACT_KEY).orderBy("trade_dt")
    flagged_df = closing_quotes.withColumns(
        {
            "starts_run": ~col("mid").eqNullSafe(lag("mid").over(contract_window)),
            "goes_on": col("mid") == lead("mid").over(contract_window),
        }
    )
    runs_df = (
        flagged_df.filter("goes_on OR NOT starts_run")
        .withColumn(
            "first_dt",
            F.max(when(col("starts_run"), col("trade_dt"))).over(contract_window),
        )
        .groupBy(*CONTRACT_KEY, "first_dt")
        .agg(
            F.max("trade_dt").alias("last_dt"),
            count("*").alias("quoted_days"),
            F.max("mid").alias("mid"),
            F.min("spot").alias("spot_low"),
            F.max("spot").alias("spot_high"),
        )
    )
    return runs_df.filter(f"quoted_days >= {min_days} AND spot_low < spot_high")


def iv_outliers(smiles: DataFrame) -> DataFrame:
    """Find smile points whose implied volatility is more than 20% from the median of neighbouring strikes."""
    outliers_df = with_neighbour_iv(smiles).filter(is_outlier())
    return outliers_df.select(
        "quote_id", *CONTRACT_DAY_KEY, "iv", "neighbour_iv", "iv_ratio"
    )


def drop_outliers(smiles: DataFrame) -> DataFrame:
    """Drop the smile points that ``iv_outliers`` reports."""
    return (
        with_neighbour_iv(smiles).filter(~is_outlier()).drop("neighbour_iv", "iv_ratio")
    )


def with_neighbour_iv(smiles: DataFrame) -> DataFrame:
    """Add the median ``neighbour_iv`` of up to three strikes on each side, and the point's ``iv_ratio`` to it.

    Both are null for a point with fewer than two neighbours on either side.
    """
    smile_window = Window.partitionBy(*EXPIRY_KEY).orderBy("strike")
    neighbour_ivs = array(
        *(lag("iv", offset).over(smile_window) for offset in (3, 2, 1, -1, -2, -3))
    )
    temp_formulas = {
        "_count": "IF(_around[1] + _around[4] IS NULL, NULL, 4 + nvl2(_around[0], 1, 0) + nvl2(_around[5], 1, 0))",
        "_falling": "sort_array(_around, false)",
    }
    output_formulas = {
        "neighbour_iv": "(_falling[int((_count - 1) / 2)] + _falling[int(_count / 2)]) / 2",
        "iv_ratio": "iv / neighbour_iv",
    }
    return with_formulas(
        smiles.withColumn("_around", neighbour_ivs), temp_formulas | output_formulas
    ).drop("_around", *temp_formulas)


def is_outlier() -> Column:
    """Return whether a row from ``with_neighbour_iv`` is an outlier. Never null."""
    return expr("coalesce(iv_ratio < 0.8D OR iv_ratio > 1.2D, false)")
