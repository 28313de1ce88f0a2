"""Core queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strikeline.functions.conventions import (
    AS_WRITTEN,
    MEASURES,
    TEXTBOOK,
    PricingConvention,
)
from strikeline.keys import CONTRACT_DAY_KEY
from strikeline.operators import chains, closing, point_in_time
from strikeline.operators.frames import prevent_filter_pushdown
from strikeline.operators.quotes import QUOTE_FIELDS
from strikeline.operators.valuation import with_implied_vol, with_measures
from strikeline.sources.tables import Tables

QUOTE_COLUMNS = ("quote_id", *QUOTE_FIELDS)
CONTRACT_TERM_COLUMNS = ("pos_size", "multiplier")
RATE_COLUMNS = ("dte", "rf_rate", "div_rate")
ANALYTICS_COLUMNS = ("iv", "iv_status", *MEASURES)


def prepare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed quotes with risk-free and dividend rates, for chains of at least 40 rows."""
    return _load_prepared_quotes(spark, data_dir).select(
        *QUOTE_COLUMNS, "dealer", "remark", *CONTRACT_TERM_COLUMNS, *RATE_COLUMNS
    )


def prepare_quotes_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare quotes using the legacy rate and dividend formulas."""
    return _load_prepared_quotes(spark, data_dir, AS_WRITTEN).select(
        *QUOTE_COLUMNS, *CONTRACT_TERM_COLUMNS, *RATE_COLUMNS
    )


def implied_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the implied volatility and solver status of each prepared quote."""
    return with_implied_vol(_load_prepared_quotes(spark, data_dir)).select(
        *QUOTE_COLUMNS, *RATE_COLUMNS, "iv", "iv_status"
    )


def chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each chain and whether it meets the minimum depth."""
    return chains.chain_depth(*Tables(spark, data_dir).market())


def prepare_quotes_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with the latest rate and dividend known as of its trade date."""
    return point_in_time.point_in_time_rates(*Tables(spark, data_dir).market())


def full_curve_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the risk-free rate for each quoted date and term from all seven tenors."""
    tables = Tables(spark, data_dir)
    return point_in_time.full_curve_rates(tables.quotes(), tables.rates())


def closing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one closing quote per contract and day, with the day's spot price."""
    extra_columns = ("bid", "ask", "volume", "open_int")
    df = closing.with_spot(
        prevent_filter_pushdown(
            Tables(spark, data_dir).closing(extra_columns), "undly_price", "quote_count"
        )
    )
    return df.select(
        *CONTRACT_DAY_KEY,
        "quote_id",
        "undly_price",
        "mid",
        *extra_columns,
        "quote_count",
        "spot"
    )


def closing_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing implied volatility and Greeks per contract and day, with smile points flagged."""
    measures = ("delta", "gamma", "vega", "theta")
    df = with_measures(Tables(spark, data_dir).closing_analytics(), measures)
    return df.select(*QUOTE_COLUMNS, *RATE_COLUMNS, "iv", *measures, "spot", "otm")


def _load_prepared_quotes(
    spark: SparkSession, data_dir: str, convention: PricingConvention = TEXTBOOK
) -> DataFrame:
    return chains.prepare_quotes(*Tables(spark, data_dir).market(), convention)
