"""Interest rates and dividend yields: parsing, forward filling and joining to quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, year

from strikeline.functions.conventions import TEXTBOOK, PricingConvention
from strikeline.functions.dates import weekday_label
from strikeline.functions.parsing import dotted_date, month_name_date, number
from strikeline.operators.frames import require_columns, with_formulas
from strikeline.operators.running import forward_fill

# The tenors of the money-market curve and their lengths in days.
TENOR_DAYS = {
    "r_on": 1,
    "r_1w": 7,
    "r_1m": 30,
    "r_2m": 60,
    "r_3m": 90,
    "r_6m": 180,
    "r_12m": 360,
}
# The tenors that are often left unpublished.
SPARSE_TENORS = ("r_on", "r_1w", "r_2m")
MARKET_INPUT_COLUMNS = ("r_1m", "r_12m", "div_value")


def parse_rates(raw: DataFrame) -> DataFrame:
    """Parse each raw row into ``rate_dt``, ``week_day`` and the available tenor rates, in percent."""
    require_columns(raw, ("rate_date", "r_1m", "r_12m"), "the rates")
    date = dotted_date("rate_date")
    tenors = (number(name).alias(name) for name in TENOR_DAYS if name in raw.columns)
    return raw.select(
        date.alias("rate_dt"), weekday_label(date).alias("week_day"), *tenors
    )


def forward_fill_rates(
    rates: DataFrame, tenors: Sequence[str] = SPARSE_TENORS
) -> DataFrame:
    """Forward-fill each tenor in date order rather than file order, to avoid look-ahead bias.

    Leading nulls are not filled. Rows without a date pass through unchanged and never supply fill values.
    """
    fill_cols = {name: f"_known_{name}" for name in tenors}
    fill_input = rates.withColumns(
        {fill_col: col(name) for name, fill_col in fill_cols.items()}
    )
    filled = forward_fill(fill_input, "rate_dt", list(fill_cols.values())).withColumns(
        {name: coalesce(name, fill_col) for name, fill_col in fill_cols.items()}
    )
    return filled.select(*rates.columns).unionByName(
        rates.filter(col("rate_dt").isNull())
    )


def parse_dividends(raw: DataFrame) -> DataFrame:
    """Parse each raw row into ``symbol``, ``div_dt``, ``div_year`` and the dividend yield ``div_value``."""
    require_columns(raw, ("symbol", "div_date", "div_value"), "the dividends")
    date = month_name_date("div_date")
    return raw.select(
        "symbol",
        date.alias("div_dt"),
        year(date).alias("div_year"),
        number("div_value").alias("div_value"),
    )


def join_rates(df: DataFrame, rates: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to every rate curve for its trade date, adding ``r_1m`` and ``r_12m``."""
    return df.join(
        rates.selectExpr("rate_dt AS trade_dt", "r_1m", "r_12m"), "trade_dt", how
    )


def join_dividends(
    df: DataFrame, dividends: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every dividend yield for its symbol and trade year, adding ``div_value``.

    Annual yields are dated at year end, so this introduces look-ahead bias; ``point_in_time`` avoids it.
    """
    yields = dividends.selectExpr("symbol AS _symbol", "div_year AS _year", "div_value")
    return df.join(
        yields, expr("symbol = _symbol AND year(trade_dt) = _year"), how
    ).drop("_symbol", "_year")


def join_market_data(
    df: DataFrame, rates: DataFrame, dividends: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rates and dividends to ``df``. Duplicate join keys in either table fan out the rows.

    The dividends table grows with the number of symbols, so there is no broadcast hint. Spark broadcasts a
    table below its size threshold and otherwise shuffles, splitting skewed partitions.
    """
    return join_dividends(join_rates(df, rates, how), dividends, how)


def with_annualized_rates(
    df: DataFrame, convention: PricingConvention = TEXTBOOK
) -> DataFrame:
    """Replace the joined market data columns with annualized ``rf_rate`` and ``div_rate``, as fractions."""
    return with_formulas(df, convention.rates).drop(*MARKET_INPUT_COLUMNS)
