"""Parsing and row-level cleaning of the quote feed."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, xxhash64

from strikeline.functions.dates import utc_date
from strikeline.functions.parsing import compact_date, number
from strikeline.operators.frames import prevent_filter_pushdown, require_columns

QUOTE_FIELDS = (
    "symbol",
    "trade_dt",
    "exp_dt",
    "opt_type",
    "undly_price",
    "strike",
    "mid",
)

_DATE_COLUMNS = ("trade_dt", "exp_dt")
_PRICE_COLUMNS = ("undly_price", "strike", "mid", "bid", "ask")
_OTHER_COLUMN_TYPES = {
    "quote_id": "bigint",
    "volume": "int",
    "open_int": "int",
    "sent_at": "timestamp",
}


def parse_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Parse the string columns of raw quotes and add ``dte``, the calendar days from trade date to expiry.

    Unparseable values become null and no rows are dropped. Already typed and unrecognized columns pass
    through unchanged.
    """
    require_columns(raw_quotes, QUOTE_FIELDS, "the quotes")
    string_columns = {
        name.lower() for name, dtype in raw_quotes.dtypes if dtype == "string"
    }
    parsed_df = raw_quotes.withColumns(
        {name: compact_date(name) for name in _DATE_COLUMNS if name in string_columns}
        | {name: number(name) for name in _PRICE_COLUMNS if name in string_columns}
        | {
            name: col(name).try_cast(dtype)
            for name, dtype in _OTHER_COLUMN_TYPES.items()
            if name in string_columns
        }
    )
    if string_columns.intersection(_DATE_COLUMNS):
        parsed_df = prevent_filter_pushdown(parsed_df, *_DATE_COLUMNS, "mid")
    return with_days_to_expiry(parsed_df)


def filter_by_trade_dates(quotes: DataFrame, trade_dates: Iterable[date]) -> DataFrame:
    """Filter raw or parsed quotes by trade date. Apply before ``parse_quotes`` to get predicate pushdown."""
    is_raw = _is_raw(quotes)
    literals = [
        f"'{day}'".replace("-", "") if is_raw else f"DATE '{day}'"
        for day in trade_dates
    ]
    return quotes.filter(
        f"trade_dt IN ({', '.join(literals)})" if literals else "false"
    )


def get_trade_dates(quotes: DataFrame) -> DataFrame:
    """Return the distinct ``trade_dt`` values of raw or parsed quotes, deduplicating before parsing."""
    dates_df = quotes.select("trade_dt").distinct()
    return (
        dates_df.withColumn("trade_dt", compact_date("trade_dt"))
        if _is_raw(quotes)
        else dates_df
    )


def chain_hash(quotes: DataFrame) -> Column:
    """Return a 64-bit hash of the chain key without parsing dates. Raw and parsed quotes hash identically."""
    is_raw = quotes.select("trade_dt").dtypes[0][1] == "string"
    date_to_int_sql = (
        "try_cast({0} AS int)"
        if is_raw
        else "year({0}) * 10000 + month({0}) * 100 + day({0})"
    )
    return xxhash64(
        "symbol",
        *(expr(date_to_int_sql.format(name)) for name in _DATE_COLUMNS),
        "opt_type",
    )


def with_days_to_expiry(df: DataFrame, since: str = "trade_dt") -> DataFrame:
    """Add ``dte``, which is zero on the day of expiry and negative after it."""
    return df.withColumn("dte", datediff("exp_dt", since))


def with_contract_terms(
    quotes: DataFrame, pos_size: int = 1, multiplier: int = 100
) -> DataFrame:
    """Treat each quote as a position of ``pos_size`` contracts on ``multiplier`` shares."""
    return quotes.withColumns(
        {"pos_size": lit(pos_size), "multiplier": lit(multiplier)}
    )


def drop_zero_or_null_mids(quotes: DataFrame) -> DataFrame:
    """Drop quotes whose mid is zero or null. Negative mids are kept so the solver can report them."""
    return quotes.filter(has_nonzero_mid())


def has_nonzero_mid() -> Column:
    """Return whether a parsed quote has a nonzero mid, or null if the mid is null."""
    return col("mid") != 0


def is_usable() -> Column:
    """Return whether a parsed quote is an unexpired call or put with a symbol and positive prices. Never null."""
    return expr("""coalesce(symbol IS NOT NULL AND dte >= 0 AND opt_type IN ('C', 'P')
                    AND undly_price > 0 AND strike > 0 AND mid > 0, false)""")


def is_late() -> Column:
    """Return whether a parsed quote was sent on a later UTC date than its trade date. Never null."""
    return coalesce(utc_date("sent_at") > col("trade_dt"), lit(False))


def is_two_sided() -> Column:
    """Return whether a parsed quote has a positive ask and a bid between zero and the ask, inclusive."""
    return expr("bid >= 0 AND bid <= ask AND ask > 0")


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Return the parsed quotes that satisfy ``is_usable``."""
    return prevent_filter_pushdown(quotes, "undly_price", "strike").filter(is_usable())


def _is_raw(quotes: DataFrame) -> bool:
    return (
        require_columns(quotes, QUOTE_FIELDS, "the quotes")
        .select("trade_dt")
        .dtypes[0][1]
        == "string"
    )
