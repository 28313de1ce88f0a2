"""Strict parsers for string columns. Each takes a column name and returns null for malformed values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_to_date, when


def number(name: str) -> Column:
    """Parse a finite decimal string such as ``95``, `` 1.25 `` or ``1.2E+01`` as a double.

    Spark's cast also accepts leading or trailing control characters, a type suffix (``1d``), hexadecimal
    strings and non-finite literals. A few comparisons reject these more cheaply than a regular
    expression, which matters because this runs several times for every quote.
    """
    trimmed = f"trim(`{name}`)"
    is_decimal = (
        f"{trimmed} >= '+' AND substr({trimmed}, -1) >= '.' AND substr({trimmed}, -1) <= '9'"
        f" AND NOT contains(`{name}`, 'x') AND NOT contains(`{name}`, 'X')"
    )
    value = f"try_cast(CASE WHEN {is_decimal} THEN `{name}` END AS double)"
    # Exponent overflow yields infinity. Infinity minus itself is NaN, which nanvl maps to null.
    return expr(f"nanvl({value} + ({value} - {value}), NULL)")


def compact_date(name: str) -> Column:
    """Parse a ``yyyyMMdd`` date such as ``20220103``."""
    column = f"`{name}`"
    matches_format = f"octet_length({column}) = 8 AND {column} > '0001' AND substr({column}, 8) BETWEEN '0' AND '9'"
    iso_date = f"concat(substr({column}, 1, 4), '-', substr({column}, 5, 2), '-', substr({column}, 7))"
    return expr(f"try_cast(CASE WHEN {matches_format} THEN {iso_date} END AS date)")


def dotted_date(name: str) -> Column:
    """Parse a ``d.M.yyyy`` date with optional zero padding, such as ``03.01.2022`` or ``3.1.2022``."""
    return _try_parse_date(name, r"\A\d\d?\.\d\d?\.(?!0000)\d{4}\z", "d.M.yyyy")


def month_name_date(name: str) -> Column:
    """Parse a ``MMM d, yyyy`` date such as ``Dec 31, 2021``. The English month abbreviation is case-insensitive."""
    return _try_parse_date(name, r"\A[A-Za-z]{3} \d\d?, (?!0000)\d{4}\z", "MMM d, yyyy")


def _try_parse_date(name: str, regex: str, date_format: str) -> Column:
    return when(col(name).rlike(regex), try_to_date(name, date_format))
