"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayname,
    floor,
    substring,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def weekday_label(date: Column | str) -> Column:
    """Return the weekday abbreviation: ``Mo``, ``Tu``, ``We``, ``Th``, ``Fr``, ``Sa`` or ``Su``."""
    return substring(dayname(date), 1, 2)
