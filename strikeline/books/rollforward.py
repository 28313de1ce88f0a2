"""Roll-forward of each book's value between consecutive position snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lead, unix_date

from strikeline.functions.numeric import total
from strikeline.keys import BOOK_DAY_KEY, CONTRACT_KEY

MOVEMENT_COLUMNS = (
    "new_value",
    "resized_value",
    "closed_value",
    "expired_value",
    "market_pnl",
)


def book_value_rollforward(valued_lots: DataFrame) -> DataFrame:
    """Break down each book's change from ``start_value`` to ``end_value`` into the ``MOVEMENT_COLUMNS``.

    A holding is a book's valid lots in one contract. Holdings are pre-aggregated by their own previous and next
    snapshot dates before these are compared with the book's, so no single task processes all rows of a large book.
    """
    preceding_window = Window.partitionBy("book_id").rangeBetween(
        Window.unboundedPreceding, -1
    )
    epoch_day = unix_date("as_of")
    prev_date = F.max("as_of").over(preceding_window.orderBy(epoch_day))
    next_date = F.min("as_of").over(preceding_window.orderBy(-epoch_day))
    holdings = _aggregate_holdings(valued_lots).withColumns(
        {"prev_as_of": prev_date, "next_as_of": next_date}
    )
    amount_exprs = {
        "end_value": "value",
        "new_value": "IF(held_before = prev_as_of, 0, value)",
        "resized_value": "IF(held_before = prev_as_of, resized, 0)",
        "market_pnl": "IF(held_before = prev_as_of, change - resized, 0)",
        "closing": "IF(held_next = next_as_of OR exp_dt <= next_as_of, 0, 0 - value)",
        "expiring": "IF(held_next = next_as_of OR exp_dt > next_as_of, 0, 0 - value)",
    }
    agg_exprs = (total(F.expr(expr)).alias(name) for name, expr in amount_exprs.items())
    book_totals = holdings.groupBy(*BOOK_DAY_KEY, "prev_as_of").agg(*agg_exprs)
    lag_cols = {
        "start_value": "end_value",
        "closed_value": "closing",
        "expired_value": "expiring",
    }
    book_window = Window.partitionBy("book_id").orderBy("as_of")
    rollforward = book_totals.withColumns(
        {name: lag(source).over(book_window) for name, source in lag_cols.items()}
    )
    return rollforward.dropna(subset="prev_as_of").select(
        *BOOK_DAY_KEY, "prev_as_of", "start_value", *MOVEMENT_COLUMNS, "end_value"
    )


def _aggregate_holdings(valued_lots: DataFrame) -> DataFrame:
    """Aggregate each book's daily holdings by expiry and by previous and next holding date.

    Invalid lots contribute only their snapshot date.
    """
    holdings = valued_lots.groupBy(*BOOK_DAY_KEY, *CONTRACT_KEY, "valid").agg(
        F.sum("shares").alias("shares"),
        F.expr("sum(fairvalue * shares) AS value"),
        avg("fairvalue").alias("price"),
    )
    holding_window = Window.partitionBy("book_id", *CONTRACT_KEY, "valid").orderBy(
        "as_of"
    )
    holding_changes = holdings.withColumns(
        {
            "held_before": lag("as_of").over(holding_window),
            "held_next": lead("as_of").over(holding_window),
            "change": col("value") - lag("value").over(holding_window),
            "resized": (col("shares") - lag("shares").over(holding_window))
            * col("price"),
        }
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("value", "change", "resized"))
    return holding_changes.groupBy(
        *BOOK_DAY_KEY, "exp_dt", "held_before", "held_next"
    ).agg(*agg_exprs)
