"""Lot-level valuation and risk at the desk's marks, mark-to-market and expiry settlement."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from strikeline.functions.conventions import MEASURES
from strikeline.functions.numeric import is_finite, total
from strikeline.keys import BOOK_DAY_KEY, CONTRACT_KEY, EXPIRY_KEY
from strikeline.operators.frames import require_columns
from strikeline.operators.quotes import with_days_to_expiry
from strikeline.operators.running import as_of
from strikeline.operators.skew import salted_lookup_join, salted_join
from strikeline.operators.strikes import with_nearest_knots
from strikeline.operators.valuation import floor_zero_vol, with_measures

# Maps the desk's mark columns to the pricing model's input columns.
MARK_COLUMN_MAPPING = {
    "mark_spot": "undly_price",
    "mark_rate": "rf_rate",
    "mark_yield": "div_rate",
}
POSITION_MEASURES = tuple(name for name in MEASURES if name != "decay_rate")


def value_positions(
    positions: DataFrame, measures: Sequence[str] = POSITION_MEASURES
) -> DataFrame:
    """Add ``dte``, ``shares``, ``vol``, ``valid`` and the requested measures, computed at the desk's marks.

    A lot is valid if all its inputs are finite and its spot, strike, days to expiry and volatility are positive.
    Invalid lots are kept with null measures. Risk measures scale with ``shares``, so short lots flip the sign.
    """
    require_columns(
        positions,
        (
            "as_of",
            *CONTRACT_KEY,
            "pos_size",
            "multiplier",
            *MARK_COLUMN_MAPPING,
            "mark_vol",
        ),
        "the positions",
    )
    lots = with_days_to_expiry(positions, since="as_of").withColumns(
        {name: col(mark) for mark, name in MARK_COLUMN_MAPPING.items()}
        | {
            "shares": expr("double(pos_size) * multiplier"),
            "vol": when(is_finite("mark_vol"), floor_zero_vol(col("mark_vol"))),
        }
    )
    all_finite = reduce(
        and_, map(is_finite, (*MARK_COLUMN_MAPPING, "strike", "shares"))
    )
    all_positive = expr("mark_spot > 0 AND strike > 0 AND dte > 0 AND vol > 0")
    validated = lots.withColumn(
        "valid", coalesce(all_finite & all_positive, lit(False))
    )
    return with_measures(
        validated.withColumn("iv", expr("IF(valid, vol, NULL)")), measures
    )


def with_repricing_gain(valued_lots: DataFrame, spot: str, vol: str) -> DataFrame:
    """Reprice each lot at the SQL expressions ``spot`` and ``vol`` and add the resulting P&L as ``gain``."""
    shocked = valued_lots.withColumns(
        {"undly_price": expr(spot), "iv": expr(vol), "value_before": col("fairvalue")}
    )
    return with_measures(shocked, ["fairvalue"]).withColumn(
        "gain", expr("shares * (fairvalue - value_before)")
    )


def mark_to_market(positions: DataFrame, closing_quotes: DataFrame) -> DataFrame:
    """Compare each lot's model value with its contract's latest closing quote, with no staleness limit."""
    prices = closing_quotes.select(*CONTRACT_KEY, "trade_dt", "quote_id", "mid")
    quoted_lots = salted_lookup_join(
        positions,
        (*CONTRACT_KEY, "as_of"),
        "position_id",
        lambda lookup_keys: as_of(
            lookup_keys, prices, CONTRACT_KEY, asked_on="as_of", known_on="trade_dt"
        ),
        how="left",
    )
    return value_positions(quoted_lots, ["fairvalue"]).selectExpr(
        "position_id",
        *BOOK_DAY_KEY,
        "quote_id",
        "datediff(as_of, trade_dt) AS quote_age",
        "mid",
        "mid * shares AS market_value",
        "fairvalue * shares AS model_value",
        "model_value - market_value AS valuation_gap",
    )


def mark_vol_check(positions: DataFrame, smiles: DataFrame) -> DataFrame:
    """Compare each lot's marked volatility with the market smile for the same expiry and date.

    ``market_vol`` is linearly interpolated by strike, so the contract itself need not be quoted. It is null outside
    the smile's strike range. ``overstatement`` is the value the lot would lose if marked at that volatility.
    """
    knots = smiles.select(*EXPIRY_KEY, "strike", "iv")

    def with_market_vol(lookup_keys: DataFrame) -> DataFrame:
        query_points = lookup_keys.withColumn("trade_dt", col("as_of")).dropna(
            subset=[*EXPIRY_KEY, "strike"]
        )
        is_knot = col("iv").isNotNull()
        interpolated = with_nearest_knots(
            query_points.unionByName(knots, allowMissingColumns=True),
            EXPIRY_KEY,
            "strike",
            "iv",
            is_knot,
        )
        return interpolated.filter(~is_knot).selectExpr(
            *lookup_keys.columns, "on_curve AS market_vol"
        )

    lots = salted_lookup_join(
        positions,
        ("symbol", "as_of", "exp_dt", "strike"),
        "position_id",
        with_market_vol,
        "left",
    )
    repriced = with_repricing_gain(
        value_positions(lots, ["fairvalue"]), spot="mark_spot", vol="market_vol"
    )
    return repriced.selectExpr(
        "position_id",
        *BOOK_DAY_KEY,
        "symbol",
        "vol",
        "market_vol",
        "vol - market_vol AS vol_gap",
        "-gain AS overstatement",
    )


def filter_expiring_lots(positions: DataFrame) -> DataFrame:
    """Return the lots held on their expiry date."""
    return positions.filter("exp_dt = as_of")


def expiry_settlement(positions: DataFrame, spots: DataFrame) -> DataFrame:
    """Compute the cash settlement of expiring lots per book and day, at that day's spot price.

    Lots with a missing spot, invalid strike or missing size are counted but not settled.
    """
    expiring = filter_expiring_lots(positions)
    closing_spots = spots.withColumnRenamed("trade_dt", "as_of")
    can_settle = is_finite("strike") & expr(
        "strike > 0 AND spot * pos_size * multiplier IS NOT NULL"
    )
    payoff = when(
        can_settle,
        expr("greatest(IF(opt_type = 'C', spot - strike, strike - spot), 0)"),
    )
    lots = salted_join(
        expiring, closing_spots, ["symbol", "as_of"], "position_id", "left"
    ).withColumn("payoff", payoff)
    return lots.groupBy(*BOOK_DAY_KEY).agg(
        count("*").alias("expiring_count"),
        expr("count_if(payoff IS NULL)").alias("unsettled_count"),
        expr("count_if(payoff > 0)").alias("exercised_count"),
        total(expr("payoff * pos_size * multiplier")).alias("cash_amount"),
    )
