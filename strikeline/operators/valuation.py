"""Row-level implied volatility, model value and risk measures. None of these operators shuffle.

Inputs require ``opt_type``, ``undly_price``, ``strike``, ``dte``, ``rf_rate`` and ``div_rate``. Any type other
than exactly ``C`` is treated as a put. Rows that cannot be priced get nulls instead of failing the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from strikeline.functions.conventions import (
    MEASURES,
    TEXTBOOK,
    INTERMEDIATE_FORMULAS,
    PricingConvention,
)
from strikeline.kernels.arrow import apply_column_kernel
from strikeline.kernels.volatility import solve_volatility
from strikeline.operators.frames import prevent_filter_pushdown, with_formulas

# The range of annualized volatilities that the solver searches.
MIN_VOL = 0.0001
MAX_VOL = 5.0
IV_STATUSES = ("ok", "invalid_input", "below_bound", "above_bound", "out_of_bracket")

_PRICE_BOUNDS = {
    "_spot_value": "undly_price * exp(-div_rate * (dte / 365))",
    "_strike_value": "strike * exp(-rf_rate * (dte / 365))",
    "_intrinsic": "greatest(IF(opt_type = 'C', 1, -1) * (_spot_value - _strike_value), 0)",
    "_obstacle": """
        CASE WHEN (undly_price > 0 AND strike > 0 AND dte > 0 AND abs(mid) < double('infinity')
                   AND _spot_value < double('infinity') AND _strike_value < double('infinity')) IS NOT TRUE
                  THEN 'invalid_input'
             WHEN mid <= _intrinsic THEN 'below_bound'
             WHEN mid >= IF(opt_type = 'C', _spot_value, _strike_value) THEN 'above_bound'
        END""",
}


def with_implied_vol(
    df: DataFrame, min_vol: float = MIN_VOL, max_vol: float = MAX_VOL
) -> DataFrame:
    """Add ``iv``, the volatility at which the model value equals ``mid``, and the solver status ``iv_status``.

    The status is ``invalid_input`` for a missing or invalid input, ``below_bound`` or ``above_bound`` for a mid
    that violates the no-arbitrage bounds, ``out_of_bracket`` if the solution lies outside ``min_vol`` to
    ``max_vol``, and ``ok`` otherwise. Spark checks the bounds; only three values per row go to the root finder.
    """
    iv = apply_column_kernel(
        solve_volatility,
        expr("abs(ln(try_divide(_spot_value, _strike_value)))"),
        expr(
            "IF(_obstacle IS NULL, try_divide(mid - _intrinsic, least(_spot_value, _strike_value)), NULL)"
        ),
        expr("dte / 365"),
        lowest=min_vol,
        highest=max_vol,
    )
    status = expr("coalesce(_obstacle, IF(iv IS NULL, 'out_of_bracket', 'ok'))")
    iv_df = prevent_filter_pushdown(
        with_formulas(df, _PRICE_BOUNDS).withColumn("iv", iv), "iv"
    )
    return iv_df.withColumn("iv_status", status).drop(*_PRICE_BOUNDS)


def with_measures(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    convention: PricingConvention = TEXTBOOK,
) -> DataFrame:
    """Add ``measures``, evaluated at volatility ``iv`` for ``pos_size`` contracts on ``multiplier`` shares."""
    return with_formulas(
        df, {**INTERMEDIATE_FORMULAS, **convention.measures}, keep=measures
    )


def with_analytics(
    prepared_quotes: DataFrame, convention: PricingConvention = TEXTBOOK
) -> DataFrame:
    """Add implied volatility, the model value and all 13 risk measures to prepared quotes."""
    return with_measures(with_implied_vol(prepared_quotes), convention=convention)


def floor_zero_vol(vol: Column) -> Column:
    """Replace a volatility of exactly zero, at which the model is undefined, with ``MIN_VOL``."""
    return when(vol == 0, MIN_VOL).otherwise(vol)
