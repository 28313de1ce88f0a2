"""Black-Scholes-Merton formulas as SQL expressions over the columns of a quote table.

Each formula may reference the intermediate terms and any measure listed before it. ``fairvalue`` is per share and
the risk measures are per position; vega is per volatility point, theta per day, charm and color per year.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from strikeline.functions.normal import normal_pdf, normal_cdf

# A row that cannot be priced gets a null ``_years``, which propagates to every measure.
INTERMEDIATE_FORMULAS = {
    "_years": "CASE WHEN dte > 0 AND iv > 0 AND undly_price > 0 AND strike > 0 THEN dte / 365 END",
    "_side": "IF(opt_type = 'C', 1D, -1D)",
    "_shares": "double(pos_size) * multiplier",
    "_carry": "rf_rate - div_rate",
    "_yield_discount": "exp(-div_rate * _years)",
    "_total_vol": "nullif(iv * sqrt(_years), 0)",
    "_d1": "(ln(try_divide(undly_price, strike)) + _carry * _years) / _total_vol + 0.5D * _total_vol",
    "_d2": "_d1 - _total_vol",
    "_density": normal_pdf("_d1"),
    "_n1": normal_cdf("_side * _d1"),
    "_n2": normal_cdf("_side * _d2"),
    # Value per share = spot * _spot_weight + strike * _strike_weight.
    "_spot_weight": "_side * _yield_discount * _n1",
    "_strike_weight": "-_side * exp(-rf_rate * _years) * _n2",
    # Derivatives of log total volatility and of d1 with respect to years to expiry.
    "_vol_growth": "0.5D / _years",
    "_d1_growth": "_carry / _total_vol - _d2 * _vol_growth",
}


@dataclass(frozen=True)
class PricingConvention:
    """Formulas for a quote's risk-free and dividend rates (from market data) and value and Greeks (from volatility)."""

    rates: Mapping[str, str]
    measures: Mapping[str, str]


# The 1M and 12M rate tenors are 30 and 360 days, a year has 365 days, and weighted vega is normalized to 22 days.
TEXTBOOK = PricingConvention(
    rates={
        "rf_rate": "(r_1m + (dte - 30) * (r_12m - r_1m) / 330) / 100",
        "div_rate": "div_value",
    },
    measures={
        "fairvalue": "undly_price * _spot_weight + strike * _strike_weight",
        "delta": "_spot_weight * _shares",
        "vega": "0.01D * undly_price * _yield_discount * _density * sqrt(_years) * _shares",
        "theta": """(undly_price * (div_rate * _spot_weight - _yield_discount * _density * _total_vol * _vol_growth)
                     + rf_rate * strike * _strike_weight) * _shares / 365""",
        "gamma": "_yield_discount * _density * _shares / undly_price / _total_vol",
        "dual_delta": "_strike_weight * _shares",
        "charm": "(div_rate * _spot_weight - _yield_discount * _density * _d1_growth) * _shares",
        "color": "-gamma * (div_rate + _vol_growth + _d1 * _d1_growth)",
        "vomma": "vega * _d1 * _d2 / iv",
        "vanna": "vega / undly_price * (1 - _d1 / _total_vol)",
        "decay_rate": "try_divide(try_divide(theta, _shares), fairvalue)",
        "zomma": "gamma * (_d1 * _d2 - 1) / iv",
        "wtvega": "vega * sqrt(try_divide(22, dte))",
        "speed": "-gamma / undly_price * (1 + _d1 / _total_vol)",
    },
)


def _finite_or_null(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < double('infinity') THEN {expr} END"


_DIVIDEND_GROWTH = "(1 + try_divide(div_value, undly_price))"

# Legacy formulas, kept for users who need to reproduce historical results. The deviations from the
# textbook are intentional: ``dte`` and ``r_12m`` are swapped, the yield is treated as a cash amount,
# delta, vega and gamma omit the yield discount, theta uses the carry as its rate, puts use the call
# charm formula, color has a different denominator, and vomma multiplies probabilities instead of d1 and d2.
AS_WRITTEN = PricingConvention(
    rates={
        "rf_rate": _finite_or_null("(r_1m + (r_12m - 30) * (dte - r_1m) / 330) / 100"),
        "div_rate": _finite_or_null(
            f"pow(IF({_DIVIDEND_GROWTH} > 0, {_DIVIDEND_GROWTH}, NULL), dte / 365) - 1"
        ),
    },
    measures={
        **TEXTBOOK.measures,
        "delta": "_side * _n1 * _shares",
        "vega": "undly_price * _density * sqrt(_years) * _shares / 100",
        "theta": """(-undly_price * _density * _total_vol * _vol_growth
                     - _side * _carry * strike * exp(-_carry * _years) * _n2) * _shares / 365""",
        "gamma": "_density * _shares / undly_price / _total_vol",
        "charm": "_yield_discount * (div_rate * IF(_side > 0, _n1, 1 - _n1) - _density * _d1_growth) * _shares",
        "color": "-_yield_discount * gamma * (1 + 2 * _years * (div_rate + _d1 * _d1_growth)) / undly_price",
        "vomma": "vega * IF(_side > 0, _n1 * _n2, (1 - _n1) * (1 - _n2)) / iv",
    },
)

CONVENTIONS = {"textbook": TEXTBOOK, "as_written": AS_WRITTEN}
MEASURES = tuple(TEXTBOOK.measures)
