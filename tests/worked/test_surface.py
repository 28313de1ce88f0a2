from math import exp, log, sqrt

import numpy as np

from tests.made_up import price
from tests.worked.market import (
    close,
    compute_contract_measures,
    day,
    make_flat_smile,
    smile,
    make_solvable_quotes,
)


def strip_variance(days):
    """Return the model-free variance of a 95-strike put and a 105-strike call, both priced at 20% volatility."""
    years = days / 365
    weighted_sum = (
        10 * price("P", 100, 95, days, 0.2) / 95**2
        + 10 * price("C", 100, 105, days, 0.2) / 105**2
    )
    return (
        2
        / years
        * (exp(0.02 * years) * weighted_sum + 0.01 * years + 1 - exp(0.01 * years))
    )


def test_forward_volatility_skips_one_sided_smiles_and_requires_increasing_total_variance(
    check,
):
    quotes = (
        smile({90: 0.3, 130: 0.5}, expiry=30)
        + smile({100: 0.9}, expiry=45)
        + make_flat_smile(0.4, expiry=60)
        + make_flat_smile(0.2, expiry=90)
    )
    expected = [
        (30, 0.35, None, None),
        (60, 0.4, day(30), sqrt(2 * 0.4**2 - 0.35**2)),
        (90, 0.2, day(60), None),
    ]
    check("atm_term_structure", "dte atm_iv prev_exp_dt forward_vol", expected, quotes)


def test_constant_maturity_vol_interpolates_total_variance_and_extrapolates_flat(check):
    expected = [(2, 0.2, 0.2, sqrt((0.04 * 60 + 0.09 * 120) / 2 / 90), 0.3, 0.3)]
    quotes = make_flat_smile(0.2, expiry=60) + make_flat_smile(0.3, expiry=120)
    check(
        "constant_maturity_vol",
        "expiry_count iv30 iv60 iv90 iv180 iv360",
        expected,
        quotes,
    )


def test_vol_surface_grid_does_not_extrapolate(check):
    quotes = smile({95: 0.3, 105: 0.2}, expiry=30) + smile(
        {99: 0.4, 101: 0.4}, expiry=70
    )
    expected = [
        (30, 95, 0.3),
        (30, 100, 0.25),
        (30, 105, 0.2),
        (60, 100, sqrt((0.0625 * 30 + 3 * 0.16 * 70) / 4 / 60)),
    ]
    check("vol_surface_grid", "tenor_days moneyness_pct iv", expected, quotes)


def test_skew_interpolates_call_and_put_iv_at_25_delta(check):
    call_iv = np.interp(
        25,
        [
            compute_contract_measures("C", 115, 0.18).delta,
            compute_contract_measures("C", 100, 0.2).delta,
        ],
        [0.18, 0.2],
    )
    put_iv = np.interp(
        25,
        [
            -compute_contract_measures("P", 85, 0.3).delta,
            -compute_contract_measures("P", 99, 0.22).delta,
        ],
        [0.3, 0.22],
    )
    quotes = smile({85: 0.3, 99: 0.22, 100: 0.2, 115: 0.18}) + make_flat_smile(
        0.5, expiry=300
    )
    expected = [
        (0.2, call_iv - put_iv, (call_iv + put_iv) / 2 - 0.2),
        (0.5, None, None),
    ]
    check("delta_skew", "atm_iv risk_reversal butterfly", expected, quotes)


def test_missing_iv_is_filled_from_smile(check):
    unsolvable_quotes = [
        close("C", 90),
        close("C", 95),
        close("C", 50),
        close("P", 150),
        close(expiry=80),
        close(expiry=0),
    ]
    expected = [
        (90, "same_strike", 0.3),
        (95, "between", 0.275),
        (50, "edge", 0.3),
        (150, "edge", 0.2),
        (100, "none", None),
    ]
    check(
        "fill_missing_iv",
        "strike fill_kind filled_iv",
        expected,
        smile({90: 0.3, 110: 0.2}) + unsolvable_quotes,
    )


def test_smile_fit_recovers_quadratic_coefficients_and_requires_five_points(check):
    iv_by_strike = {
        strike: 0.2 - 0.3 * log(strike / 100) + 1.5 * log(strike / 100) ** 2
        for strike in (80, 90, 100, 110, 120)
    }
    quotes = smile(iv_by_strike) + smile(
        dict(list(iv_by_strike.items())[1:]), expiry=90
    )
    check(
        "smile_fit",
        "point_count iv_level iv_slope iv_curvature rmse<1e-6",
        [(5, 0.2, -0.3, 1.5, True)],
        quotes,
    )


def test_median_implied_forward_is_robust_to_one_outlier_pair(check):
    quotes = [
        row
        for strike in (95, 100, 105)
        for row in make_solvable_quotes("C", strike, 0.2)
        + make_solvable_quotes("P", strike, 0.2 + (strike == 95))
    ]
    check(
        "implied_forward",
        "pair_count forward_price implied_yield",
        [(3, 100 * exp(0.01 * 0.2), 0.01)],
        quotes,
    )


def test_box_rate_is_null_for_zero_median_discount_factor_with_many_strikes(check):
    put_mids = [139.88] * 152 + [1] * 209 + [655.91] * 152
    quotes = [
        close(option_type, 50 + offset, mid)
        for offset, put_mid in enumerate(put_mids)
        for option_type, mid in (("C", 1), ("P", put_mid))
    ]
    check(
        "box_spread_rate",
        "strike_count discount_factor=0 box_rate",
        [(513, True, None)],
        quotes,
    )


def test_model_free_volatility_requires_both_wings(check):
    quotes = make_flat_smile(0.2) + smile({105: 0.2, 110: 0.2}, expiry=90)
    check(
        "model_free_vol", "dte model_free_vol", [(73, sqrt(strip_variance(73)))], quotes
    )


def test_volatility_index_requires_expiries_bracketing_30_days(check):
    quotes = (
        make_flat_smile(0.2, expiry=20)
        + make_flat_smile(0.2, expiry=60)
        + make_flat_smile(0.2, expiry=90)
        + make_flat_smile(0.2, symbol="BBB")
    )
    expected_level = 100 * sqrt(
        (0.75 * 20 * strip_variance(20) + 0.25 * 60 * strip_variance(60)) / 30
    )
    check(
        "volatility_index",
        "symbol near_exp_dt next_exp_dt index_level",
        [("AAA", day(20), day(60), expected_level)],
        quotes,
    )


def test_implied_distribution_handles_uneven_strike_spacing(check):
    quotes = [
        close("P", strike, mid) for strike, mid in {90: 1, 100: 4, 120: 21}.items()
    ] * 14
    expected = [(100, exp(0.004) * 20 / 30, 2 * exp(0.004) * (0.85 - 0.3) / 30)]
    check("implied_distribution", "strike prob_below density", expected, quotes)
