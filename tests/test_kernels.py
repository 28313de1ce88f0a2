"""Tests for the NumPy kernels against brute-force reference implementations."""

import itertools
import math
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strikeline.kernels import correlation, slopes, ssvi, volatility
from strikeline.kernels.components import principal_components
from strikeline.kernels.isotonic import nearest_rising
from strikeline.kernels.slopes import median_slope
from strikeline.kernels.spreads import best_credit_spreads
from strikeline.kernels.ssvi import fit_ssvi
from strikeline.kernels.svi import fit_svi
from strikeline.kernels.volatility import solve_volatility
from tests.made_up import price

deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
cents = st.integers(1, 600).map(lambda amount: amount / 100)


@pytest.fixture(autouse=True)
def quiet_arithmetic():
    with np.errstate(all="ignore"):
        yield


@deterministic_settings
@given(st.floats(0, 25), st.floats(0.0002, 4.99), st.integers(1, 1000))
def test_solver_recovers_volatility(num_std_devs, vol, days):
    log_moneyness = num_std_devs * vol * math.sqrt(days / 365)
    premium = price("C", 1, math.exp(log_moneyness), days, vol, 0, 0)
    implied_vols = solve_volatility(
        np.array([log_moneyness]),
        np.array([premium]),
        np.array([days / 365]),
        0.0001,
        5,
    )
    assert implied_vols[0] == pytest.approx(vol, rel=1e-8)


@deterministic_settings
@given(st.dictionaries(st.integers(1, 500), cents, min_size=2, max_size=40))
def test_median_slope_matches_brute_force(points):
    x, y = np.array(sorted(points.items())).T
    expected = np.median(
        [
            (y[j] - y[i]) / (x[j] - x[i])
            for i, j in itertools.combinations(range(len(x)), 2)
        ]
    )
    assert median_slope(x, y) == pytest.approx(expected, abs=1e-13)
    with patch.object(slopes, "LISTED_PAIRS", 4):
        assert median_slope(x, y) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("flat_points", [208, 209, 1500])
def test_zero_median_slope_is_exact(flat_points):
    points_per_tail = flat_points * 152 // 209
    y = np.repeat([138.88, 0, 654.91], [points_per_tail, flat_points, points_per_tail])
    assert median_slope(50.0 + np.arange(len(y)), y) == 0


def test_solver_returns_nan_when_not_converged(monkeypatch):
    monkeypatch.setattr(volatility, "MAX_STEPS", 1)
    assert np.isnan(
        solve_volatility(np.array([0.3]), np.array([0.2]), np.array([1.0]), 0.0001, 5)
    ).all()


def test_ssvi_fit_recovers_surface_and_reports_non_convergence(monkeypatch):
    years, k = (
        grid.ravel()
        for grid in np.meshgrid(np.linspace(0.05, 3, 200), np.linspace(-0.3, 0.3, 64))
    )
    theta = 0.05 * years**1.2
    skew = 0.8 * (theta / (1 + theta)) ** 0.7 * k
    iv = np.sqrt(
        (theta - 0.6 * skew + np.sqrt((skew - 0.6 * theta) ** 2 + 0.64 * theta**2))
        / 2
        / years
    )
    slices, converged, error = fit_ssvi(years, k, iv, np.ones(len(k)))
    assert (
        converged
        and error < 1e-6
        and slices[-1][:2] == pytest.approx((theta.max(), -0.6), abs=1e-4)
    )
    monkeypatch.setattr(ssvi, "MAX_STEPS", 1)
    assert not fit_ssvi(years, k, iv, np.ones(len(k)))[1]


@deterministic_settings
@given(
    st.dictionaries(
        st.integers(1, 40), st.tuples(st.integers(1, 24), st.integers(0, 2)), min_size=1
    ),
    st.booleans(),
)
def test_best_credit_spreads_match_brute_force(legs, is_call):
    quotes = [
        (float(strike), bid * 0.2, (bid + width) * 0.2)
        for strike, (bid, width) in legs.items()
    ]
    spreads = []
    for (short_strike, bid, _), (long_strike, _, ask) in itertools.permutations(
        quotes, 2
    ):
        credit = bid - ask
        max_loss = abs(long_strike - short_strike) - (bid - ask)
        if (
            (long_strike > short_strike) == is_call
            and credit > 1e-6
            and max_loss > 1e-6
        ):
            spreads.append(
                (short_strike, long_strike, credit, max_loss, credit / max_loss)
            )
    strike, bid, ask = np.array(quotes).T
    actual = best_credit_spreads(
        strike,
        strike if is_call else -strike,
        bid,
        ask,
        count=3,
        least=1e-6,
        decimals=9,
    )
    assert (
        actual == sorted(spreads, key=lambda spread: (-round(spread[4], 9), spread))[:3]
    )


@deterministic_settings
@given(
    st.dictionaries(
        st.integers(1, 40), st.tuples(st.integers(1, 24), st.integers(0, 2)), min_size=1
    ),
    st.booleans(),
)
def test_spread_search_matches_exhaustive_ranking(legs, is_call):
    strike, bid, ask = np.array(
        [
            (strike, bid * 0.2, (bid + width) * 0.2)
            for strike, (bid, width) in legs.items()
        ]
    ).T
    results = []
    for leg_threshold in (0, len(legs)):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("strikeline.kernels.spreads.FEW_LEGS", leg_threshold)
            results.append(
                best_credit_spreads(
                    strike, strike if is_call else -strike, bid, ask, 3, 1e-6, 9
                )
            )
    assert results[0] == results[1]


@deterministic_settings
@given(st.lists(cents, min_size=1, max_size=12))
def test_isotonic_fit_matches_min_max_formula(values):
    size = len(values)
    expected = [
        max(
            min(np.mean(values[start : end + 1]) for end in range(i, size))
            for start in range(i + 1)
        )
        for i in range(size)
    ]
    fitted = nearest_rising(np.array(values))
    assert list(fitted) == pytest.approx(expected)
    assert list(nearest_rising(fitted)) == list(fitted)


def test_correlations_use_only_overlapping_periods(monkeypatch):
    monkeypatch.setattr(correlation, "PERIODS_PER_STEP", 4)
    rng = np.random.default_rng(1)
    periods = [
        np.sort(rng.choice(14, size, replace=False)) for size in rng.integers(3, 14, 12)
    ]
    values = [rng.normal(size=len(series_periods)) for series_periods in periods]
    values[0][:], values[1] = 0.1, 1000 + values[1] * 1e-6
    block = correlation.SeriesBlock(periods, values)
    counts, matrix = correlation.compute_correlations(block, block, min_shared=3)
    for i, j in itertools.product(range(12), repeat=2):
        a = values[i][np.isin(periods[i], periods[j])]
        b = values[j][np.isin(periods[j], periods[i])]
        expected = (
            np.corrcoef(a, b)[0, 1]
            if len(a) >= 3 and np.ptp(a) and np.ptp(b)
            else np.nan
        )
        assert (counts[i, j], matrix[i, j]) == pytest.approx(
            (len(a), expected), nan_ok=True
        )


def test_svi_fit_recovers_svi_and_flat_curves():
    k = np.linspace(-0.5, 0.4, 30)
    variance = 0.02 + 0.1 * (-0.4 * (k - 0.05) + np.hypot(k - 0.05, 0.15))
    assert fit_svi(k, variance)[:5] == pytest.approx(
        (0.02, 0.1, -0.4, 0.05, 0.15), abs=0.01
    )
    a, b, rho, _, sigma, rmse = fit_svi(k, np.full(30, 0.25))
    assert (a, b, rho, rmse) == (0.25, 0, 0, 0) and sigma > 0


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from((0.01, 0.1, 0.5, 3)), st.floats(-2, 2), st.floats(0.001, 5)
        ),
        min_size=1,
    )
)
def test_ssvi_fit_satisfies_no_arbitrage_conditions(points):
    theta, rho, psi = np.array(fit_ssvi(*np.array(points).T, np.ones(len(points)))[0]).T
    assert (theta > 0).all() and (np.diff(theta) > 0).all()
    assert (np.diff(psi) >= 0).all() and (np.diff(psi / theta) <= 1e-12).all()
    assert (psi * (1 + abs(rho)) < 4).all() and (
        psi**2 * (1 + abs(rho)) <= 4 * theta * (1 + 1e-12)
    ).all()


def test_pca_returns_no_components_for_zero_or_nan_variance():
    assert (
        principal_components(np.zeros(25))
        == principal_components(np.full(25, np.nan))
        == []
    )
