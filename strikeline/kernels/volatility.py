"""Vectorized Black-Scholes-Merton implied volatility solver."""

import numpy as np

from strikeline.kernels.normal import SQRT_TWO_PI, mills_ratio

MAX_STEPS = 200
# Convergence is quadratic, so the error remaining after a relative step this small is below rounding error.
STEP_TOLERANCE = 1e-8


def solve_volatility(
    distance: np.ndarray,
    premium: np.ndarray,
    years: np.ndarray,
    lowest: float,
    highest: float,
) -> np.ndarray:
    """Return each option's implied volatility, or NaN if there is no solution in ``[lowest, highest]``.

    Put-call parity reduces every quote to an out-of-the-money call: ``distance`` is the absolute log ratio of
    discounted spot to discounted strike, and ``premium`` is the time value divided by the smaller of the two.

    The log of that call's price is increasing and concave in volatility (Choi, Huh and Su 2023, "Tighter
    uniform bounds for Black-Scholes implied volatility"). Newton's method therefore converges monotonically
    from any lower bound, typically in five iterations. Converged quotes are removed from the active set,
    and any that have not converged after ``MAX_STEPS`` get NaN.
    """
    sqrt_years = np.sqrt(years)
    min_total_vol = lowest * sqrt_years
    max_total_vol = highest * sqrt_years
    log_premium = np.log(premium)
    tail_bound = np.sqrt(np.maximum(-2 * np.log(2 * premium), 0))
    total_vol = np.maximum.reduce(
        [
            np.sqrt(tail_bound**2 + 2 * distance) - tail_bound,
            premium * SQRT_TWO_PI,
            min_total_vol,
        ]
    )

    active = np.flatnonzero(np.isfinite(total_vol))
    for _ in range(MAX_STEPS):
        if not active.size:
            break
        log_price, price_over_vega = _log_price(distance[active], total_vol[active])
        step = (log_premium[active] - log_price) * price_over_vega
        updated_vol = total_vol[active] + step
        total_vol[active] = updated_vol
        active = active[
            (step > STEP_TOLERANCE * updated_vol)
            & (updated_vol <= max_total_vol[active])
        ]
    total_vol[active] = np.nan
    return np.where(
        (total_vol >= min_total_vol) & (total_vol <= max_total_vol),
        total_vol / sqrt_years,
        np.nan,
    )


def _log_price(
    distance: np.ndarray, total_vol: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log of the normalized call price and the price-to-vega ratio. Neither underflows in the wings."""
    d1 = total_vol / 2 - distance / total_vol
    d1_term = mills_ratio(np.abs(d1))
    positive_idx = np.flatnonzero(d1 > 0)
    d1_term[positive_idx] = (
        SQRT_TWO_PI * np.exp(d1[positive_idx] ** 2 / 2) - d1_term[positive_idx]
    )
    price_over_vega = d1_term - mills_ratio(total_vol - d1)
    return np.log(price_over_vega / SQRT_TWO_PI) - d1**2 / 2, price_over_vega
