"""SSVI surface calibration (Gatheral and Jacquier 2014, "Arbitrage-free SVI volatility surfaces").

For an expiry with at-the-money total variance ``theta``, the total variance at forward moneyness ``k`` is
``(theta + rho * psi * k + sqrt((psi * k + rho * theta)**2 + (1 - rho**2) * theta**2)) / 2``, where
``psi = eta * (theta / (1 + theta))**(1 - gamma)``. There is no static arbitrage if ``theta`` is non-decreasing,
``0 <= gamma <= 1/2`` and ``eta**2 * (1 + |rho|) <= 4``. The parameters are chosen to make these box constraints:
``rho``, ``eta`` as a fraction of its upper bound, ``gamma``, and the forward volatility up to each expiry.
"""

from collections.abc import Callable

import numpy as np

# A fit has converged once a step reduces the loss by less than this fraction, or no step reduces it.
MIN_IMPROVEMENT = 1e-4
MAX_DAMPING = 1e12
MAX_STEPS = 5000
# Cauchy loss scale. Larger volatility residuals are downweighted so that outliers cannot distort the surface.
ERROR_SCALE = 0.02
_FINITE_DIFF_STEP = 1e-7


def fit_ssvi(
    years: np.ndarray, k: np.ndarray, iv: np.ndarray, weight: np.ndarray
) -> tuple[list[tuple[float, float, float]], bool, float]:
    """Fit an SSVI surface. Return ``theta, rho, psi`` for each distinct value of ``years`` in ascending order,
    a convergence flag, and the weighted RMSE in volatility.
    """
    tenors, expiry_idx = np.unique(years, return_inverse=True)
    dt = np.diff(tenors, prepend=0)

    def compute_theta(params: np.ndarray) -> np.ndarray:
        return np.cumsum(params[3:] ** 2 * dt)

    def compute_residuals(shape: np.ndarray, theta: np.ndarray) -> np.ndarray:
        rho, theta, skew = (
            shape[0],
            theta[expiry_idx],
            _psi(shape, theta)[expiry_idx] * k,
        )
        variance = (
            theta
            + rho * skew
            + np.sqrt(skew * (skew + 2 * rho * theta) + theta * theta)
        ) / 2
        return np.sqrt(variance / years) - iv

    def compute_loss(params: np.ndarray) -> float:
        return weight @ np.log1p(
            (compute_residuals(params[:3], compute_theta(params)) / ERROR_SCALE) ** 2
        )

    def build_normal_equations(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Gauss-Newton Hessian.

        Each residual depends only on the shape and its own expiry's ``theta``, so terms are summed per expiry.
        """
        shape, theta = params[:3], compute_theta(params)
        residuals = compute_residuals(shape, theta)
        jac_shape = (
            np.array(
                [
                    compute_residuals(perturbed, theta) - residuals
                    for perturbed in shape + _FINITE_DIFF_STEP * np.eye(3)
                ]
            )
            / _FINITE_DIFF_STEP
        )
        jac_theta = (
            compute_residuals(shape, theta * (1 + _FINITE_DIFF_STEP)) - residuals
        ) / (_FINITE_DIFF_STEP * theta[expiry_idx])
        robust_weight = weight / (1 + (residuals / ERROR_SCALE) ** 2)
        # Each forward volatility contributes to theta for its own expiry and all later ones.
        sums = np.array(
            [
                np.bincount(expiry_idx, robust_weight * jac_theta * term)
                for term in (*jac_shape, jac_theta, residuals)
            ]
        )
        suffix_sums = np.cumsum(sums[:, ::-1], axis=1)[:, ::-1]
        dtheta_dvol = 2 * params[3:] * dt
        cross_terms = suffix_sums[:3] * dtheta_dvol
        later_idx = np.maximum.outer(*[np.arange(len(tenors))] * 2)
        hessian_blocks = [
            [robust_weight * jac_shape @ jac_shape.T, cross_terms],
            [
                cross_terms.T,
                suffix_sums[3, later_idx] * np.outer(dtheta_dvol, dtheta_dvol),
            ],
        ]
        return np.concatenate(
            [robust_weight * jac_shape @ residuals, suffix_sums[4] * dtheta_dvol]
        ), np.block(hessian_blocks)

    smiles_atm_first = np.split(
        iv[np.lexsort((np.abs(k), expiry_idx))], np.cumsum(np.bincount(expiry_idx))[:-1]
    )
    atm_vols = np.array([np.median(smile[:5]) for smile in smiles_atm_first])
    forward_vols = np.sqrt(
        np.diff(np.maximum.accumulate(atm_vols**2 * tenors), prepend=0) / dt
    )
    low = np.concatenate([[-0.999, 0, 0], np.full(len(tenors), 1e-4)])
    high = np.concatenate([[0.999, 1, 0.5], np.full(len(tenors), np.inf)])
    initial_params = np.concatenate([[-0.4, 0.6, 0.45], np.maximum(forward_vols, 0.01)])
    fitted_params, converged = _minimise(
        compute_loss, build_normal_equations, initial_params, low, high
    )
    shape = fitted_params[:3]
    theta = compute_theta(fitted_params)
    slices = [
        (theta_i, float(shape[0]), psi_i)
        for theta_i, psi_i in zip(theta.tolist(), _psi(shape, theta).tolist())
    ]
    return (
        slices,
        converged,
        float(
            np.sqrt(np.average(compute_residuals(shape, theta) ** 2, weights=weight))
        ),
    )


def _psi(shape: np.ndarray, theta: np.ndarray) -> np.ndarray:
    rho, eta_fraction, gamma = shape
    return (
        2 * eta_fraction / np.sqrt(1 + abs(rho)) * (theta / (1 + theta)) ** (1 - gamma)
    )


def _minimise(
    loss_fn: Callable,
    normal_equations_fn: Callable,
    params: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, bool]:
    """Run box-constrained Levenberg-Marquardt. Return the best parameters found and a convergence flag."""
    current_loss, damping = loss_fn(params), 1e-3
    for _ in range(MAX_STEPS):
        gradient, hessian = normal_equations_fn(params)
        free = np.where(gradient > 0, params > low, params < high)
        hessian = hessian[np.ix_(free, free)]
        trial_loss = current_loss
        while not trial_loss < current_loss:
            if damping > MAX_DAMPING:
                return params, bool(np.isfinite(current_loss))
            trial = params.copy()
            trial[free] -= np.linalg.solve(
                hessian + np.diag(damping * hessian.diagonal() + 1e-12), gradient[free]
            )
            trial = trial.clip(low, high)
            trial_loss = loss_fn(trial)
            damping = (
                max(damping / 3, 1 / MAX_DAMPING)
                if trial_loss < current_loss
                else damping * 10
            )
        if trial_loss > (1 - MIN_IMPROVEMENT) * current_loss:
            return trial, True
        params, current_loss = trial, trial_loss
    return params, False
