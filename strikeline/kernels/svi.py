"""Least-squares fit of one raw SVI curve: ``a + b * (rho * (k - m) + sqrt((k - m)**2 + sigma**2))``."""

import numpy as np

GRID_REFINEMENTS = 6
# Grid search offsets for m (in units of the smile's width) and log(sigma).
_COARSE_GRID = np.stack(
    np.meshgrid(np.linspace(-0.9, 0.9, 13), np.linspace(-3, 3, 9))
).reshape(2, -1)
_FINE_GRID = np.stack(
    np.meshgrid(np.linspace(-0.15, 0.15, 5), np.linspace(-0.75, 0.75, 5))
).reshape(2, -1)


def fit_svi(k: np.ndarray, variance: np.ndarray) -> tuple[float, ...]:
    """Return ``a, b, rho, m, sigma`` and the root mean squared residual, with ``b >= 0`` and ``|rho| <= 1``.

    For fixed ``m`` and ``sigma`` the problem is linear and has a closed-form solution (Zeliade 2009,
    "Quasi-explicit calibration of Gatheral's SVI model"). Those two parameters are found by a coarse-to-fine
    grid search, which needs no initial guess and cannot diverge.
    """
    width, mean = np.ptp(k) or 1.0, variance.mean()
    best_point = np.array([(k.min() + k.max()) / 2 / width, -1.5])
    for offsets in (
        _COARSE_GRID,
        *(_FINE_GRID * 0.55**level for level in range(GRID_REFINEMENTS)),
    ):
        grid = best_point[:, None] + offsets
        right, left, sse_reduction = _fit_wing_slopes(
            k - grid[0, :, None] * width, np.exp(grid[1]) * width, variance - mean
        )
        best_idx = sse_reduction.argmax()
        best_point = grid[:, best_idx]
    m = best_point[0] * width
    sigma = np.exp(best_point[1]) * width
    b = right[best_idx] + left[best_idx]
    rho = (right[best_idx] - left[best_idx]) / b if b > 0 else 0.0
    residual = variance - b * (rho * (k - m) + np.hypot(k - m, sigma))
    return tuple(map(float, (residual.mean(), b, rho, m, sigma, residual.std())))


def _fit_wing_slopes(
    offset: np.ndarray, sigma: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Solve non-negative least squares per grid point. Return right and left wing weights and the SSE reduction."""
    hyperbola = np.sqrt(offset * offset + (sigma * sigma)[:, None])
    basis = np.stack([hyperbola + offset, hyperbola - offset])
    basis -= basis.mean(axis=2, keepdims=True)
    gram_diag = (basis * basis).sum(axis=2)
    gram_off_diag = (basis[0] * basis[1]).sum(axis=1)
    rhs = basis @ target
    determinant = gram_diag[0] * gram_diag[1] - gram_off_diag * gram_off_diag
    unconstrained = (gram_diag[::-1] * rhs - gram_off_diag * rhs[::-1]) / determinant
    single_wing = np.fmax(rhs / gram_diag, 0)
    single_wing *= (single_wing * rhs).argmax(axis=0) == [[0], [1]]
    weights = np.where(
        (unconstrained >= 0).all(axis=0)
        & (determinant > 1e-12 * gram_diag[0] * gram_diag[1]),
        unconstrained,
        single_wing,
    )
    return weights[0], weights[1], (weights * rhs).sum(axis=0)
