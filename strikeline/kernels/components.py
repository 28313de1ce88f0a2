"""Principal components of a small covariance matrix."""

import math

import numpy as np


def principal_components(covariance: np.ndarray) -> list[tuple[float, list[float]]]:
    """Return each component's explained variance ratio and unit-norm loadings, largest variance first.

    ``covariance`` is a flattened square matrix. Signs are chosen so that each component's largest-magnitude
    loading is positive. Returns an empty list if the total variance is not positive.
    """
    matrix = covariance.reshape(math.isqrt(len(covariance)), -1)
    if not matrix.trace() > 0:
        return []
    variances, eigenvectors = np.linalg.eigh(matrix)
    return [
        (
            float(variance / matrix.trace()),
            (vector * np.sign(vector[np.abs(vector).argmax()])).tolist(),
        )
        for variance, vector in zip(variances[::-1], eigenvectors.T[::-1])
    ]
