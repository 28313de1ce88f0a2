"""Isotonic regression."""

import numpy as np


def nearest_rising(values: np.ndarray) -> np.ndarray:
    """Return the least-squares non-decreasing fit to ``values``, using the pool adjacent violators algorithm."""
    if (values[1:] >= values[:-1]).all():
        return values
    means: list[float] = []
    sizes: list[int] = []
    for mean in values.tolist():
        size = 1
        while means and means[-1] > mean:
            prev_size = sizes.pop()
            size += prev_size
            mean += (means.pop() - mean) * (prev_size / size)
        means.append(mean)
        sizes.append(size)
    return np.repeat(means, sizes)
