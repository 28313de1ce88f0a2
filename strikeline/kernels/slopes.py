"""Order statistics of pairwise slopes, computed without enumerating all pairs for large inputs."""

from collections.abc import Iterator

import numpy as np

LISTED_PAIRS = 2**17
SLOPE_TOLERANCE = 1e-14


def median_slope(x: np.ndarray, y: np.ndarray) -> float:
    """Return the Theil-Sen estimate, the median of all pairwise slopes. ``x`` must be strictly increasing."""
    n_pairs = len(x) * (len(x) - 1) // 2
    return float(
        np.mean(
            [
                _select_kth_slope(x, y, rank)
                for rank in {(n_pairs - 1) // 2, n_pairs // 2}
            ]
        )
    )


def _select_kth_slope(x: np.ndarray, y: np.ndarray, rank: int) -> float:
    """Bracket the slope of the given rank by bisection, then select it from the slopes in that interval.

    Two points swap order under the sort key ``y - t * x`` when ``t`` crosses their slope. Bisection stops when
    the interval contains few enough pairs to enumerate, or when its slopes are equal up to rounding error.
    """
    adjacent_slopes = np.diff(y) / np.diff(x)
    centred_x = x - np.median(x)
    centred_y = y - np.median(y)
    low = adjacent_slopes.min()
    low_order = np.arange(len(x))
    low_rank = 0
    high = adjacent_slopes.max()
    high_order = low_order[::-1]
    high_rank = len(x) * (len(x) - 1) // 2
    while high_rank - low_rank > LISTED_PAIRS and high - low > SLOPE_TOLERANCE * max(
        1, abs(low), abs(high)
    ):
        middle = (low + high) / 2
        order = np.argsort(centred_y - middle * centred_x, kind="stable")
        n_inversions = sum(
            int(inversion_counts.sum())
            for *_, inversion_counts in _iter_merge_levels(order)
        )
        if n_inversions > rank:
            high = middle
            high_order = order
            high_rank = n_inversions
        else:
            low = middle
            low_order = order
            low_rank = n_inversions
    first, second = high_order[_list_inversions(np.argsort(high_order)[low_order])]
    slopes = np.sort((y[second] - y[first]) / (x[second] - x[first]))
    return slopes[(rank - low_rank) * len(slopes) // (high_rank - low_rank)] + 0.0


def _iter_merge_levels(ranks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Run a bottom-up merge sort on a permutation, one level at a time.

    Yields the ranks before and after each level and, for each merged element, the end index of the left run
    and the number of inversions the element forms with the tail of that run.
    """
    position, width = np.arange(len(ranks)), 2
    while width < 2 * len(ranks):
        source_idx = np.argsort(position // width * len(ranks) + ranks, kind="stable")
        yield ranks, ranks[
            source_idx
        ], position // width * width + width // 2, np.maximum(source_idx - position, 0)
        ranks, width = ranks[source_idx], 2 * width


def _list_inversions(ranks: np.ndarray) -> np.ndarray:
    """Return the inverted pairs of ranks, sampling at most ``LISTED_PAIRS`` per merge level.

    The limit is only exceeded when the slopes are equal up to rounding error, so a sample is sufficient.
    """
    pairs = []
    for before, after, left_end, inversion_counts in _iter_merge_levels(ranks):
        cum_counts = np.cumsum(inversion_counts)
        sample_idx = np.arange(
            0, cum_counts[-1], max(-(-cum_counts[-1] // LISTED_PAIRS), 1)
        )
        merged_idx = np.searchsorted(cum_counts, sample_idx, side="right")
        pairs.append(
            (
                before[left_end[merged_idx] - cum_counts[merged_idx] + sample_idx],
                after[merged_idx],
            )
        )
    return np.concatenate(pairs, axis=1)


def find_steepest_descents(
    x: np.ndarray,
    y: np.ndarray,
    target_x: np.ndarray,
    target_y: np.ndarray,
    min_gap: float,
) -> np.ndarray:
    """For each point, return the index of the minimum-slope target more than ``min_gap`` to its right.

    That target is a tangent point on the lower convex hull of the eligible targets. A right-to-left sweep maintains
    the hull on a stack, so the search runs in ``O(n log n)``. Points with no eligible target get -1.
    """
    pending_targets = sorted(
        zip(target_x.tolist(), target_y.tolist(), range(len(target_x)))
    )
    hull: list[tuple[float, float, int]] = []
    best_idx = np.full(len(x), -1)
    for point in sorted(zip(x.tolist(), y.tolist(), range(len(x))), reverse=True):
        while pending_targets and pending_targets[-1][0] - point[0] > min_gap:
            target = pending_targets.pop()
            while len(hull) > 1 and not _is_steeper(target, hull[-1], hull[-2]):
                hull.pop()
            hull.append(target)
        if hull:
            low, high = 0, len(hull) - 1
            while low < high:
                middle = (low + high) // 2
                low, high = (
                    (middle + 1, high)
                    if _is_steeper(point, hull[middle + 1], hull[middle])
                    else (low, middle)
                )
            best_idx[point[2]] = hull[low][2]
    return best_idx


def _is_steeper(start: tuple, first: tuple, second: tuple) -> bool:
    return (first[1] - start[1]) * (second[0] - start[0]) < (second[1] - start[1]) * (
        first[0] - start[0]
    )
