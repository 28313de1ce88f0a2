"""Pearson correlations between two blocks of sparse time series, using pairwise-complete observations."""

from typing import NamedTuple

import numpy as np

PERIODS_PER_STEP = 2048
PAIRS_PER_BATCH = 1024
# A variance below this fraction of the sum of squares indicates catastrophic cancellation and is recomputed.
CANCELLATION_TOLERANCE = 1e-6


class SeriesBlock(NamedTuple):
    """The observed periods and corresponding values of each series in a block."""

    periods: list[np.ndarray]
    values: list[np.ndarray]


def compute_correlations(
    left: SeriesBlock, right: SeriesBlock, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of shared period counts and correlations.

    A correlation is NaN if the pair shares fewer than ``min_shared`` periods or either series is constant over them.
    """
    shared_periods = np.intersect1d(
        np.concatenate(left.periods), np.concatenate(right.periods)
    )
    sums = np.zeros((6, len(left.periods), len(right.periods)))
    for (has_x, x), (has_y, y) in zip(
        _iter_dense_chunks(left, shared_periods),
        _iter_dense_chunks(right, shared_periods),
    ):
        sums += [
            has_x @ has_y.T,
            x @ has_y.T,
            has_x @ y.T,
            x**2 @ has_y.T,
            has_x @ (y**2).T,
            x @ y.T,
        ]
    count, x, y, xx, yy, xy = sums
    with np.errstate(all="ignore"):
        centred_xx = xx - x * x / count
        centred_yy = yy - y * y / count
        result = (xy - x * y / count) / np.sqrt(centred_xx * centred_yy)
    eligible = (count >= min_shared) & (xx > 0) & (yy > 0)
    result[~eligible] = np.nan
    unstable = np.nonzero(
        eligible
        & (
            (centred_xx < CANCELLATION_TOLERANCE * xx)
            | (centred_yy < CANCELLATION_TOLERANCE * yy)
        )
    )
    if len(unstable[0]):
        means = np.array([x[unstable], y[unstable]]) / count[unstable]
        result[unstable] = _centred_correlations(
            left, right, shared_periods, *unstable, means
        )
    return count.astype(np.int64), np.clip(result, -1, 1)


def _centred_correlations(
    left: SeriesBlock,
    right: SeriesBlock,
    shared_periods: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    means: np.ndarray,
) -> np.ndarray:
    """Compute correlations for the selected pairs in batches, centring each pair on its own ``means``."""
    sum_squares = np.zeros(means.shape)
    sum_products = np.zeros(len(rows))
    mins = np.full(means.shape, np.inf)
    maxs = np.full(means.shape, -np.inf)
    for (has_x, x), (has_y, y) in zip(
        _iter_dense_chunks(left, shared_periods),
        _iter_dense_chunks(right, shared_periods),
    ):
        for start in range(0, len(rows), PAIRS_PER_BATCH):
            batch = slice(start, start + PAIRS_PER_BATCH)
            has_both = has_x[rows[batch]] * has_y[columns[batch]] > 0
            centred = (
                np.array([x[rows[batch]], y[columns[batch]]]) - means[:, batch, None]
            ) * has_both
            sum_squares[:, batch] += (centred**2).sum(axis=2)
            sum_products[batch] += centred.prod(axis=0).sum(axis=1)
            mins[:, batch] = np.minimum(
                mins[:, batch], centred.min(axis=2, where=has_both, initial=np.inf)
            )
            maxs[:, batch] = np.maximum(
                maxs[:, batch], centred.max(axis=2, where=has_both, initial=-np.inf)
            )
    return sum_products / np.sqrt(
        np.where(mins < maxs, sum_squares, np.nan).prod(axis=0)
    )


def top_k_per_row(
    matrix: np.ndarray, count: int, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``count`` rounded values. Ties go to the lowest column."""
    columns = np.argsort(-matrix.round(decimals), axis=1, kind="stable")[:, :count]
    rows = np.broadcast_to(np.arange(len(matrix))[:, None], columns.shape)
    is_valid = ~np.isnan(matrix[rows, columns])
    return rows[is_valid], columns[is_valid]


def _iter_dense_chunks(block: SeriesBlock, shared_periods: np.ndarray):
    """Yield a presence mask and a dense value matrix for each chunk of up to ``PERIODS_PER_STEP`` shared periods."""
    series_idx = np.repeat(
        np.arange(len(block.periods)), [len(periods) for periods in block.periods]
    )
    periods = np.concatenate(block.periods)
    values = np.concatenate(block.values)
    for start in range(0, len(shared_periods), PERIODS_PER_STEP):
        chunk = shared_periods[start : start + PERIODS_PER_STEP]
        in_chunk = np.isin(periods, chunk)
        indices = series_idx[in_chunk], np.searchsorted(chunk, periods[in_chunk])
        mask, dense = np.zeros((2, len(block.periods), len(chunk)))
        mask[indices], dense[indices] = 1, values[in_chunk]
        yield mask, dense
