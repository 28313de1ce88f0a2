"""Top-k selection of vertical credit spreads within an option chain."""

import numpy as np

from strikeline.kernels.slopes import find_steepest_descents

# Up to this many legs, brute-force ranking of all pairs is faster than the convex hull search.
FEW_LEGS = 32


def best_credit_spreads(
    strike: np.ndarray,
    outward: np.ndarray,
    bid: np.ndarray,
    ask: np.ndarray,
    count: int,
    least: float,
    decimals: int,
) -> list[tuple[float, ...]]:
    """Return the top ``count`` spreads, best first, as (short strike, long strike, credit, max loss, credit/loss).

    ``outward`` is the strike for calls and the negated strike for puts. Credit and max loss must exceed ``least``.
    Ratios are compared to ``decimals`` places, with ties broken by lower short strike, then lower long strike.

    In ``(outward + price, price)`` coordinates, a spread's ratio is the negated slope from the short leg's bid to
    the long leg's ask. This gives the best spread per short strike without enumerating all pairs. The overall
    top spreads can only come from the ``count`` short strikes whose best spreads rank highest.
    """

    def select_top_spreads(
        short: np.ndarray, long: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        credit = bid[short] - ask[long]
        max_loss = outward[long] - outward[short] - credit
        ratio = credit / max_loss
        order = np.lexsort((strike[long], strike[short], -ratio.round(decimals)))
        top_idx = order[((credit > least) & (max_loss > least))[order]][:count]
        return (
            short[top_idx],
            long[top_idx],
            credit[top_idx],
            max_loss[top_idx],
            ratio[top_idx],
        )

    if len(strike) <= FEW_LEGS:
        candidates = np.nonzero(
            (outward[:, None] < outward) & (bid[:, None] - ask > least)
        )
    else:
        best_long = find_steepest_descents(
            outward + bid, bid, outward + ask, ask, least
        )
        matched_shorts = np.flatnonzero(best_long >= 0)
        top_shorts = select_top_spreads(matched_shorts, best_long[matched_shorts])[0]
        candidates = top_shorts.repeat(len(strike)), np.tile(
            np.arange(len(strike)), len(top_shorts)
        )
    short, long, *metrics = select_top_spreads(*candidates)
    return list(
        zip(*(column.tolist() for column in (strike[short], strike[long], *metrics)))
    )
