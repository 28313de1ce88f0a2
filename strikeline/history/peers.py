"""Find the symbols with the most correlated implied volatility changes, as candidates for proxy hedges.

An exact result needs an all-pairs comparison, but not a row per pair. Symbols are range-partitioned by the date
range of their history into fixed-size blocks. Each task multiplies the matrices of two blocks that share enough
periods and emits only the top-k peers per symbol, so task memory does not grow with the number of symbols.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    least,
    row_number,
    shiftleft,
    size,
    spark_partition_id,
    struct,
    unix_date,
)

from strikeline.kernels.correlation import (
    SeriesBlock,
    top_k_per_row,
    compute_correlations,
)
from strikeline.workspace import materialize

SYMBOLS_PER_BLOCK = 1500
RANKING_DECIMALS = 6


def vol_correlation_peers(
    vols: DataFrame,
    peers: int = 5,
    min_shared: int = 3,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """For each symbol, return the top ``peers`` other symbols by correlation of ``iv30`` changes.

    Two changes are compared only if they start and end on the same dates.
    """
    tiles = _tiles(
        _build_iv_change_series(vols).where(size("changes") >= min_shared),
        min_shared,
        symbols_per_block,
    )
    candidates = tiles.groupBy("left", "right").applyInPandas(
        _make_tile_ranker(peers, min_shared),
        "symbol string, peer_symbol string, shared_count bigint, correlation double",
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.round("correlation", RANKING_DECIMALS).desc(), "peer_symbol"
    )
    ranked = candidates.withColumn("peer_rank", row_number().over(rank_window)).where(
        col("peer_rank") <= peers
    )
    return ranked.select(
        "symbol", "peer_rank", "peer_symbol", "shared_count", "correlation"
    )


def _tiles(series: DataFrame, min_shared: int, symbols_per_block: int) -> DataFrame:
    """Replicate each series to each of its block pairs (``left``, ``right``) sharing ``min_shared`` or more periods."""
    series = materialize(series)
    num_blocks = max(1, math.ceil(series.count() / symbols_per_block))
    partitioned = series.repartitionByRange(
        num_blocks, array_max("periods"), array_min("periods"), "symbol"
    )
    block_series = materialize(partitioned.withColumn("block", spark_partition_id()))
    block_periods = block_series.select(
        "block", explode("periods").alias("period")
    ).distinct()
    block_pairs = (
        block_periods.join(block_periods.withColumnRenamed("block", "other"), "period")
        .groupBy("block", "other")
        .count()
    )
    return block_series.join(
        block_pairs.where(col("count") >= min_shared), "block"
    ).withColumns(
        {"left": least("block", "other"), "right": greatest("block", "other")}
    )


def _build_iv_change_series(vols: DataFrame) -> DataFrame:
    """Collect each symbol's ``iv30`` changes into one row, with period keys encoding their start and end dates."""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_dt")
    epoch_day = unix_date("trade_dt").cast("bigint")
    iv_changes = vols.withColumns(
        {
            "period": shiftleft(lag(epoch_day).over(symbol_window), 32) + epoch_day,
            "change": col("iv30") - lag("iv30").over(symbol_window),
        }
    )
    return (
        iv_changes.dropna(subset="change")
        .groupBy("symbol")
        .agg(collect_list(struct("period", "change")).alias("steps"))
        .selectExpr("symbol", "steps.period AS periods", "steps.change AS changes")
    )


def _make_tile_ranker(
    peers: int, min_shared: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def rank_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("symbol")
        left = tile[tile["block"] == tile["left"]]
        right = tile[tile["block"] == tile["right"]]
        if left.empty or right.empty:
            return pd.DataFrame()
        blocks = (
            SeriesBlock(list(side["periods"]), list(side["changes"]))
            for side in (left, right)
        )
        shared_counts, corr = compute_correlations(*blocks, min_shared)
        if len(left) == len(tile):
            np.fill_diagonal(corr, np.nan)
            return select_top_peers(left, right, shared_counts, corr)
        return pd.concat(
            [
                select_top_peers(left, right, shared_counts, corr),
                select_top_peers(right, left, shared_counts.T, corr.T),
            ]
        )

    def select_top_peers(
        series: pd.DataFrame,
        peer_series: pd.DataFrame,
        shared_counts: np.ndarray,
        corr: np.ndarray,
    ) -> pd.DataFrame:
        row_idx, col_idx = top_k_per_row(corr, peers, RANKING_DECIMALS)
        return pd.DataFrame(
            {
                "symbol": series["symbol"].to_numpy()[row_idx],
                "peer_symbol": peer_series["symbol"].to_numpy()[col_idx],
                "shared_count": shared_counts[row_idx, col_idx],
                "correlation": corr[row_idx, col_idx],
            }
        )

    return rank_tile
