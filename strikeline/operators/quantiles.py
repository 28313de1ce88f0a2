"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from strikeline.workspace import materialize

BINS_PER_DOUBLING = 64
# Makes log2 of the smallest positive double greater than zero, so that bin order matches value order.
_LOG_OFFSET = 1100


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count``, the totals of ``sums`` and the named, linearly interpolated quantiles per group.

    Spark's built-in ``percentile`` collects a group's values in one task. This instead uses a log-scale histogram
    to find the bins containing the target ranks, and sorts only the distinct values in those bins.
    The key and value columns must not contain nulls.
    """
    total_cols = ("row_count", *sums)
    bin_number = expr(
        f"coalesce(signum({value_col}) * rint((log2(abs({value_col})) + {_LOG_OFFSET}) * {BINS_PER_DOUBLING}), 0)"
    )
    value_counts = materialize(
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("row_count"), *(F.sum(name).alias(name) for name in sums))
        .withColumn("_bin", bin_number)
    )

    cumulative_window = Window.partitionBy(*keys).orderBy("_bin")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        value_counts.groupBy(*keys, "_bin")
        .agg(*(F.sum(name).alias(name) for name in total_cols))
        .withColumns(
            {
                "_size": col("row_count"),
                "_end": F.sum("row_count").over(cumulative_window),
            }
            | {name: F.sum(name).over(group_window) for name in total_cols}
        )
    )
    positions = {
        name: f"({probability}D * (row_count - 1))"
        for name, probability in probabilities.items()
    }
    ranks = [
        f"{round_fn}({position})"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]
    target_bins = histogram.filter(
        " OR ".join(map(_bin_contains_rank, ranks))
    ).selectExpr(*keys, "_bin", "_end - _size AS _start", *total_cols)

    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    ranked = (
        value_counts.selectExpr(*keys, "_bin", value_col, "row_count AS _size")
        .join(target_bins.hint("merge"), [*keys, "_bin"])
        .withColumn("_end", col("_start") + F.sum("_size").over(bin_window))
    )
    return ranked.groupBy(*keys, *total_cols).agg(
        *(
            _interpolate_quantile(position, value_col).alias(name)
            for name, position in positions.items()
        )
    )


def _bin_contains_rank(rank: str) -> str:
    return f"({rank} >= _end - _size AND {rank} < _end)"


def _interpolate_quantile(position: str, value_col: str) -> Column:
    low, high = (
        f"max(IF({_bin_contains_rank(f'{round_fn}({position})')}, {value_col}, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(
        f"IF({low} = {high}, {low}, {low} + ({high} - {low}) * ({position} - floor({position})))"
    )
