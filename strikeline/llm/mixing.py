"""Source mixing to target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count, those closest to one copy per document in
relative entropy are ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source. The tilts minimize
a convex dual. Each Newton step is one Spark aggregation, and the final rates are rounded to integer copy counts.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    exp,
    expr,
    floor,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from strikeline.llm.ids import deduplicate_by_id
from strikeline.llm.words import TokenizedTexts, iter_chunks
from strikeline.workspace import store

MAX_SOURCES = 1_000_000
MAX_NEWTON_STEPS = 200
HASH_BUCKETS = 256
STRATUM_KEY = ("source_number", "size")
ROUNDED_SCHEMA = "source_number long, size long, rounded_up long"


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document so that per-source word counts follow ``weights``.

    ``weights`` maps each ``source`` to its weight (0 if missing), or is a sequence cycled over the sources in
    code-point order. The total budget is ``share`` times the corpus word count. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed by weight.

    Returns ``doc_id``, ``source``, ``size`` (word count, split on ASCII whitespace), ``source_size``, ``target``,
    ``rate``, ``copies`` and ``taken`` (size times copies). ``copies`` is the rate rounded up or down, and each
    source deviates from its target by less than its longest document. Ties between documents of the same source
    and size are broken by a hash of ``seed`` and the id, so results are deterministic.

    A null source is treated as a separate source and sorts last. Null or blank texts have size 0 and no copies;
    long texts are counted in full. Null and duplicate ids follow the package's rules; other columns are ignored.
    The solver keeps a few values per source on the driver and rejects more than ``MAX_SOURCES`` sources.
    """
    doc_sizes = store(_compute_doc_sizes(docs), "document-sizes")
    histogram = store(doc_sizes.groupBy("source", "size").count(), "size-histogram")
    sources = _collect_source_stats(histogram)
    source_sizes = sources["source_size"].to_numpy()
    targets = _compute_word_targets(
        _resolve_source_weights(sources["source"].to_pylist(), weights),
        source_sizes,
        share,
        max_copies,
    )
    sources = sources.append_column("target", [targets]).append_column(
        "source_number", [np.arange(len(targets))]
    )
    sources = sources.append_column(
        "tilt", [_solve_tilts(histogram, sources, max_copies)]
    )

    strata = _with_rates(histogram, sources, max_copies).select(
        *STRATUM_KEY, "count", "rate", "target"
    )
    round_up_counts = strata.groupBy("source_number").applyInArrow(
        _round_source_rates, ROUNDED_SCHEMA
    )
    return _with_copy_counts(
        _with_rates(doc_sizes, sources, max_copies), round_up_counts, seed
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        expr("size * copies").alias("taken"),
    )


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "size", pa.array(TokenizedTexts(chunk["text"]).counts)
            )

    docs = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("text").cast("string"),
    )
    docs = deduplicate_by_id(docs, "doc_id", "text", "source")
    return docs.mapInArrow(count_words, "doc_id long, source string, size long")


def _collect_source_stats(histogram: DataFrame) -> pa.Table:
    totals = histogram.groupBy("source").agg(
        F.sum(expr("size * count")).alias("source_size")
    )
    sources = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources. Group them first."
        )
    return sources


def _resolve_source_weights(
    sources: list[str | None], weights: Mapping[str | None, float] | Sequence[float]
) -> np.ndarray:
    weight_values = (
        [weights.get(source, 0) for source in sources]
        if isinstance(weights, Mapping)
        else weights
    )
    if not all(0 <= weight < np.inf for weight in weight_values):
        raise ValueError("Weights must be finite and not negative.")
    return np.resize(np.array(weight_values, float), len(sources))


def _compute_word_targets(
    weights: np.ndarray, sizes: np.ndarray, share: float, max_copies: int
) -> np.ndarray:
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative and at least one copy must be allowed."
        )
    limits = max_copies * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        remaining_words = share * sizes.sum() - limits[is_capped].sum()
        remaining_weight = weights[~is_capped].sum()
        targets = np.where(
            is_capped, limits, remaining_words * weights / (remaining_weight or 1)
        )
        if not (targets > limits).any():
            return targets
        is_capped |= targets > limits


def _with_rates(df: DataFrame, sources: pa.Table, max_copies: int) -> DataFrame:
    """Join ``sources`` and add the sampling ``rate``, computed from the source's tilt and the document ``size``."""
    source_lookup = broadcast(
        df.sparkSession.createDataFrame(sources).withColumnRenamed(
            "source", "known_source"
        )
    )
    rate = when(
        col("size") > 0, least(exp(expr("tilt * size")), lit(float(max_copies)))
    ).otherwise(0.0)
    return df.join(
        source_lookup, col("source").eqNullSafe(col("known_source"))
    ).withColumn("rate", rate)


def _solve_tilts(
    histogram: DataFrame, sources: pa.Table, max_copies: int
) -> np.ndarray:
    """Solve for each source's tilt using Newton's method on the dual.

    The gradient is the sampled word count minus the target, and the Hessian is diagonal. Steps use the log of the
    word count, which is nearly linear in the tilt. A step outside the bracketing interval falls back to bisection.
    """
    targets = sources["target"].to_numpy()
    sizes = sources["source_size"].to_numpy()
    tilts = np.select(
        [targets <= 0, targets >= max_copies * sizes], [-np.inf, np.inf], 0.0
    )
    unsolved = np.flatnonzero(np.isfinite(tilts))
    lower_bounds = np.zeros(len(tilts))
    upper_bounds = np.full(len(tilts), np.log(max_copies))
    lower_bounds[unsolved] = np.minimum(np.log(targets[unsolved] / sizes[unsolved]), 0)
    n_words = expr("rate * size * count")
    is_uncapped = (col("rate") < max_copies) | (col("tilt") == 0)
    moments = F.sum(n_words).alias("taken"), F.sum(
        when(is_uncapped, n_words * col("size")).otherwise(0)
    ).alias("curvature")
    for _ in range(MAX_NEWTON_STEPS):
        if not len(unsolved):
            return tilts
        trial_rates = _with_rates(
            histogram, sources.append_column("tilt", [tilts]).take(unsolved), max_copies
        )
        sums = (
            trial_rates.groupBy("source_number")
            .agg(*moments)
            .toArrow()
            .sort_by("source_number")
        )
        sampled_words = sums["taken"].to_numpy()
        curvature = sums["curvature"].to_numpy()
        tilt, target = tilts[unsolved], targets[unsolved]
        lower = lower_bounds[unsolved] = np.where(
            sampled_words < target, tilt, lower_bounds[unsolved]
        )
        upper = upper_bounds[unsolved] = np.where(
            sampled_words > target, tilt, upper_bounds[unsolved]
        )
        with np.errstate(all="ignore"):
            next_tilt = (
                tilt - np.log(sampled_words / target) * sampled_words / curvature
            )
        next_tilt = np.where(
            (lower <= next_tilt) & (next_tilt <= upper), next_tilt, (lower + upper) / 2
        )
        exceeds_tolerance = np.abs(sampled_words - target) > 1e-5 * target
        unsolved = unsolved[exceeds_tolerance]
        # Cast to float32 to drop the low-order bits, which depend on Spark's summation order.
        tilts[unsolved] = next_tilt[exceeds_tolerance].astype(np.float32)
    raise ArithmeticError(f"The rates of {len(unsolved)} sources did not converge.")


def _round_source_rates(cells: pa.Table) -> pa.Table:
    """Compute how many documents of each size have their rate rounded up, given one row per size for a single source.

    Sizes are processed in descending order with the rounding error carried forward, so short documents compensate
    for long ones. Of the two nearest counts, choose the one whose error the remaining documents can best offset.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes, counts, rates = (
        cells[name].to_numpy() for name in ("size", "count", "rate")
    )
    eligible_counts = np.where(rates % 1 > 0, counts, 0)
    slack_down = sizes * counts * (rates % 1)
    slack_up = sizes * eligible_counts * (1 - rates % 1)
    remaining_down = slack_down.sum() - np.cumsum(slack_down)
    remaining_up = slack_up.sum() - np.cumsum(slack_up)
    rounded_up = np.zeros(len(cells), np.int64)
    deficit = cells["target"][0].as_py() - (sizes * counts * rates).sum()
    for stratum in np.flatnonzero(eligible_counts):
        deficit += slack_down[stratum]
        candidates = np.clip(
            deficit // sizes[stratum] + np.arange(2), 0, eligible_counts[stratum]
        )
        errors = deficit - candidates * sizes[stratum]
        residuals = np.abs(
            errors - np.clip(errors, -remaining_down[stratum], remaining_up[stratum])
        )
        best = np.lexsort((np.abs(errors), residuals))[0]
        rounded_up[stratum], deficit = candidates[best], errors[best]
    return cells.select(STRATUM_KEY).append_column("rounded_up", [rounded_up])


def _with_copy_counts(
    docs: DataFrame, round_up_counts: DataFrame, seed: int
) -> DataFrame:
    """Add ``copies``, rounding up the rate for the first documents of each stratum in hash order.

    Rows are numbered within hash buckets because a single stratum may be very large.
    """
    docs = docs.withColumn("draw", xxhash64(lit(seed), "doc_id")).withColumn(
        "lot", pmod("draw", lit(HASH_BUCKETS))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*STRATUM_KEY).orderBy("lot")
    ) - col("count")
    buckets = (
        docs.groupBy(*STRATUM_KEY, "lot")
        .count()
        .join(round_up_counts, list(STRATUM_KEY))
    )
    buckets = buckets.select(
        *STRATUM_KEY, "lot", (col("rounded_up") - bucket_offset).alias("quota")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*STRATUM_KEY, "lot").orderBy("draw", "doc_id")
    )
    copies = floor("rate") + (row_number <= col("quota")).cast("long")
    return docs.join(buckets, [*STRATUM_KEY, "lot"]).withColumn("copies", copies)
