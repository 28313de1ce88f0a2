"""Deduplication of repeated line runs using a suffix array over line ids. Spark SQL functions only.

A unique line cannot be part of a repeated run, so the array covers only spans of consecutive repeated lines.
Their suffixes are sorted by prefix doubling (Manber and Myers, 1993). Suffixes that start with the same
removable run form a contiguous interval in that order, and the interval's longest common prefix (LCP) is the
full run they share.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from strikeline.llm.ids import deduplicate_by_id
from strikeline.operators.skew import broadcast_if_small, join_skewed
from strikeline.workspace import store

LINE_KEY = ("doc_id", "line")
END_SENTINEL = -1


def dedup_lines(
    docs: DataFrame, *, min_lines: int = 1, long_line: int = 100, doublings: int = 2
) -> DataFrame:
    """Remove every run of lines that occurs earlier in the corpus, ordered by ``doc_id`` and then line number.

    By default any single line counts as a run, so only the first occurrence of each line is kept. Runs shorter
    than ``min_lines`` are preserved, except for lines of at least ``long_line`` characters. Lines are trimmed
    before comparison. Blank lines are ignored when matching, and removed if the preceding line is removed.

    Returns the input columns with the deduplicated ``text``, then ``runs`` (see ``find_repeated_line_runs``) and
    ``n_removed``, the number of lines removed. Existing columns with these names are overwritten. Null or blank
    texts are unchanged, later duplicates of an entire text become empty, and long texts are processed in full.
    Null and duplicate ids follow the package's rules.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text").drop("runs", "n_removed")
    runs = _find_repeated_runs(docs, min_lines, long_line, doublings)
    run = struct("line", "n_lines", "source_doc_id", "source_line")
    runs_by_doc = runs.groupBy("doc_id").agg(
        sort_array(collect_list(run)).alias("runs")
    )
    runs_by_doc = store(
        runs_by_doc.withColumn("n_removed", _count_covered_lines(col("runs"))),
        "line-runs",
    )
    text = col("text")
    return docs.join(
        broadcast_if_small(runs_by_doc, 64 + 48 * size("runs")), "doc_id", "left"
    ).withColumns(
        {
            "text": when(col("runs").isNull(), text).otherwise(
                _remove_runs(text, col("runs"))
            ),
            "runs": coalesce("runs", array()),
            "n_removed": coalesce("n_removed", lit(0)).cast("long"),
        }
    )


def find_repeated_line_runs(
    docs: DataFrame, *, min_lines: int = 1, long_line: int = 100, doublings: int = 2
) -> DataFrame:
    """Return the runs ``dedup_lines`` removes: ``doc_id``, ``line``, ``n_lines``, ``source_doc_id``, ``source_line``.

    Non-blank lines are numbered from 0. The source is the run's first occurrence. Runs may overlap but are never
    nested. Each sort pass doubles the compared prefix length ``doublings`` times, which trades wider keys for
    fewer shuffles without changing the result.
    """
    return _find_repeated_runs(
        deduplicate_by_id(docs, "doc_id", "text"), min_lines, long_line, doublings
    )


def _find_repeated_runs(
    docs: DataFrame, min_lines: int, long_line: int, doublings: int
) -> DataFrame:
    if min_lines < 1 or doublings < 1:
        raise ValueError(
            "A run needs at least one line and a pass at least one doubling."
        )
    suffixes, levels = _sort_suffixes(
        _build_suffixes(docs, min_lines, long_line), 2**doublings
    )
    suffixes = suffixes.withColumn("head", explode("heads"))

    entry = struct("order", *LINE_KEY, "remaining")
    bounds = (
        F.min(entry).alias("lowest"),
        F.max(entry).alias("highest"),
        F.min(struct(*LINE_KEY)).alias("source"),
    )
    intervals = (
        suffixes.groupBy("head")
        .agg(*bounds, count("*").alias("count"))
        .filter("count > 1")
    )
    n_lines = (
        when(col("common") >= min_lines, col("common")).otherwise(1).alias("n_lines")
    )
    intervals = _with_common_prefix(intervals, levels).select(
        "head", "source", "count", n_lines
    )

    duplicates = join_skewed(
        suffixes.select("head", *LINE_KEY),
        store(intervals, "line-intervals"),
        ["head"],
        LINE_KEY,
    )
    duplicates = duplicates.filter(struct(*LINE_KEY) > col("source"))
    run_end = col("line") + col("n_lines")
    doc_window = Window.partitionBy("doc_id").orderBy("line", desc("n_lines"), "source")
    max_previous_end = F.max(run_end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_runs = duplicates.withColumn("reached", max_previous_end).filter(
        run_end > coalesce("reached", lit(0))
    )
    return maximal_runs.select(
        *LINE_KEY,
        "n_lines",
        *(col("source")[name].alias(f"source_{name}") for name in LINE_KEY),
    )


def _build_suffixes(docs: DataFrame, min_lines: int, long_line: int) -> DataFrame:
    """Return one row per repeated line, ranked by line id. ``heads`` holds the line ids of the shortest runs starting there."""
    non_blank_lines = array_remove(transform(split("text", "\n"), _trim_whitespace), "")
    lines = docs.select("doc_id", posexplode(non_blank_lines).alias("line", "content"))
    is_long = (length("content") >= long_line).alias("is_long")
    lines = store(
        lines.select(*LINE_KEY, unhex(md5("content")).alias("digest"), is_long), "lines"
    )
    line_ids = (
        lines.groupBy("digest")
        .count()
        .filter("count > 1")
        .withColumn("rank", monotonically_increasing_id())
    )
    repeated_lines = join_skewed(
        lines, store(line_ids, "line-ids"), ["digest"], LINE_KEY
    )

    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("line"))
    span_window = Window.partitionBy("doc_id", "stretch")
    remaining = F.max("line").over(span_window) - col("line") + 1
    prefix_ids = collect_list("rank").over(
        span_window.orderBy("line").rowsBetween(0, min_lines - 1)
    )
    run_prefixes = array(
        when(col("is_long"), array("rank")), when(remaining >= min_lines, prefix_ids)
    )
    return repeated_lines.withColumn("stretch", col("line") - row_number).select(
        *LINE_KEY,
        "stretch",
        "rank",
        array("rank").alias("order"),
        count("*").over(span_window).alias("stretch_lines"),
        remaining.alias("remaining"),
        array_distinct(array_compact(run_prefixes)).alias("heads"),
    )


def _sort_suffixes(
    suffixes: DataFrame, growth_factor: int
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Return the suffix array, represented by the sort key ``order``, and the ranked suffixes at each sort depth.

    At each depth, ``rank`` orders suffixes by their first ``depth`` lines, and ``parts`` holds the ranks of
    ``growth_factor`` consecutive blocks of that length. Ranking the distinct ``parts`` gives the next depth. A span
    is done once the depth reaches its length, so ``order`` lists a suffix's ranks only up to that depth.
    """
    span_window = Window.partitionBy("doc_id", "stretch").orderBy("line")
    levels: dict[int, DataFrame] = {}
    depth = 1
    while True:
        block_ranks = array(
            *(
                lead("rank", step * depth, END_SENTINEL).over(span_window)
                for step in range(growth_factor)
            )
        )
        levels[depth] = store(
            suffixes.withColumn("parts", block_ranks), "line-suffixes"
        )
        unsorted = levels[depth].filter(col("stretch_lines") > depth).drop("rank")
        if unsorted.isEmpty():
            sorted_dfs = (
                level.filter(col("stretch_lines") <= level_depth)
                for level_depth, level in levels.items()
            )
            return reduce(DataFrame.unionByName, sorted_dfs), levels
        ranks = (
            unsorted.groupBy("parts")
            .count()
            .orderBy("parts")
            .withColumn("rank", monotonically_increasing_id())
        )
        suffixes = join_skewed(
            unsorted, store(ranks, "line-ranks"), ["parts"], LINE_KEY
        ).drop("count")
        suffixes = suffixes.withColumn("order", array_append("order", col("rank")))
        depth *= growth_factor


def _with_common_prefix(
    intervals: DataFrame, levels: dict[int, DataFrame]
) -> DataFrame:
    """Add ``common``, the LCP length in lines of the ``lowest`` and ``highest`` suffixes, and thus of the whole interval.

    Iterates from the largest depth down to single lines, advancing both suffixes past their matching blocks.
    """
    intervals = intervals.withColumn("common", lit(0))
    for depth, level in reversed(levels.items()):
        for bound in ("lowest", "highest"):
            join_keys = {
                "doc_id": col(bound)["doc_id"],
                "line": col(bound)["line"] + col("common"),
            }
            block_ranks = level.select(*LINE_KEY, col("parts").alias(f"{bound}_parts"))
            intervals = (
                intervals.withColumns(join_keys)
                .join(block_ranks, list(LINE_KEY), "left")
                .drop(*LINE_KEY)
            )
        block_matches = zip_with(
            "lowest_parts", "highest_parts", lambda low, high: low == high
        )
        n_matching_blocks = coalesce(
            array_position(array_append(block_matches, False), False) - 1, lit(0)
        )
        intervals = intervals.withColumn(
            "common", col("common") + n_matching_blocks * depth
        )
        intervals = intervals.drop("lowest_parts", "highest_parts")
    return intervals.withColumn(
        "common", least("common", "lowest.remaining").cast("int")
    )


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r"))


def _end(run: Column) -> Column:
    return run["line"] + run["n_lines"]


def _count_covered_lines(runs: Column) -> Column:
    increments = transform(
        runs,
        lambda run, index: _end(run)
        - greatest(run["line"], _end(get(runs, index - 1))),
    )
    return aggregate(increments, lit(0), lambda acc, n_lines: acc + n_lines)


def _remove_runs(text: Column, runs: Column) -> Column:
    """Remove the sorted ``runs`` from ``text`` and rejoin the remaining lines."""

    def rebuild_text(lines: Column) -> Column:
        non_blank_indices = transform(
            lines, lambda line, index: when(_trim_whitespace(line) != "", index)
        )

        def join_gaps(line_offsets: Column) -> Column:
            def slice_gap(index: Column) -> Column:
                start = coalesce(get(line_offsets, _end(get(runs, index - 1))), lit(0))
                end = coalesce(get(line_offsets, get(runs, index)["line"]), size(lines))
                return F.slice(lines, start + 1, greatest(end - start, lit(0)))

            return array_join(
                flatten(transform(sequence(lit(0), size(runs)), slice_gap)), "\n"
            )

        return transform(
            array(array_append(array_compact(non_blank_indices), size(lines))),
            join_gaps,
        )[0]

    # Transforming a single-element array binds the value to a variable, so it is evaluated once instead of per run.
    return transform(array(split(text, "\n")), rebuild_text)[0]
