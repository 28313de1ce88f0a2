"""URL filtering using allow/block rules and a tree of path templates learned per host.

The tree is stored as one row per path and depth, so even large hosts are distributed across the cluster. Numbers,
identifiers and rare segments become wildcards. Sibling branches with statistically indistinguishable labels are
merged. A template is blocked if its smoothed bad-page rate exceeds a threshold.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    md5,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from strikeline.llm.ids import deduplicate_by_id
from strikeline.llm.words import lower_ascii
from strikeline.operators.skew import join_skewed
from strikeline.workspace import store

ALLOW, BLOCK = "allow", "block"
RATE_BINS = 20
# The 95th percentile of the chi-square distribution with one degree of freedom.
CHI_SQUARE_CRITICAL_VALUE = 3.841
HEX_ID_PATTERN = (
    r"(?<=/)(?=[a-fA-F-]*+\d)(?=[\d-]*+[a-fA-F])[0-9a-fA-F-]{16,}+(?=[/.]|$)"
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``."""
    url = coalesce(url, lit(""))
    return lower_ascii(regexp_extract(url, "://([^/?#]*)", 1)), regexp_extract(
        url, "://[^/?#]*([^?#]*)", 1
    )


def is_mostly_symbols(html: Column) -> Column:
    """Check whether at most two thirds of the visible characters are letters, as a heuristic for unlabelled pages."""
    non_visible_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1>|$)|<[^<>]*+>|(?<=&)#?\w++;|\s++"
    )
    visible_text = regexp_replace(html, non_visible_pattern, "")
    return transform(
        array(visible_text),
        lambda text: 3 * regexp_count(text, lit(r"\P{L}")) >= length(text),
    )[0]


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    *,
    min_support: int = 5,
    prior: tuple[float, float] = (1.0, 3.0),
    max_purity: float = 0.75,
) -> DataFrame:
    """Classify the ``url`` of each ``page_id`` by the longest matching rule, falling back to its path template.

    Labels come from the matching rule, or otherwise from the nullable expression ``is_bad``. A segment that occurs
    at a given depth in fewer than ``min_support`` of a host's pages becomes a wildcard, and a branch needs at least
    that many labels to be merged. A template's purity is its bad-label rate smoothed with the (bad, good)
    pseudocounts in ``prior``. Templates above ``max_purity`` block both labelled and unlabelled pages.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (its host and path, or null), ``verdict``, ``template`` and
    ``purity``. Ties in rule length go to the first rule listed. Null and malformed URLs get an empty host and path
    and are classified as one group. URLs are never truncated, and a duplicate URL counts once per page. Null and
    duplicate ids follow the package conventions; other columns are used only by ``is_bad``.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules) or min(prior) <= 0:
        raise ValueError(
            "A rule must allow or block, and both prior counts must be positive."
        )
    host, path = split_url(col("url"))
    urls = deduplicate_by_id(pages, "page_id", "url")
    urls = urls.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        lit(is_bad).cast("boolean").alias("bad"),
    )
    normalized_path = regexp_replace(
        regexp_replace(rtrim("path", lit("/")), HEX_ID_PATTERN, "{id}"), r"\d+", "{n}"
    )
    urls = urls.withColumns(
        {"fitting": _match_longest_rule(rules), "shape": normalized_path}
    )
    label = coalesce(col("fitting.verdict") == BLOCK, "bad")
    urls = store(
        urls.withColumns({"bad": label, "leaf": unhex(md5(concat("host", "shape")))}),
        "urls",
    )

    label_aggs = (
        count("*").alias("count"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    leaves = store(urls.groupBy("leaf", "host", "shape").agg(*label_aggs), "url-leaves")
    path_nodes = store(_build_path_tree(leaves, min_support), "url-tree")
    leaves = store(
        _build_path_templates(
            path_nodes, _merge_sibling_nodes(path_nodes, min_support)
        ),
        "url-templates",
    )

    purity = (F.sum("bad") + prior[0]) / (F.sum("labelled") + sum(prior))
    templates = leaves.groupBy("host", "template").agg(
        purity.alias("purity"), count("*").alias("count")
    )
    templates = store(templates, "url-purities")
    scored_leaves = join_skewed(
        leaves,
        templates.drop("count"),
        ["host", "template"],
        ["leaf"],
        counts=templates,
    )
    scored_leaves = store(
        scored_leaves.select("leaf", "count", "template", "purity"), "url-verdicts"
    )
    verdict = coalesce(
        "fitting.verdict", when(col("purity") > max_purity, BLOCK).otherwise(ALLOW)
    )
    return join_skewed(urls, scored_leaves, ["leaf"], ["page_id"]).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule string, verdict string>"),
    )


def _build_path_tree(leaves: DataFrame, min_support: int) -> DataFrame:
    """Return one row per leaf and depth, with the generalized ``segment`` and its ``node`` and ``parent`` ids.

    Support is counted per depth rather than per parent, so a static segment under a variable one stays static.
    """
    segment_key = ["site", "depth", "segment"]
    leaves = leaves.withColumn("site", xxhash64("host"))
    path_nodes = leaves.select(
        *leaves.drop("shape").columns,
        posexplode(split("shape", "/")).alias("depth", "segment"),
    )
    support = path_nodes.groupBy(*segment_key).agg(
        F.sum("count").alias("support"), count("*").alias("count")
    )
    static_segments = store(
        support.filter(col("support") >= min_support), "url-segments"
    )
    path_nodes = join_skewed(
        path_nodes,
        static_segments.drop("count"),
        segment_key,
        ["leaf"],
        "left",
        counts=static_segments,
    )
    path_nodes = path_nodes.withColumn(
        "segment", expr("IF(depth > 0 AND support IS NULL, '*', segment)")
    )
    node_id = bit_xor(xxhash64(*segment_key)).over(
        Window.partitionBy("leaf").orderBy("depth")
    )
    return path_nodes.withColumn("node", node_id).withColumn(
        "parent", col("node").bitwiseXOR(xxhash64(*segment_key))
    )


def _merge_sibling_nodes(path_nodes: DataFrame, min_support: int) -> DataFrame:
    """Return the group ``name`` of each node merged with its siblings. Nodes are first binned by bad-page rate."""
    label_aggs = (
        F.sum("labelled").alias("labelled"),
        F.sum("bad").alias("bad"),
        count("*").alias("count"),
    )
    branches = (
        path_nodes.filter("depth > 0")
        .groupBy("parent", "node", "segment")
        .agg(*label_aggs)
    )
    rate_bin = F.round(try_divide("bad", "labelled") * RATE_BINS).cast("long")
    branches = branches.filter(col("labelled") >= max(min_support, 1)).withColumn(
        "bin", rate_bin
    )
    branches = store(branches, "url-branches")

    @arrow_udf("array<string>")
    def get_merged_names(siblings: pa.Array) -> pa.Array:
        return pa.array(
            [_merge_bins(bins) for bins in siblings.to_pylist()], pa.list_(pa.string())
        )

    bins = branches.groupBy("parent", "bin").agg(
        *label_aggs, F.min("segment").alias("segment")
    )
    sorted_bins = sort_array(
        collect_list(struct("bin", "labelled", "bad", "count", "segment"))
    ).alias("bins")
    sibling_groups = (
        bins.groupBy("parent")
        .agg(sorted_bins, F.sum("count").alias("branches"))
        .filter("branches > 1")
    )
    bin_names = sibling_groups.withColumn("name", get_merged_names("bins")).select(
        "parent", inline(arrays_zip("bins", "name"))
    )
    bin_names = store(
        bin_names.filter("name IS NOT NULL").select(
            "parent", "bins.bin", "bins.count", "name"
        ),
        "url-merges",
    )
    merged_nodes = join_skewed(
        branches, bin_names.drop("count"), ["parent", "bin"], ["node"], counts=bin_names
    )
    return store(merged_nodes.select("node", "count", "name"), "url-merged-branches")


def _merge_bins(bins: list[dict]) -> list[str | None]:
    """Merge the most similar adjacent bins until all differ significantly (Kerber's ChiMerge) and name the groups."""
    groups = [[entry] for entry in bins]
    while (distances := [_chi_square(*pair) for pair in pairwise(groups)]) and min(
        distances
    ) < CHI_SQUARE_CRITICAL_VALUE:
        closest_idx = distances.index(min(distances))
        groups[closest_idx] += groups.pop(closest_idx + 1)
    names = []
    for group in groups:
        first_segment = min(entry["segment"] for entry in group)
        n_others = sum(entry["count"] for entry in group) - 1
        names += [f"({first_segment}|{n_others} more)" if n_others else None] * len(
            group
        )
    return names


def _chi_square(left: list[dict], right: list[dict]) -> float:
    n1, n2 = (sum(entry["labelled"] for entry in group) for group in (left, right))
    bad1, bad2 = (sum(entry["bad"] for entry in group) for group in (left, right))
    pooled_rate = (bad1 + bad2) / (n1 + n2)
    variance = pooled_rate * (1 - pooled_rate) * (1 / n1 + 1 / n2)
    return (bad1 / n1 - bad2 / n2) ** 2 / variance if variance else 0.0


def _build_path_templates(path_nodes: DataFrame, merged_nodes: DataFrame) -> DataFrame:
    """Build each leaf's template from its path through the merged tree."""
    path_nodes = join_skewed(
        path_nodes,
        merged_nodes.drop("count"),
        ["node"],
        ["leaf"],
        "left",
        counts=merged_nodes,
    )
    names = sort_array(
        collect_list(struct("depth", coalesce("name", "segment").alias("name")))
    )["name"]
    template = coalesce(nullif(array_join(names, "/"), lit("")), lit("/"))
    return path_nodes.groupBy("leaf", "host", "count", "labelled", "bad").agg(
        template.alias("template")
    )
