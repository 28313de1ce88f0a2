"""Link counts and connected components for the matching pairs (links) found by a similarity join.

Links are never materialized as rows. Each task emits one row per linked item, with its local link count and the
smallest id reachable within the task. This preserves connectivity while keeping output linear in the task's input.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from strikeline.operators.skew import join_skewed
from strikeline.workspace import store

LINK_COUNT_SCHEMA = "id long, root long, links long"


class LinkCounter:
    """Tracks link counts and union-find roots within one task. Each item represents a number of exact ``copies``."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._places = np.unique(ids, return_inverse=True)
        self._copies = copies
        self._roots = np.arange(len(self._ids))
        self._links = np.zeros(len(self._ids), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record a link between items ``left[k]`` and ``right[k]``, given as indices into ``ids``."""
        left_nodes = self._places[left]
        right_nodes = self._places[right]
        np.add.at(self._links, left_nodes, self._copies[right])
        np.add.at(self._links, right_nodes, self._copies[left])
        roots = self._roots
        while (roots_differ := roots[left_nodes] != roots[right_nodes]).any():
            left_nodes = roots[left_nodes[roots_differ]]
            right_nodes = roots[right_nodes[roots_differ]]
            np.minimum.at(
                roots,
                np.maximum(left_nodes, right_nodes),
                np.minimum(left_nodes, right_nodes),
            )
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def table(self) -> pa.Table:
        has_links = self._links > 0
        return pa.table(
            {
                "id": self._ids[has_links],
                "root": self._ids[self._roots[has_links]],
                "links": self._links[has_links],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for every ``id`` or ``root`` in ``edges``.

    Each iteration sets every node's parent to its smallest neighbour, halves the paths in the resulting forest and
    redirects the other edges to the parents, until only stars remain (Liu and Tarjan, 2019). The number of
    iterations grows logarithmically with component size.
    """
    edges = edges.select(
        greatest("id", "root").alias("high"), least("id", "root").alias("low")
    ).filter("high > low")
    while True:
        endpoints = edges.select(explode(array("high", "low")).alias("id"), "low")
        aggregations = (
            F.min("low").alias("parent"),
            F.max("low").alias("largest"),
            count("*").alias("count"),
        )
        nodes = store(endpoints.groupBy("id").agg(*aggregations), "component-nodes")
        if nodes.filter("parent < largest").isEmpty():
            return nodes.select("id", col("parent").alias("component_id"))
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parents = nodes.select(
                col("id").alias(endpoint),
                col("parent").alias(f"{endpoint}_parent"),
                "count",
            )
            edges = join_skewed(edges, parents, [endpoint], [other_endpoint]).drop(
                "count"
            )
        new_endpoint = when(col("low") == col("high_parent"), col("high")).otherwise(
            col("high_parent")
        )
        edges = edges.select(
            greatest(new_endpoint, "low_parent").alias("high"),
            least(new_endpoint, "low_parent").alias("low"),
        )
        edges = store(edges.filter("high > low").distinct(), "component-edges")


def copy_classes(items: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``digest`` with its minimum ``id``, its ``count`` and the ``passthrough_cols`` its rows share."""
    aggregations = F.min("id").alias("id"), count("*").alias("count")
    return store(
        items.filter("digest IS NOT NULL")
        .groupBy("digest", *passthrough_cols)
        .agg(*aggregations),
        "copy-classes",
    )


def with_links(
    items: DataFrame, duplicate_groups: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to items, using the link counts from a self-join of their duplicate groups.

    Exact duplicates are linked to each other. Items with a null ``digest`` have no links.
    """
    link_counts = store(link_counts, "link-tallies")
    totals = (
        link_counts.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(link_counts), "id")
    )
    linked_groups = duplicate_groups.join(totals, "id", "left").filter(
        "count > 1 OR links > 0"
    )
    linked_groups = linked_groups.select(
        "digest", "count", "links", coalesce("component_id", "id").alias("component_id")
    )
    joined = join_skewed(
        items.filter("digest IS NOT NULL"),
        store(linked_groups, "linked-classes"),
        ["digest"],
        ["id"],
        "left",
    )
    return joined.unionByName(
        items.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        *items.drop("digest").columns,
        (coalesce("links", lit(0)) + coalesce("count", lit(1)) - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
