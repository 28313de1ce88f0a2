"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a cosine similarity threshold is equivalent to a Euclidean radius. Each vector is assigned to
the Voronoi cell of its nearest pivot. By the triangle inequality, it can match a vector in another cell only if it
lies within that radius of their boundary, so only those vectors are replicated. Each pair of cells is then joined
independently.

Each cell has two zones. The core contains the vectors within half the radius of the pivot. By the same inequality
these all match each other, so their links are counted without pairwise comparison. The rim is the rest of the cell.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    explode,
    expr,
    forall,
    get,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    unhex,
    when,
    xxhash64,
)

from strikeline.llm.ids import deduplicate_by_id
from strikeline.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    copy_classes,
    with_links,
)
from strikeline.llm.words import counts_to_offsets, ragged_indices
from strikeline.operators.skew import get_shuffle_partitions
from strikeline.workspace import store

MAX_PIVOTS = 2048
CANDIDATES_PER_PIVOT = 4
DENSE_CLUSTER_SEEDS = 128
MATRIX_CHUNK_ROWS = 128
# The zone ids of cell c are 2c + RIM and 2c + CORE.
RIM, CORE = 0, 1
# Floating-point tolerance for the pruning bounds. It never affects whether a pair is linked.
DISTANCE_TOLERANCE = 1e-6


def dedup_embeddings(
    vectors: DataFrame, *, threshold: float = 0.9, block_rows: int = 8192
) -> DataFrame:
    """Link all pairs whose ``embedding`` cosine similarity, in double precision, is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (the number of other vectors linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (``vec_id == component_id``).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Otherwise,
    identical vectors are linked; vectors of different dimensions are not. Null and duplicate ids are handled by
    ``deduplicate_by_id``; other columns are ignored.

    Each task compares two blocks of about ``block_rows`` rows, regardless of cell skew. Pivots are selected from a
    sample of at most ``CANDIDATES_PER_PIVOT * MAX_PIVOTS + DENSE_CLUSTER_SEEDS`` vectors and only affect
    performance. A large, tight cluster of near duplicates gets a pivot at its centroid and takes linear time.
    Pruning works well on clustered data but poorly on uniform high-dimensional data, where cost is near quadratic.
    """
    if not -1 <= threshold <= 1 or block_rows < 1:
        raise ValueError(
            "The threshold must lie in [-1, 1] and a block needs at least one row."
        )
    vectors = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long").alias("id"), "embedding"),
        "id",
        "embedding",
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    digest = when(is_valid, unhex(md5(col("embedding").cast("string"))))
    digests = store(vectors.select("id", digest.alias("digest")), "vector-digests")
    duplicate_groups = copy_classes(digests)
    distinct_vectors = store(
        vectors.join(duplicate_groups.select("id", col("count").alias("copies")), "id"),
        "distinct-vectors",
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile.combine_chunks().to_batches()[0], threshold)

    radius = np.sqrt(2 - 2 * threshold)
    zoned_vectors = _assign_zones(
        distinct_vectors, _select_pivots(distinct_vectors, radius, block_rows), radius
    )
    tiles = _tiles(zoned_vectors, block_rows)
    # Tiles are small but CPU-heavy, so repartition explicitly to stop AQE from coalescing partitions by size.
    tiles = tiles.repartition(get_shuffle_partitions(tiles), "low", "high").groupBy(
        "low", "high"
    )
    link_counts = tiles.applyInArrow(join_tile, LINK_COUNT_SCHEMA).union(
        _count_core_links(zoned_vectors)
    )
    return with_links(digests, duplicate_groups, link_counts).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        expr("id = component_id").alias("kept"),
    )


def _to_scaled_matrix(
    embeddings: pa.ListArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors truncated or padded to ``dim`` and their full norms, rescaled exactly to avoid overflow."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    row_idx, col_idx = ragged_indices(lengths)
    values = embeddings.flatten().to_numpy().astype(float)
    max_abs = np.maximum.reduceat(np.abs(values), counts_to_offsets(lengths)[:-1])
    values = np.ldexp(values, -np.frexp(max_abs)[1][row_idx])
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[col_idx < dim]
    return matrix, np.sqrt(np.bincount(row_idx, values * values, len(embeddings)))


def _to_unit_vectors(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalize the vectors and project them into the pivot space. Truncation never increases a distance."""
    matrix, norms = _to_scaled_matrix(embeddings, dim)
    return matrix / norms[:, None]


def _select_pivots(vectors: DataFrame, radius: float, block_rows: int) -> np.ndarray:
    """Select enough pivots for the average cell to fill three quarters of a block.

    Centroids of dense clusters large enough to fill a cell are selected first, the rest by farthest-first traversal.
    """
    n_pivots = min(4 * vectors.count() // (3 * block_rows) + 2, MAX_PIVOTS)
    sample = vectors.orderBy(xxhash64("id"), "id").limit(
        CANDIDATES_PER_PIVOT * n_pivots + DENSE_CLUSTER_SEEDS
    )
    sample = sample.toArrow()["embedding"]
    if not len(sample):
        return np.ones((1, 1))
    candidates = _to_unit_vectors(
        sample.combine_chunks(), int(np.median(pc.list_value_length(sample)))
    )
    cluster_masks = candidates[:DENSE_CLUSTER_SEEDS] @ candidates.T >= 1 - radius**2 / 2
    seeds = np.flatnonzero(cluster_masks.sum(axis=1) * n_pivots >= len(candidates))
    pivots = []
    distances = np.full(len(candidates), np.inf)
    while len(pivots) < n_pivots and distances.max() > DISTANCE_TOLERANCE:
        pivots.append(
            candidates[cluster_masks[seeds[0]]].mean(axis=0)
            if len(seeds)
            else candidates[distances.argmax()]
        )
        distances = np.minimum(
            distances, np.linalg.norm(candidates - pivots[-1], axis=1)
        )
        seeds = seeds[distances[seeds] > radius + DISTANCE_TOLERANCE]
    return np.array(pivots)


def _iter_pivot_scores(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield row chunks with a score per pivot: minus half the squared distance, up to a per-row constant."""
    half_sq_norms = (pivots * pivots).sum(axis=1) / 2
    for batch in batches:
        for start in range(0, len(batch), MATRIX_CHUNK_ROWS):
            chunk = batch.slice(start, MATRIX_CHUNK_ROWS)
            yield chunk, _to_unit_vectors(
                chunk["embedding"], pivots.shape[1]
            ) @ pivots.T - half_sq_norms


def _assign_zones(vectors: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Add each vector's ``zone`` and the list of zones it must be compared against, ``bordered``."""
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    def add_zone_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = pivots_bc.value @ pivots_bc.value.T
        pivot_distances = np.sqrt(
            np.maximum(np.add.outer(gram.diagonal(), gram.diagonal()) - 2 * gram, 0)
        )
        for chunk, scores in _iter_pivot_scores(batches, pivots_bc.value):
            rows = np.arange(len(chunk))
            nearest = scores.argmax(axis=1)
            # Distances are exact only for vectors with the same dimension as the pivots, so cores exclude all others.
            has_pivot_dim = (
                pc.list_value_length(chunk["embedding"]).to_numpy()
                == pivots_bc.value.shape[1]
            )
            sq_distances = np.where(has_pivot_dim[:, None], 1 - 2 * scores, np.inf)
            in_core = (
                sq_distances[rows, nearest] <= (radius / 2) ** 2 - DISTANCE_TOLERANCE
            )
            rim_mask = (
                scores[rows, nearest][:, None] - scores
                <= radius * pivot_distances[nearest] + DISTANCE_TOLERANCE
            )
            core_mask = rim_mask & (
                sq_distances <= (radius + radius / 2) ** 2 + DISTANCE_TOLERANCE
            )
            core_mask[rows, nearest] &= ~in_core
            row_idx, zone = np.nonzero(
                np.stack([rim_mask, core_mask], axis=2).reshape(len(chunk), -1)
            )
            neighbour_zones = pa.ListArray.from_arrays(
                np.searchsorted(row_idx, np.arange(len(chunk) + 1)), zone
            )
            assigned_zones = pa.array(2 * nearest + np.where(in_core, CORE, RIM))
            yield chunk.append_column("zone", assigned_zones).append_column(
                "bordered", neighbour_zones
            )

    input_ddl = vectors.schema.toDDL().replace(" NOT NULL", "")
    return store(
        vectors.mapInArrow(
            add_zone_columns, f"{input_ddl}, zone long, bordered array<long>"
        ),
        "vector-zones",
    )


def _count_core_links(zoned_vectors: DataFrame) -> DataFrame:
    """Count the links within each core, where all pairs match. The broadcast has at most one row per pivot."""
    core_vectors = zoned_vectors.filter(col("zone") % 2 == CORE)
    core_stats = core_vectors.groupBy("zone").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    linked = core_vectors.join(broadcast(core_stats), "zone").filter("total > copies")
    return linked.selectExpr("id", "root", "total - copies AS links")


def _tiles(zoned_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to the tiles (block pairs) that join its block with those of its neighbour zones."""
    zone_sizes = dict(zoned_vectors.groupBy("zone").count().collect())
    block_counts = [
        -(-zone_sizes.get(zone, 0) // block_rows)
        for zone in range(max(zone_sizes, default=0) + 1)
    ]

    def block_offset(zone: Column) -> Column:
        return get(lit(counts_to_offsets(block_counts)), zone.cast("int"))

    zone = col("zone")
    target_zone = col("visited")
    block_id = block_offset(zone) + pmod(
        xxhash64("zone", "id"), block_offset(zone + 1) - block_offset(zone)
    )
    replicas = _replicate_to_neighbour_zones(zoned_vectors.withColumn("own", block_id))
    replicas = replicas.withColumn(
        "other",
        explode(sequence(block_offset(target_zone), block_offset(target_zone + 1) - 1)),
    )
    tile_key = least("own", "other").alias("low"), greatest("own", "other").alias(
        "high"
    )
    return replicas.select("id", "copies", "embedding", "own", *tile_key)


def _replicate_to_neighbour_zones(zoned_vectors: DataFrame) -> DataFrame:
    """Return one row per vector and neighbour zone (``visited``), keeping only mutually adjacent zones.

    Zone adjacency is broadcast as a bitmap with one bit per zone pair, so ``MAX_PIVOTS`` bounds its size.
    """
    zone_pairs = zoned_vectors.select(
        col("zone").alias("guest"), explode("bordered").alias("zone")
    )
    bitmask = expr("bit_or(shiftleft(1L, int(guest % 64))) AS guests")
    adjacency = zone_pairs.groupBy("zone", expr("guest DIV 64 AS word")).agg(bitmask)
    replicas = zoned_vectors.withColumn("visited", explode("bordered")).withColumn(
        "word", expr("visited DIV 64")
    )
    return replicas.join(broadcast(adjacency), ["zone", "word"]).filter(
        "bit_get(guests, int(visited % 64)) = 1"
    )


def _join_tile(tile: pa.RecordBatch, threshold: float) -> pa.Table:
    link_counter = LinkCounter(tile["id"].to_numpy(), tile["copies"].to_numpy())
    block_ids = tile["own"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    dims = pc.list_value_length(tile["embedding"]).to_numpy()
    for dim in np.intersect1d(dims[block_ids == low], dims[block_ids == high]):
        left, right = (
            np.flatnonzero((block_ids == block) & (dims == dim))
            for block in (low, high)
        )
        left_matrix, left_norms = _to_scaled_matrix(tile["embedding"].take(left), dim)
        right_matrix, right_norms = _to_scaled_matrix(
            tile["embedding"].take(right), dim
        )
        right_unit_vectors = (right_matrix / right_norms[:, None]).T.copy()
        for start in range(0, len(left), MATRIX_CHUNK_ROWS):
            rows = np.arange(start, min(start + MATRIX_CHUNK_ROWS, len(left)))
            projections = left_matrix[rows] @ right_unit_vectors
            if low == high:
                projections[rows - start, rows] = -np.inf
            rows = rows[
                projections.max(axis=1)
                >= (threshold - DISTANCE_TOLERANCE) * left_norms[rows]
            ]
            row_idx, col_idx = np.nonzero(
                left_matrix[rows]
                @ right_matrix.T
                / np.outer(left_norms[rows], right_norms)
                >= threshold
            )
            is_unique_pair = (rows[row_idx] < col_idx) | (low < high)
            link_counter.add(
                left[rows[row_idx[is_unique_pair]]], right[col_idx[is_unique_pair]]
            )
    return link_counter.table()
