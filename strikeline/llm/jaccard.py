"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must share one of their first few shingles (the
prefix). Sets with the same prefix and size form a group. Filters run on group pairs, and only the pairs that pass
are expanded into their members and verified.

A shingle that occurs in only one set is unique to it (``private``). Unique shingles sort first and never match, so
prefixes are compared by their number of unique shingles and the shared shingles that follow. Sets of the same size
that differ only in unique shingles, such as documents generated from one template, form a family. All members of a
family match the same other sets, so only one representative goes through the join.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from strikeline.llm.ids import select_texts_by_id
from strikeline.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    copy_classes,
    with_links,
)
from strikeline.llm.words import TokenizedTexts, iter_chunks, counts_to_offsets
from strikeline.operators.skew import broadcast_if_small, join_skewed
from strikeline.workspace import store

# For block sizing, this many shared shingles count as one additional set.
SHINGLES_PER_SLOT = 1000
MATRIX_CHUNK_COLUMNS = 4096


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_sets: int = 600,
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other documents linked directly). There are no false negatives;
    shingles are compared by 64-bit hashes. Words are split on ASCII whitespace, and A to Z are lower-cased.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank texts have no shingles and
    are never linked. The threshold is inclusive, and identical texts are linked. Long texts are not truncated.
    Null and duplicate ids are handled by ``deduplicate_by_id``; other columns are ignored. Each task compares two
    blocks of about ``block_sets`` sets at a time, regardless of the size of a near-duplicate cluster.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1] and a shingle needs at least one word."
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts_by_id(docs).withColumnRenamed("doc_id", "id")

    digests = store(_compute_set_digests(texts, shingle_words), "shingle-profiles")
    duplicate_groups = copy_classes(digests, ["size"])
    sets = _build_ordered_sets(
        texts,
        _prune_unique_prefix_sets(duplicate_groups, texts, shingle_words, similarity),
        shingle_words,
        similarity,
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile.combine_chunks().to_batches()[0], similarity)

    family_aggs = (
        F.min("id").alias("id"),
        F.sum("copies").alias("copies"),
        count("*").alias("count"),
    )
    families = store(
        sets.groupBy("family", "group", "size", "shared", "prefix").agg(*family_aggs),
        "twin-families",
    )
    tiles = _tiles(families.drop("family", "count"), similarity, block_sets).groupBy(
        "lead", "low", "high"
    )
    link_counts = store(
        tiles.applyInArrow(join_tile, LINK_COUNT_SCHEMA), "tile-tallies"
    )
    return with_links(
        digests,
        duplicate_groups,
        link_counts.union(
            _propagate_family_links(sets, families, link_counts, similarity)
        ),
    ).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def _min_overlap(similarity: Fraction) -> Column:
    """Return the minimum number of shingles that a set of ``size`` must share with any matching set."""
    return expr(
        f"(size * {similarity.numerator} + {similarity.denominator - 1}) DIV {similarity.denominator}"
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set and the sorted sets concatenated into one array."""
    text_idx, _, shingles = TokenizedTexts(texts, lower=True).shingles(width)
    for start, end in pairwise(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:end].sort()
    distinct_mask = np.ones(len(text_idx), bool)
    distinct_mask[1:] = (shingles[1:] != shingles[:-1]) | (
        text_idx[1:] != text_idx[:-1]
    )
    return (
        np.bincount(text_idx[distinct_mask], minlength=len(texts)),
        shingles[distinct_mask],
    )


def _compute_set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Compute the size and digest of each document's shingle set. The digest is null for an empty set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sizes, shingles = _build_shingle_sets(chunk["text"], width)
            digests = [
                (
                    hashlib.sha256(shingles[start:end]).digest()[:16]
                    if start < end
                    else None
                )
                for start, end in pairwise(counts_to_offsets(sizes).tolist())
            ]
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "size": sizes,
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    return texts.mapInArrow(compute_digests, "id long, size long, digest binary")


def _explode_shingles(
    texts: DataFrame, width: int, hash_fraction: Fraction = Fraction(1)
) -> DataFrame:
    """Return one row per document and distinct shingle in the lowest ``hash_fraction`` of the hash space."""
    max_hash = int(hash_fraction * (2**64 - 1)) - 2**63

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sizes, shingles = _build_shingle_sets(chunk["text"], width)
            in_range = shingles <= max_hash
            yield pa.record_batch(
                {
                    "id": np.repeat(chunk["id"].to_numpy(), sizes)[in_range],
                    "shingle": shingles[in_range],
                }
            )

    return texts.mapInArrow(emit_shingles, "id long, shingle long")


def _prune_unique_prefix_sets(
    duplicate_groups: DataFrame, texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Drop sets whose prefix provably contains only unique shingles, since they cannot match another set.

    It is enough to find as many unique shingles as the prefix length. Sampling a fraction of the hash space somewhat
    larger than the prefix fraction finds them for most sets; all remaining sets proceed to the join.
    """
    shingles = _explode_shingles(
        texts, width, min(Fraction(8, 5) * (1 - similarity), Fraction(1))
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), count("*").alias("holders")
    )
    unique_counts = (
        frequencies.filter("holders = 1").groupBy("id").agg(count("*").alias("private"))
    )
    is_candidate = col("size") - coalesce("private", lit(0)) >= _min_overlap(similarity)
    candidate_sets = duplicate_groups.join(unique_counts, "id", "left").filter(
        is_candidate
    )
    return store(
        candidate_sets.select("id", "size", col("count").alias("copies")), "open-sets"
    )


def _build_ordered_sets(
    texts: DataFrame, sets: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Add each set's ``shared`` shingles (rarest first), their ``prefix``, and the ``group`` and ``family`` keys."""
    shingles = store(
        _explode_shingles(texts.join(broadcast_if_small(sets), "id", "semi"), width),
        "shingles",
    )
    frequencies = store(
        shingles.groupBy("shingle").count().filter("count > 1"), "shingle-frequencies"
    )
    by_frequency = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    ordered = (
        join_skewed(shingles, frequencies, ["shingle"], ["id"])
        .groupBy("id")
        .agg(by_frequency.alias("shared"))
    )
    prefix_length = (F.size("shared") - _min_overlap(similarity) + 1).cast("int")
    prefix = F.slice("shared", 1, prefix_length)
    ordered = (
        ordered.join(sets, "id").filter(prefix_length > 0).withColumn("prefix", prefix)
    )
    family_key = array(xxhash64("size", "shared"), xxhash64("shared", "size"))
    return store(
        ordered.withColumns(
            {"group": xxhash64("size", "prefix"), "family": family_key}
        ),
        "ordered-sets",
    )


def _propagate_family_links(
    sets: DataFrame, families: DataFrame, link_counts: DataFrame, similarity: Fraction
) -> DataFrame:
    """Propagate each representative's links to its family, and link members to each other if similar enough."""
    overlap_ratio = 2 * similarity / (1 + similarity)
    members_match = expr(
        f"bigint(size(shared)) * {overlap_ratio.denominator} >= size * {overlap_ratio.numerator}"
    ).alias("mutual")
    external_links = link_counts.groupBy("id").agg(F.sum("links").alias("outside"))
    linked = families.filter("count > 1").select(
        "family", "count", "id", col("copies").alias("total"), members_match
    )
    linked = (
        linked.join(external_links, "id", "left")
        .fillna({"outside": 0})
        .filter("mutual OR outside > 0")
    )
    linked = store(linked.withColumnRenamed("id", "root"), "linked-families")
    members = join_skewed(
        sets.select("id", "copies", "family"), linked, ["family"], ["id"]
    )
    return members.selectExpr(
        "id",
        "root",
        "IF(id = root, 0, outside) + IF(mutual, total - copies, 0) AS links",
    )


def _tiles(sets: DataFrame, similarity: Fraction, block_sets: int) -> DataFrame:
    """Replicate each set to the tiles that compare it with every group sharing one of its prefix shingles.

    Groups that share a shingle go to a bucket keyed by their smallest group id (``lead``), so near duplicates are
    shuffled a few times rather than once per shingle. Postings are keyed by size band to separate sets of very
    different sizes. Oversized buckets are split into blocks, and a tile is one pair of blocks.
    """
    slots = F.sum(1 + F.size("shared") / SHINGLES_PER_SLOT).alias("seats")
    groups = sets.groupBy("group", "size", "prefix").agg(
        count("*").alias("members"), slots
    )
    bands = sequence(
        *(floor(log2(size) / 2) for size in (_min_overlap(similarity), col("size")))
    )
    postings = groups.withColumn("band", explode(bands)).withColumn(
        "shingle", explode("prefix")
    )
    postings = postings.select(
        xxhash64("band", "shingle").alias("token"), "group", "members", "seats"
    )

    token_aggs = (
        F.min("group").alias("lead"),
        count("*").alias("count"),
        F.sum("members").alias("holders"),
    )
    token_buckets = store(
        postings.groupBy("token")
        .agg(*token_aggs)
        .filter("holders > 1")
        .drop("holders"),
        "prefix-leads",
    )
    group_aggs = (
        collect_set("lead").alias("leads"),
        F.max("members").alias("count"),
        F.max("seats").alias("seats"),
    )
    group_buckets = store(
        join_skewed(postings, token_buckets, ["token"], ["group"])
        .groupBy("group")
        .agg(*group_aggs),
        "group-routes",
    )
    bucket_aggs = F.sum("count").alias("count"), ceil(
        F.sum("seats") / block_sets
    ).alias("blocks")
    bucket_sizes = (
        group_buckets.withColumn("lead", explode("leads"))
        .groupBy("lead")
        .agg(*bucket_aggs)
    )
    oversized_buckets = store(bucket_sizes.filter("blocks > 1"), "crowded-meetings")

    replicas = join_skewed(
        sets, group_buckets.drop("seats"), ["group"], ["id"]
    ).withColumn("lead", explode("leads"))
    replicas = join_skewed(
        replicas.drop("count"), oversized_buckets, ["lead"], ["id"], "left"
    ).fillna({"blocks": 1})
    block_id = pmod(xxhash64("lead", "id"), col("blocks"))
    return replicas.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    ).select(
        *sets.drop("group").columns,
        "lead",
        least(block_id, "other").alias("low"),
        greatest(block_id, "other").alias("high"),
        (block_id <= col("other")).alias("left"),
        (block_id >= col("other")).alias("right"),
        F.filter("leads", lambda bucket_id: bucket_id < col("lead")).alias(
            "smaller_leads"
        ),
    )


def _join_tile(tile: pa.RecordBatch, similarity: Fraction) -> pa.Table:
    """Filter the tile's group pairs, expand the remaining ones into candidate set pairs, and verify those."""
    sizes = tile["size"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("left", "right")
    )
    first_row_by_key: dict[tuple[int, bytes], int] = {}
    group_keys = zip(
        sizes.tolist(),
        (prefix.values.to_numpy().tobytes() for prefix in tile["prefix"]),
        strict=True,
    )
    group_ids = np.array(
        [first_row_by_key.setdefault(key, row) for row, key in enumerate(group_keys)]
    )
    left_groups, left_inverse = np.unique(group_ids[left], return_inverse=True)
    right_groups, right_inverse = np.unique(group_ids[right], return_inverse=True)

    candidates = _filter_groups(tile, left_groups, right_groups, similarity)[
        np.ix_(left_inverse, right_inverse)
    ]
    if tile["low"][0] == tile["high"][0]:
        candidates = np.triu(candidates, 1)
    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left = left[rows]
    right = right[columns]
    candidates = candidates[np.ix_(rows, columns)]

    is_similar = _count_overlaps(tile["shared"], left, right) >= _min_pair_overlaps(
        sizes[left], sizes[right], similarity
    )
    rows, columns = np.nonzero(candidates & is_similar)
    link_counter = LinkCounter(tile["id"].to_numpy(), tile["copies"].to_numpy())
    link_counter.add(left[rows], right[columns])
    return link_counter.table()


def _filter_groups(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return a mask of group pairs that pass the prefix, length and position filters and share no lower bucket id."""
    sizes = tile["size"].to_numpy()
    shared_counts = pc.list_value_length(tile["shared"]).to_numpy()
    suffix_lengths = shared_counts - pc.list_value_length(tile["prefix"]).to_numpy()
    min_overlaps = _min_pair_overlaps(sizes[left], sizes[right], similarity)
    prefix_overlaps = _count_overlaps(tile["prefix"], left, right)
    return (
        (prefix_overlaps > 0)
        & (np.minimum.outer(shared_counts[left], shared_counts[right]) >= min_overlaps)
        & (
            prefix_overlaps
            + np.maximum.outer(suffix_lengths[left], suffix_lengths[right])
            >= min_overlaps
        )
        & (_count_overlaps(tile["smaller_leads"], left, right) == 0)
    )


def _min_pair_overlaps(
    left_sizes: np.ndarray, right_sizes: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return the minimum overlap each pair of sets needs to meet the similarity threshold."""
    overlap_ratio = similarity / (1 + similarity)
    return -(
        -np.add.outer(left_sizes, right_sizes)
        * overlap_ratio.numerator
        // overlap_ratio.denominator
    )


def _count_overlaps(
    lists: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every ``left`` and ``right`` list pair using matrix multiplication."""
    selected = lists.take(np.concatenate([left, right]))
    values = selected.flatten().to_numpy()
    order = np.argsort(values)
    rows = pc.list_parent_indices(selected).to_numpy()[order]
    columns = counts_to_offsets(np.diff(values[order]) != 0)
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, columns[-1] + 1, MATRIX_CHUNK_COLUMNS):
        chunk_slice = slice(
            *np.searchsorted(
                columns[: len(values)], [start, start + MATRIX_CHUNK_COLUMNS]
            )
        )
        incidence = np.zeros(
            (len(selected), min(MATRIX_CHUNK_COLUMNS, columns[-1] + 1 - start)),
            np.float32,
        )
        incidence[rows[chunk_slice], columns[chunk_slice] - start] = 1
        overlaps += incidence[: len(left)] @ incidence[len(left) :].T
    return overlaps
