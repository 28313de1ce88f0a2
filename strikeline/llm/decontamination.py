"""Benchmark contamination detection using a prefix-filtered set containment join.

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. A passage that matches
the window must contain one of its first few shingles (the prefix), so only those are joined with the documents.
Each shingle match yields a candidate window position, which is dropped if out of bounds and verified otherwise.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_sort,
    arrow_udf,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from strikeline.llm.ids import select_texts_by_id
from strikeline.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    alphanumeric_words,
    iter_chunks,
    ragged_indices,
)
from strikeline.operators.skew import join_skewed
from strikeline.workspace import store

BLOOM_FILTER_BITS = 1 << 26
PROBE_SCHEMA = "struct<shingle long, position long, before long, context string>"

ShingleFinder = Callable[[TokenizedTexts], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    shingle_words: int = 5,
    containment: float = 1.0,
    contaminated_percent: int = 5,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A passage of the same length
    matches if at least a ``containment`` fraction of the window's shingles appear in it at the same offsets. The
    default requires an exact word-for-word match.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of matched words), ``spans`` (matched word ranges as
    ``start`` and exclusive ``end``), ``item_ids`` (sorted, as strings) and ``contaminated`` (true if at least one
    word and at least ``contaminated_percent`` percent of all words match).

    Null or blank texts have no words in either input, and an empty benchmark matches nothing. Long texts are not
    truncated. Items with the same id are treated as one item; an item with a null id produces matches but is
    omitted from ``item_ids``. Null and duplicate document ids are handled by ``deduplicate_by_id``; other columns
    are ignored. There is no limit on the benchmark size.
    """
    if not 0 < containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "Containment must lie in (0, 1], and windows and shingles need at least one word."
        )
    texts = select_texts_by_id(docs)
    shingles = store(
        _build_window_shingles(benchmark, window_words, shingle_words, containment),
        "benchmark-shingles",
    )
    counts = store(_count_corpus_shingles(texts, shingles), "benchmark-shingle-counts")

    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = shingles.join(counts, "shingle", "left").withColumn(
        "rarity", row_number().over(by_frequency)
    )
    prefixes = store(
        ranked.filter("rarity <= n_shingles - required + 1 AND count > 0"),
        "benchmark-prefixes",
    )

    probed_docs = store(
        _probe_prefix_shingles(texts, prefixes, window_words), "benchmark-probes"
    )
    probes = probed_docs.select("doc_id", "n_words", inline("probes"))
    candidates = join_skewed(
        probes, prefixes, ["shingle"], ["doc_id", "position"], counts=counts
    )
    candidates = candidates.withColumn("start", expr("position - offset")).withColumn(
        "end", expr("start + length")
    )
    matches = candidates.filter(
        when(expr("start >= 0 AND end <= n_words"), _meets_containment_threshold())
    )

    n_hit = coalesce("n_hit", lit(0))
    return probed_docs.join(_aggregate_by_document(matches), "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= contaminated_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _build_window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per shingle of each distinct window, with the ids of the items containing that window."""
    items = benchmark.select(
        col("item_id").cast("string"), alphanumeric_words(col("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window_texts = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    windows = items.select("item_id", explode(window_texts).alias("window")).filter(
        col("window") != ""
    )
    windows = windows.groupBy("window").agg(collect_set("item_id").alias("item_ids"))

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        text_idx, _, hashes = TokenizedTexts(texts).shingles(shingle_words)
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), hashes
        )

    length = size(split("window", " "))
    width = least(length, lit(shingle_words))
    return windows.select(
        "window",
        "item_ids",
        length.alias("length"),
        width.alias("width"),
        (length - width + 1).alias("n_shingles"),
        ceil(F.round((length - width + 1) * containment, 9)).alias("required"),
        posexplode(hash_shingles("window")).alias("offset", "shingle"),
    )


def _make_finder_factory(shingles: DataFrame) -> Callable[[], ShingleFinder]:
    """Broadcast a Bloom filter of ``shingles`` and return a factory that builds a finder in each task.

    A finder returns the text index, position and hash of every shingle that passes the filter. The filter has a
    fixed size, which bounds the broadcast. A larger benchmark only adds false positives, which the join drops.
    """
    widths = np.array(
        [row.width for row in shingles.select("width").distinct().collect()], np.int64
    )
    slots = shingles.select(
        pmod("shingle", lit(BLOOM_FILTER_BITS)).cast("int").alias("slot")
    )
    bitmap = slots.groupBy(expr("slot DIV 64 AS cell")).agg(
        expr("bit_or(shiftleft(1L, slot % 64)) AS bits")
    )
    bitmap_bc = shingles.sparkSession.sparkContext.broadcast(bitmap.toArrow())

    def create_finder() -> ShingleFinder:
        bloom_filter = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
        bloom_filter[bitmap_bc.value["cell"].to_numpy()] = bitmap_bc.value[
            "bits"
        ].to_numpy()

        def find_shingles(
            words: TokenizedTexts,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            text_idx = np.repeat(np.arange(len(words.counts)), len(widths))
            width = np.tile(widths, len(words.counts))
            scan_idx, position = ragged_indices(
                np.maximum(words.counts[text_idx] - width + 1, 0)
            )
            starts = words.offsets[text_idx][scan_idx] + position
            hashes = words.span_hashes(starts, starts + width[scan_idx])
            slot = hashes & (BLOOM_FILTER_BITS - 1)
            hits = np.flatnonzero((bloom_filter[slot >> 6] >> (slot & 63)) & 1)
            return text_idx[scan_idx[hits]], position[hits], hashes[hits]

        return find_shingles

    return create_finder


def _count_corpus_shingles(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    create_finder = _make_finder_factory(shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_shingles = create_finder()
        for chunk in iter_chunks(batches):
            _, _, hashes = find_shingles(
                TokenizedTexts(chunk["text"], NON_ALPHANUMERIC, lower=True)
            )
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _probe_prefix_shingles(
    texts: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return each document's word count and prefix shingle positions, with enough context to verify a window."""
    create_finder = _make_finder_factory(prefixes)

    def probe_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_shingles = create_finder()
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"], NON_ALPHANUMERIC, lower=True)
            text_idx, position, hashes = find_shingles(words)
            word_idx = words.offsets[text_idx] + position
            n_before = np.minimum(position, window_words - 1)
            context = words.excerpts(
                word_idx - n_before,
                np.minimum(word_idx + window_words, words.offsets[text_idx + 1]),
            )
            hits = pa.record_batch(
                {
                    "shingle": hashes,
                    "position": position,
                    "before": n_before,
                    "context": context,
                }
            )
            probes = pa.ListArray.from_arrays(
                np.searchsorted(text_idx, np.arange(len(chunk) + 1)),
                hits.to_struct_array(),
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_words": words.counts, "probes": probes}
            )

    return texts.mapInArrow(
        probe_documents, f"doc_id long, n_words long, probes array<{PROBE_SCHEMA}>"
    )


def _meets_containment_threshold() -> Column:
    """Check that enough of the window's shingles match the candidate passage word for word at the same offsets."""
    passage = F.slice(
        alphanumeric_words(col("context")),
        expr("int(before - offset + 1)"),
        col("length"),
    )
    word_matches = zip_with(
        passage, split("window", " "), lambda actual, expected: actual == expected
    )

    def accumulate_matches(acc: Column, is_match: Column) -> Column:
        run_length = when(is_match, acc["streak"] + 1).otherwise(0)
        match_count = acc["found"] + (run_length >= col("width")).cast("int")
        return struct(run_length.alias("streak"), match_count.alias("found"))

    initial_state = struct(lit(0).alias("streak"), lit(0).alias("found"))
    return aggregate(word_matches, initial_state, accumulate_matches)["found"] >= col(
        "required"
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans, count their words and collect item ids."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    item_ids = array_sort(array_distinct(flatten(collect_set("item_ids")))).alias(
        "item_ids"
    )
    spans = flagged.withColumn("span", F.sum("opens").over(doc_window)).groupBy(
        "doc_id", "span"
    )
    spans = spans.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), item_ids
    )
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    return spans.groupBy("doc_id").agg(
        F.sum(col("end") - col("start")).alias("n_hit"), sorted_spans, item_ids
    )
