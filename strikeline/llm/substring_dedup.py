"""Cross-document substring deduplication using one FM-index per shard.

Searching every shard for every document would be quadratic, so text is routed by anchor. A word window's anchor
is its minimizer, the smallest hash among its n-grams, so identical windows share an anchor. All text around an
anchor goes to the shard of its home, the first document containing it. Each shard indexes its text and computes
matching statistics for the later documents to find duplicate spans. Hashes are used only for routing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from strikeline.llm.fm_index import FMIndex
from strikeline.llm.ids import select_texts_by_id
from strikeline.llm.words import (
    TokenizedTexts,
    iter_chunks,
    counts_to_offsets,
    ragged_indices,
)
from strikeline.operators.skew import join_skewed
from strikeline.workspace import store

HOME_BLOCK_KEY = ("home_doc", "home_block")
SEGMENT_KEY = ("doc_id", "offset")
# Route text in blocks of this many windows so that a long document is distributed across shards.
WINDOWS_PER_BLOCK = 192
SEGMENT_SCHEMA = "doc_id long, offset long, text string, n_words long, home_doc long, home_block long, slices long"
RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start long, end long>>"


def dedup_substrings(
    docs: DataFrame, *, window_words: int = 50, shard_words: int = 400_000
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Matches are computed on the original
    input, and duplicates within a document are kept. Returns ``doc_id``, the remaining ``text`` with its original
    spacing, the input ``n_words``, ``n_removed`` and ``spans``, the removed word ranges as ``[start, end)``.

    Null text has no words and stays null. Text shorter than a window is unchanged, later copies of longer text
    lose all their words, and input is never truncated. Null and duplicate ids follow the package conventions;
    other columns are ignored. A task indexes about ``shard_words`` words at a time, regardless of skew.
    """
    if window_words < 1 or shard_words < 1:
        raise ValueError("A window and a shard need at least one word.")
    texts = select_texts_by_id(docs)
    slice_words = -(-shard_words // 2)
    routed = _route_segments(
        texts.withColumn("offset", lit(0).cast("long")),
        window_words,
        -(-window_words // 3),
        slice_words,
    )
    segments = routed.filter("slices = 1")
    skewed = routed.filter("slices > 1").select(*SEGMENT_KEY, "text")
    if not skewed.isEmpty():
        # With full windows as anchors, the home block contains every window routed to it. Query segments can
        # then be salted across any number of shards, with the home text replicated to each.
        segments = segments.unionByName(
            _route_segments(skewed, window_words, window_words, slice_words)
        )

    salted_slice = array(pmod(xxhash64(*SEGMENT_KEY), col("slices")))
    slices = when(
        expr("doc_id = home_doc"), sequence(lit(0), col("slices") - 1)
    ).otherwise(salted_slice)
    segments = segments.withColumn("slice", explode(slices))
    n_shards = (segments.agg(F.sum("n_words")).first()[0] or 0) // shard_words + 1
    shards = segments.withColumn(
        "shard", pmod(xxhash64(*HOME_BLOCK_KEY, "slice"), lit(n_shards))
    ).groupBy("shard")

    def find_matches(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window_words)

    matches = store(
        shards.applyInArrow(find_matches, "doc_id long, start long, end long"),
        "repeated-passages",
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    matches_by_doc = matches.groupBy("doc_id").agg(sorted_spans.alias("matches"))
    return texts.join(matches_by_doc, "doc_id", "left").mapInArrow(
        _remove_matches, RESULT_SCHEMA
    )


def _route_segments(
    texts: DataFrame, window_words: int, anchor_words: int, slice_words: int
) -> DataFrame:
    """Extract text whose anchors occur in multiple documents, as one segment per source block and home block.

    Each row of ``texts`` starts at word ``offset`` of its document. ``slices`` is the number of slices of
    ``slice_words`` words needed for the query text routed to the segment's home block.
    """
    runs = store(_find_anchor_runs(texts, window_words, anchor_words), "anchor-runs")
    runs = runs.withColumn("block", expr(f"(offset + first) DIV {WINDOWS_PER_BLOCK}"))
    home_aggs = F.min("doc_id").alias("home_doc"), min_by("block", "doc_id").alias(
        "home_block"
    )
    home_blocks = runs.groupBy("anchor").agg(
        *home_aggs, F.max("doc_id").alias("last_doc"), count("*").alias("count")
    )
    home_blocks = store(
        home_blocks.filter("home_doc < last_doc").drop("last_doc"), "anchor-homes"
    )

    spans = join_skewed(runs, home_blocks, ["anchor"], ["doc_id", "block"]).groupBy(
        *SEGMENT_KEY, "block", *HOME_BLOCK_KEY
    )
    spans = store(
        spans.agg(
            F.min("first").alias("first"), (F.max("last") + window_words).alias("end")
        ),
        "routed-spans",
    )
    load_aggs = ceil(F.sum(col("end") - col("first")) / slice_words).alias(
        "slices"
    ), count("*").alias("count")
    skewed_blocks = store(
        spans.filter("doc_id > home_doc")
        .groupBy(*HOME_BLOCK_KEY)
        .agg(*load_aggs)
        .filter("slices > 1"),
        "crowded-homes",
    )
    spans = join_skewed(
        spans, skewed_blocks, HOME_BLOCK_KEY, ["doc_id", "block"], "left"
    ).fillna({"slices": 1})
    spans_by_text = spans.groupBy(*SEGMENT_KEY).agg(
        collect_list(struct("first", "end", *HOME_BLOCK_KEY, "slices")).alias("spans")
    )
    return store(
        texts.join(spans_by_text, list(SEGMENT_KEY)).mapInArrow(
            _extract_segments, SEGMENT_SCHEMA
        ),
        "routed-pieces",
    )


def _find_anchor_runs(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Return the ``first`` and ``last`` index of each run of consecutive windows sharing an anchor and a block."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            text_idx, window_idx = ragged_indices(
                np.maximum(words.counts - window_words + 1, 0)
            )
            if not len(text_idx):
                continue
            starts = np.arange(words.offsets[-1] - anchor_words + 1)
            hashes = words.span_hashes(starts, starts + anchor_words)
            anchors = _sliding_minimum(hashes, window_words - anchor_words + 1)[
                words.offsets[text_idx] + window_idx
            ]
            is_run_start = window_idx % WINDOWS_PER_BLOCK == 0
            is_run_start[1:] |= anchors[1:] != anchors[:-1]
            run_starts = np.flatnonzero(is_run_start)
            runs = {
                "anchor": anchors[run_starts],
                "first": window_idx[run_starts],
                "last": window_idx[np.roll(run_starts, -1) - 1],
            }
            yield pa.record_batch(
                {name: chunk[name].take(text_idx[run_starts]) for name in SEGMENT_KEY}
                | runs
            )

    return texts.mapInArrow(
        find_runs, "doc_id long, offset long, anchor long, first long, last long"
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, spans = TokenizedTexts(chunk["text"]), chunk["spans"].flatten()
        text_idx, _ = ragged_indices(pc.list_value_length(chunk["spans"]).to_numpy())
        starts = spans.field("first").to_numpy()
        ends = spans.field("end").to_numpy()
        columns = {
            "doc_id": chunk["doc_id"].take(text_idx),
            "offset": chunk["offset"].to_numpy()[text_idx] + starts,
            "text": words.excerpts(
                words.offsets[text_idx] + starts, words.offsets[text_idx] + ends
            ),
            "n_words": ends - starts,
        }
        yield pa.record_batch(
            columns | {name: spans.field(name) for name in (*HOME_BLOCK_KEY, "slices")}
        )


def _search_shard(shard: pa.Table, window_words: int) -> pa.Table:
    """Index the shard's distinct segments and return matches of at least ``window_words`` in non-home documents."""
    segments = shard.sort_by("doc_id").combine_chunks().to_batches()[0]
    encoded_texts = segments["text"].dictionary_encode()
    text_ids = encoded_texts.indices.to_numpy()
    words = pc.ascii_split_whitespace(encoded_texts.dictionary)
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    lengths = pc.list_value_length(words).to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    index = FMIndex(
        symbols, lengths, doc_ranks[np.unique(text_ids, return_index=True)[1]]
    )

    query_rows = np.flatnonzero(doc_ids > segments["home_doc"].to_numpy())
    query_idx, positions = ragged_indices(lengths[text_ids[query_rows]])
    query_symbols = symbols[
        counts_to_offsets(lengths)[text_ids[query_rows]][query_idx] + positions
    ]
    match_lengths = index.matching_statistics(
        query_symbols, lengths[text_ids[query_rows]], doc_ranks[query_rows]
    )

    maximal_idx = np.flatnonzero(
        (match_lengths >= window_words) & (np.roll(match_lengths, 1) <= match_lengths)
    )
    segment_idx = query_rows[query_idx[maximal_idx]]
    starts = segments["offset"].to_numpy()[segment_idx] + positions[maximal_idx]
    return pa.table(
        {
            "doc_id": doc_ids[segment_idx],
            "start": starts,
            "end": starts + match_lengths[maximal_idx],
        }
    )


def _remove_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        spans_by_doc = [
            _merge_spans(matches or []) for matches in chunk["matches"].to_pylist()
        ]
        deduped_texts = [
            _remove_spans(words, text_idx, spans) if spans else None
            for text_idx, spans in enumerate(spans_by_doc)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.coalesce(
                    pa.array(deduped_texts, pa.binary()).view(pa.string()),
                    chunk["text"],
                ),
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in spans_by_doc
                ],
                "spans": pa.array(spans_by_doc, span_type),
            }
        )


def _merge_spans(matches: list[dict[str, int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for match in matches:
        if spans and match["start"] <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], match["end"])
        else:
            spans.append((match["start"], match["end"]))
    return spans


def _remove_spans(
    words: TokenizedTexts, text_idx: int, spans: list[tuple[int, int]]
) -> bytes:
    """Return the text at ``text_idx`` with the words in ``spans`` and their trailing whitespace removed."""
    text_end = words.byte_offsets[text_idx + 1] - 1
    word_starts = np.append(
        words.starts[words.offsets[text_idx] : words.offsets[text_idx + 1]], text_end
    )
    bounds = [words.byte_offsets[text_idx], *word_starts[np.ravel(spans)], text_end]
    return b"".join(
        words.data[start:end]
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
