"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's training text, using a suffix
automaton that takes one transition per byte. Fewer phrases indicate lower cross entropy under that language.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from strikeline.llm.words import iter_chunks, concatenate_texts, ragged_indices
from strikeline.operators.frames import prevent_filter_pushdown
from strikeline.workspace import store

UNDETERMINED_LANGUAGE = "und"
SEGMENT_BYTES = 256
MAX_MODEL_EDGES = 1 << 25
LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
# Reserved transition table columns, placed before the columns for a language's alphabet.
PADDING, UNSEEN = 0, 1
MODEL_SCHEMA = "lang string, n_bytes long, origins array<int>, symbols array<int>, targets array<int>"


def fit_languages(labelled_docs: DataFrame, *, sample_bytes: int = 65_536) -> DataFrame:
    """Build a suffix automaton for each ``lang`` from its ``text`` and return the model as a writable DataFrame.

    Each language is trained on a sample of at most ``sample_bytes``. Its texts are split into segments that are
    sampled by hash, so the sample is independent of row order and duplicates count once. Rows with a null label
    or no letters are skipped. Other columns are ignored.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        col("lang").cast("string"), col("text").cast("binary")
    )
    starts = sequence(lit(1), length("text"), lit(SEGMENT_BYTES))
    segment_array = transform(
        starts, lambda start: substring("text", start, SEGMENT_BYTES)
    )
    segments = valid_docs.select(
        "lang", explode(segment_array).alias("piece")
    ).withColumn("draw", xxhash64("piece"))
    bucket = pmod("draw", lit(max(sample_bytes // SEGMENT_BYTES, 1))).alias("slot")
    sample = segments.groupBy("lang", bucket).agg(
        min_by("piece", "draw").alias("piece")
    )

    def fit_language(group: pa.Table) -> pa.Table:
        texts = sorted(
            segment.decode(errors="ignore") for segment in group["piece"].to_pylist()
        )
        normalized = _normalize_texts(pa.array(texts))[0].tobytes()
        edges = np.array(_build_suffix_automaton(normalized), np.int32).reshape(-1, 3)
        columns = dict(
            zip(
                ("origins", "symbols", "targets"),
                ([column] for column in edges.T),
                strict=True,
            )
        )
        return pa.table(
            {"lang": group["lang"][:1], "n_bytes": [len(normalized)], **columns}
        )

    return store(
        sample.groupBy("lang")
        .applyInArrow(fit_language, MODEL_SCHEMA)
        .filter("n_bytes > 0"),
        "language-model",
    )


def identify_language(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, using only its full ``text``. Does not shuffle ``docs``.

    A phrase costs the bits needed to encode its offset in the language's sample plus one new byte, which corrects
    for unequal sample sizes. The language with the lowest cost is predicted, with ties broken by code-point order.
    The score is that language's normalized probability as implied by the costs, from 0 to 1.

    Null texts, texts with no letters, and all texts under an empty model get ``und`` with score 0. Rows are scored
    independently, so ids may be null or duplicated. Existing ``lang_pred`` and ``score`` columns are overwritten.
    The model is broadcast, and rejected if it exceeds ``MAX_MODEL_EDGES`` edges (about 250 languages by default).
    """
    if (model.agg(F.sum(size("origins"))).first()[0] or 0) > MAX_MODEL_EDGES:
        raise ValueError(
            "The model is too large to broadcast. Fit it with a smaller sample per language."
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model.toArrow().sort_by("lang")
    )

    @arrow_udf("lang string, score double")
    def cross_parse(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.concat_arrays(
            [
                _predict_languages(chunk["text"], broadcast_model.value)
                for chunk in iter_chunks([batch])
            ]
        )

    predictions = docs.withColumn(
        "lang_pred", cross_parse(when(col("text").rlike(r"\p{L}"), col("text")))
    )
    predictions = prevent_filter_pushdown(predictions, "lang_pred")
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
    )


def _predict_languages(texts: pa.Array, model: pa.Table) -> pa.StructArray:
    labels = pa.array([*model["lang"].to_pylist(), UNDETERMINED_LANGUAGE])
    label_indices = np.full(len(texts), len(model))
    scores = np.zeros(len(texts))
    if len(model):
        bits = (
            np.array(list(count_phrases(texts, model)))
            * (np.log2(model["n_bytes"].to_numpy()) + 8)[:, None]
        )
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        label_indices[is_valid] = bits.argmin(axis=0)[is_valid]
        scores[is_valid] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)[is_valid]
    return pa.StructArray.from_arrays(
        [labels.take(label_indices), pa.array(scores)], ["lang", "score"]
    )


def count_phrases(texts: pa.Array, model: pa.Table) -> Iterator[np.ndarray]:
    """Yield an array of per-text phrase counts for each language in the model.

    Parsing restarts every ``SEGMENT_BYTES``, so transitions can be vectorized across all segments of all texts.
    """
    normalized, lengths = _normalize_texts(texts)
    text_idx, segment_idx = ragged_indices(-(-lengths // SEGMENT_BYTES))
    segments = np.full((len(text_idx), SEGMENT_BYTES), PADDING, np.uint8)
    segments[
        np.arange(SEGMENT_BYTES)
        < (lengths[text_idx] - segment_idx * SEGMENT_BYTES)[:, None]
    ] = normalized
    symbols_by_position = np.ascontiguousarray(segments.T)
    for edges in zip(model["origins"], model["symbols"], model["targets"], strict=True):
        byte_to_column, table = _build_transition_table(
            *(field.values.to_numpy() for field in edges)
        )
        states, phrase_counts = np.zeros((2, len(text_idx)), np.int32)
        for symbols in symbols_by_position:
            transitions = table.take(states + byte_to_column.take(symbols))
            phrase_counts += transitions & 1
            states = transitions >> 1
        yield np.bincount(text_idx, phrase_counts, len(texts))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase bytes and per-text lengths, reducing ASCII non-letters to a space after each word."""
    data, offsets = concatenate_texts(pc.utf8_lower(texts))
    translated = np.frombuffer(data.translate(LETTER_TRANSLATION_TABLE), np.uint8)
    keep_mask = translated != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    return translated[keep_mask], np.add.reduceat(
        keep_mask, offsets[:-1], dtype=np.int64
    )


def _build_suffix_automaton(text: bytes) -> list[tuple[int, int, int]]:
    """Return the edges of the automaton whose paths from state 0 are the substrings of ``text`` (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        lengths.append(lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            lengths.append(lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return [
        (state, symbol, target)
        for state, edges in enumerate(transitions)
        for symbol, target in edges.items()
    ]


def _build_transition_table(
    origins: np.ndarray, symbols: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column lookup and a flattened transition table.

    Each entry packs the next state's row offset with a low bit that marks a new phrase. A missing edge ends the
    phrase and falls back to the initial state's transition. Tables are built one language at a time, so task
    memory does not grow with the number of languages.
    """
    alphabet = np.flatnonzero(np.bincount(symbols))
    byte_to_column = np.full(256, UNSEEN, np.int32)
    byte_to_column[PADDING] = PADDING
    byte_to_column[alphabet] = np.arange(len(alphabet)) + UNSEEN + 1
    width = len(alphabet) + UNSEEN + 1
    transitions = 2 * width * targets + (origins == 0)
    is_initial = origins == 0
    fallback_row = np.ones(width, np.int32)
    fallback_row[PADDING] = 0
    fallback_row[byte_to_column[symbols[is_initial]]] = transitions[is_initial]
    table = np.tile(fallback_row, targets.max() + 1)
    table[origins * width + byte_to_column[symbols]] = transitions
    return byte_to_column, table
