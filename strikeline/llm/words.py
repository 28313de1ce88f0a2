"""Word tokenization for Spark columns and for Arrow batches inside tasks."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    length,
    lit,
    octet_length,
    split,
    translate,
    when,
)

# Separator sets: ASCII whitespace, and all non-alphanumeric ASCII characters.
WHITESPACE_BYTES = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

CHUNK_BYTES = 1 << 20
# 2^64 divided by the golden ratio; odd, so it has an inverse modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, F.lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def alphanumeric_words(text: Column) -> Column:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters. Null yields an empty array."""
    return array_remove(
        split(lower_ascii(coalesce(text, lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
        "",
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``CHUNK_BYTES`` of ``text`` to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def concatenate_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by a space, and return the UTF-8 bytes and boundary offsets."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data.slice(0, offsets[-1]).to_pybytes(), offsets


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, for a ragged array with row lengths ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(np.arange(len(counts)), counts), np.arange(
        offsets[-1]
    ) - np.repeat(offsets[:-1], counts)


class TokenizedTexts:
    """A batch of tokenized texts with flat word indices. Text ``t`` spans words ``offsets[t]:offsets[t + 1]``."""

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE_BYTES, lower: bool = False
    ):
        data, self.byte_offsets = concatenate_texts(texts)
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def read_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).view(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = _splitmix64(
            read_blocks(self.starts, lengths)
            + lengths.view(np.uint64) * np.uint64(HASH_BASE)
        )
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, block_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        block_offsets = 8 * (block_idx + 1)
        tail_blocks = read_blocks(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        np.add.at(
            hashes,
            word_idx,
            _splitmix64(_splitmix64(tail_blocks) + block_offsets.view(np.uint64)),
        )
        return hashes

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a position-independent signed 64-bit hash of each word span ``[start, end)``."""
        n_words = len(self.starts)
        powers, inverses = (
            np.cumprod(np.full(n_words, base, np.uint64))
            for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
        )
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.hashes() * powers, out=prefix_sums[1:])
        return _splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
        ).view(np.int64)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and hash of each ``width``-word shingle. Shorter non-empty texts yield one."""
        text_idx, positions = ragged_indices(
            np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        )
        starts = self.offsets[text_idx] + positions
        return (
            text_idx,
            positions,
            self.span_hashes(starts, starts + np.minimum(self.counts, width)[text_idx]),
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each word span ``[start, end)``, preserving internal separators."""
        bounds = zip(
            self.starts[starts].tolist(), self.ends[ends - 1].tolist(), strict=True
        )
        return pa.array(
            [self.data[start:end] for start, end in bounds], pa.binary()
        ).view(pa.string())


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that diffuses every input bit across the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
