"""FM-index (Ferragina and Manzini, 2000), built per task over one shard of word sequences."""

import numpy as np

from strikeline.llm.words import counts_to_offsets


class WaveletTree:
    """Wavelet tree with one packed bit vector per level, in the pointer-free layout of Claude and Navarro (2012).

    Each 64-bit block stores 32 data bits in its lower half and the number of preceding set bits in its upper half.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[np.ndarray, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = ((symbols >> level) & 1).astype(bool)
            packed = np.packbits(
                np.pad(bits, (0, 32 - len(bits) % 32)), bitorder="little"
            ).view("<u4")
            block_ranks = counts_to_offsets(np.bitwise_count(packed))
            self._levels.append(
                (block_ranks[:-1] << 32 | packed, len(bits) - block_ranks[-1])
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank (occurrences before its position) plus the start offset of its leaf."""
        for level, (blocks, n_zeros) in enumerate(self._levels):
            block = blocks.take(positions >> 5)
            rank1 = (block >> 32) + np.bitwise_count(block & ~(-1 << (positions & 31)))
            positions = positions - rank1
            positions += (n_zeros + rank1 - positions) & -((symbols >> level) & 1)
        return positions


class RangeMinimumQuery:
    """Sparse table for constant-time range minimum queries, storing the minimum of every power-of-two-length range."""

    def __init__(self, values: np.ndarray):
        self._table = np.empty(
            (len(values).bit_length(), len(values)), np.min_scalar_type(values.max())
        )
        self._table[0] = values
        for level in range(1, len(self._table)):
            half = 1 << (level - 1)
            prev_level = self._table[level - 1]
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self._table[level, :-half]
            )

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._table[level, low], self._table[level, high - (1 << level)]
        )


class FMIndex:
    """Index over concatenated sequences of positive ``symbols``, each sequence tagged with a document number.

    Neither the text nor its suffix array is retained. The index stores only the Burrows-Wheeler transform in a
    wavelet tree, the longest common prefix (LCP) array for finding parent intervals, and a range minimum table for
    finding the lowest document number in an interval.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, documents: np.ndarray):
        text = np.insert(symbols, np.cumsum(lengths), 0)
        suffix_array, self._common = _build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        alphabet = np.arange(text.max() + 1)
        self._shifts = counts_to_offsets(np.bincount(text))[
            :-1
        ] - self._transform.descend(alphabet, np.zeros_like(alphabet))
        self._starts = _find_previous_smaller(self._common)
        self._ends = len(text) - _find_previous_smaller(self._common[::-1])[::-1]
        self._earliest = RangeMinimumQuery(
            np.repeat(documents, lengths + 1)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in a lower-numbered document starting at each sequence position.

        Backward search is vectorized across all sequences (Ohlebusch, Gog and Kuegel, 2010). A match is extended
        left one symbol at a time while its interval still contains a lower-numbered document. Otherwise it is
        truncated on the right by moving to the parent LCP interval, and the extension is retried.
        """
        root_interval = np.array([[0], [len(self._common) - 1]])
        statistics = np.zeros(len(symbols), np.int64)
        offsets = counts_to_offsets(lengths)
        start, position = offsets[:-1], offsets[1:] - 1
        interval = np.repeat(root_interval, len(lengths), axis=1)
        match_len = np.zeros(len(lengths), np.int64)
        while (active := position >= start).any():
            start = start[active]
            position = position[active]
            documents = documents[active]
            match_len = match_len[active]
            interval = interval.compress(active, axis=1)
            symbol = symbols[position].astype(np.int64)
            next_interval = (
                self._transform.descend(symbol, interval) + self._shifts[symbol]
            )
            can_extend = next_interval[0] < next_interval[1]
            can_extend[can_extend] = (
                self._earliest.of(*next_interval.compress(can_extend, axis=1))
                < documents[can_extend]
            )
            statistics[position] = (match_len + 1) * can_extend
            position = position - (can_extend | (match_len == 0))

            failed = np.flatnonzero(~can_extend)
            low, high = interval[:, failed]
            boundary = np.where(self._common[low] > self._common[high], low, high)
            interval, match_len = next_interval, match_len + 1
            interval[:, failed], match_len[failed] = (
                self._starts[boundary],
                self._ends[boundary],
            ), self._common[boundary]
        return statistics


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling. Common prefixes never cross a separator (0)."""
    is_separator = text == 0
    ranks = [
        np.where(
            is_separator, np.cumsum(is_separator) - 1, text + is_separator.sum()
        ).astype(np.int32)
    ]
    while True:
        step = 1 << (len(ranks) - 1)
        sort_keys = ranks[-1].astype(np.int64) << 32
        sort_keys[:-step] |= ranks[-1][step:]
        suffix_array = np.argsort(sort_keys)
        is_new_rank = np.diff(sort_keys[suffix_array], prepend=-1) > 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank, dtype=np.int32)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        ) * (1 << level)
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max()))


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if there is none."""
    prev_smaller = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[prev_smaller[pending]] >= values[pending]]):
        prev_smaller[pending] = prev_smaller[prev_smaller[pending]]
    return prev_smaller
