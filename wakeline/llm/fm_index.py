"""An FM-index over integer symbols (Ferragina and Manzini, 2000). All queries are vectorised."""

import numpy as np

from wakeline.llm.arrays import lengths_to_offsets, find_runs


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A balanced wavelet tree in wavelet matrix layout: one bit vector per level, with all left children first."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels: list[tuple[int, BitVector, int]] = []
        for bit in reversed(range((n_symbols - 1).bit_length())):
            goes_right = (symbols & (1 << bit)) != 0
            left = np.flatnonzero(~goes_right)
            right = np.flatnonzero(goes_right)
            self._levels.append((bit, BitVector(goes_right), len(left)))
            symbols = symbols[np.concatenate((left, right))]
        starts, _ = find_runs(symbols)
        self._leaf_starts = np.zeros(n_symbols, np.int64)
        self._leaf_starts[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the given position. Every symbol must exist in the tree."""
        for bit, bits, n_left in self._levels:
            ones = bits.rank(positions)
            positions = np.where(symbols >> bit & 1, n_left + ones, positions - ones)
        return positions - self._leaf_starts[symbols]

    def symbols_and_ranks(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_left in self._levels:
            goes_right = bits.at(positions)
            ones = bits.rank(positions)
            symbols = 2 * symbols + goes_right
            positions = np.where(goes_right, n_left + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. ``text`` must end with a unique 0 sentinel."""
    bits = max(int(text.max()).bit_length(), 1)
    prefix_len = min(63 // bits, len(text))
    keys = np.zeros(len(text), np.int64)
    for shift in range(prefix_len):
        keys <<= bits
        keys[: len(text) - shift] |= text[shift:]

    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        starts, lengths = find_runs(keys[order])
        ranks[sorted_suffixes] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        keys = ranks[suffixes[tied]] * len(text) + ranks[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return suffixes


class FMIndex:
    """A phrase search index over positive symbols. Stores the Burrows-Wheeler transform instead of the text."""

    def __init__(self, text: np.ndarray, sample_every: int = 16):
        text = np.append(text, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._counts = np.bincount(text)
        self._first_rows = lengths_to_offsets(self._counts)
        self._transform = WaveletTree(text[suffixes - 1], len(self._counts))
        is_sampled = suffixes % sample_every == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each slice of ``symbols``, returning its first matching row and match count."""
        in_alphabet = np.isin(symbols, np.flatnonzero(self._counts)[1:])
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._first_rows[-1])
        active, n_matched = np.arange(len(starts)), 0
        while len(
            active := active[
                (lengths[active] > n_matched) & (low[active] < high[active])
            ]
        ):
            n_matched += 1
            positions = starts[active] + lengths[active] - n_matched
            is_known = in_alphabet[positions]
            high[active[~is_known]] = low[active[~is_known]]
            active = active[is_known]
            query_symbols = symbols[positions[is_known]]
            for bound in (low, high):
                bound[active] = self._first_rows[query_symbols] + self._transform.rank(
                    query_symbols, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbols_and_ranks(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            active = active[~is_sampled]
            steps = steps + 1
        return positions
