"""Vectorized word tokenization and word and n-gram hashing for batches of texts.

All separators are ASCII, so UTF-8 can be split at the byte level. Hashes are 64-bit and
case-insensitive for ASCII letters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words as slices of ``data``. Text ``i`` starts at word ``offsets[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def window_starts(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each window that fits within a single text."""
        n_windows = np.maximum(self.counts - window_size + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.offsets[:-1], n_windows
        )

    def window_hashes(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Hash the n-gram of ``window_size`` words at each start index."""
        combined = np.full(len(starts), window_size, np.uint64)
        for shift in range(window_size):
            combined *= _HASH_MULTIPLIER
            combined += self.hashes[shift:][starts]
        return mix64(combined)


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word in the concatenated texts."""
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    return (
        np.flatnonzero(in_word > is_continuation[:-1]),
        np.flatnonzero(in_word > is_continuation[1:]) + 1,
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, stem_bytes: int | None = None
) -> Words:
    """Split each text into words. Null texts produce no words.

    Words longer than ``stem_bytes`` are split into a stem and a suffix.
    """
    data, offsets = get_bytes_and_offsets(texts)
    starts, ends = find_word_bounds(data, offsets, separators)
    if stem_bytes:
        long_word_idx = np.flatnonzero(ends - starts > stem_bytes)
        stem_ends = starts[long_word_idx] + stem_bytes
        starts = np.insert(starts, long_word_idx + 1, stem_ends)
        ends = np.insert(ends, long_word_idx, stem_ends)
    lowered = data.tobytes().lower()
    return Words(
        lowered,
        starts,
        ends,
        np.searchsorted(starts, offsets),
        _hash_words(lowered, starts, ends - starts),
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte chunks. Most words fit in a single chunk."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        uint64_view[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    chunks = mix64(mix64(chunks) + offsets.astype(np.uint64))
    hashes[long_word_idx] += np.add.reduceat(
        chunks, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64))
