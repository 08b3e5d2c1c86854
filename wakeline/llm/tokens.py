"""Tokenize text with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    split_text_batches,
)

# Pre-tokenization pattern that GPT-2-style byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder's run time and stack usage grow superlinearly with the length of a run of one character class.
_MAX_RUN_CHARS = 20_000
# Byte class lookup tables for ``bytes.translate``. Word-start bytes exclude any byte that can start whitespace.
_WORD_START_TABLE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)
_ALPHANUMERIC_TABLE = bytes(bytes([byte]).isalnum() for byte in range(256))
_COUNT_CHUNK_BYTES = 8 << 20
_REMEMBERED_WORDS = 1 << 19


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer that appends an EOS token, the first id after the vocabulary. Null and empty texts have no tokens."""

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` file, by default ``byte_bpe_50k.tiktoken`` in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a .tiktoken file, or set TOKENIZER_DIR")
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def token_ids(self, text: Column) -> Column:
        """Encode the text as an array of token ids."""

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self._encoding()
            for texts in batches:
                yield pa.array(
                    (_encode(encoding, text) for text in texts.cast(pa.binary())),
                    pa.list_(pa.int32()),
                )

        return encode_udf(text)

    def token_count(self, text: Column) -> Column:
        """Count the tokens in the text. The result equals the length of :meth:`token_ids`."""

        @F.arrow_udf("long")
        def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = _TokenCounter(self._encoding(), self.ranks)
            for batch in split_text_batches(
                (pa.record_batch({"text": texts}) for texts in batches),
                _COUNT_CHUNK_BYTES,
            ):
                yield pa.array(counter.count(batch["text"]))

        return count_tokens_udf(text)

    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class _TokenCounter:
    """A token counter that caches per-word counts and encodes a word only on a cache miss."""

    def __init__(self, encoding: tiktoken.Encoding, ranks: dict[bytes, int]):
        self.encoding = encoding
        self.token_bytes = np.zeros(encoding.n_vocab, np.int32)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.words = pa.array([], pa.binary())
        self.counts = np.zeros(0, np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks_per_text = [
            [chunk.encode() for chunk in _iter_chunks(text)]
            for text in texts.cast(pa.binary())
        ]
        data, offsets = get_bytes_and_offsets(
            pa.array(
                [chunk for chunks in chunks_per_text for chunk in chunks], pa.binary()
            )
        )
        split_offsets = _find_safe_split_offsets(data, offsets)
        first_word_indices = np.searchsorted(
            split_offsets, offsets[lengths_to_offsets(list(map(len, chunks_per_text)))]
        )
        totals = np.diff(
            lengths_to_offsets(self._word_counts(to_binary_array(data, split_offsets)))[
                first_word_indices
            ]
        )
        return totals + (totals > 0)

    def _word_counts(self, words: pa.Array) -> np.ndarray:
        n_cached = len(self.words)
        dict_encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        counts = np.append(
            self.counts, self._encoded_counts(dict_encoded.dictionary[n_cached:])
        )
        self.words, self.counts = (
            dict_encoded.dictionary[:_REMEMBERED_WORDS],
            counts[:_REMEMBERED_WORDS],
        )
        return counts[dict_encoded.indices.to_numpy()[n_cached:]]

    def _encoded_counts(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word. Space-prefixed words can't merge with each other, so they are encoded in one call."""
        data, offsets = get_bytes_and_offsets(words)
        next_starts_word = np.frombuffer(_WORD_START_TABLE, bool)[
            data.take(offsets[:-1] + 1, mode="clip")
        ]
        is_space_prefixed = (
            (data[offsets[:-1]] == ord(" ")) & (np.diff(offsets) > 1) & next_starts_word
        )
        data, offsets = get_bytes_and_offsets(words.filter(is_space_prefixed))
        ids = self.encoding.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        counts = np.zeros(len(words), np.int32)
        counts[is_space_prefixed] = np.diff(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )
        remaining_words = words.filter(~is_space_prefixed).cast(pa.string()).to_pylist()
        counts[~is_space_prefixed] = [
            len(self.encoding.encode_ordinary(word)) for word in remaining_words
        ]
        return counts


def _encode(encoding: tiktoken.Encoding, value: pa.Scalar) -> list[int]:
    ids = []
    for chunk in _iter_chunks(value):
        ids += encoding.encode_ordinary(chunk)
    if ids:
        ids.append(encoding.n_vocab)
    return ids


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the boundaries of the concatenated texts, plus offsets where splitting doesn't change the tokens.

    It is safe to split before a space followed by a word, on both sides of a newline followed by a word,
    and between an ASCII alphanumeric character and a following non-alphanumeric ASCII character.
    """
    raw = data.tobytes()
    is_word_start, is_alphanumeric = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_WORD_START_TABLE, _ALPHANUMERIC_TABLE)
    )
    next_starts_word = np.roll(is_word_start, -1)
    next_starts_word[offsets[1:] - 1] = False
    is_line_end = next_starts_word & (data == ord("\n"))
    is_split = np.append(is_line_end | next_starts_word & (data == ord(" ")), True)
    is_split[1:] |= is_line_end
    is_split[1:-1] |= (is_alphanumeric[:-1] > is_alphanumeric[1:]) & (data[1:] < 0x80)
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _iter_chunks(value: pa.Scalar) -> Iterator[str]:
    text = (value.as_py() or b"").decode(errors="replace")
    start = 0
    while start < len(text):
        end = _find_chunk_end(text, start)
        yield text[start:end]
        start = end


def _find_chunk_end(text: str, start: int) -> int:
    """Return the end of the last word that fits, which is a token boundary. Only oversized runs are split mid-word."""
    if len(text) - start <= _MAX_RUN_CHARS:
        return len(text)
    prefix, *last_word = text[start : start + _MAX_RUN_CHARS].rsplit(None, 1) or [""]
    return start + (len(prefix) if last_word else _MAX_RUN_CHARS)
