"""Detect and remove benchmark contamination in training documents, using an FM-index per shard.

Each task splits its documents into shards, indexes each shard, runs a backward search for every
benchmark window, and locates the matches. The search needs no shuffle of the documents. The benchmark
is broadcast in size-limited blocks, with one pass over the documents per block.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import concat_ranges, split_text_batches
from wakeline.llm.corpus import (
    deduplicate_by_id,
    select_id_and_text,
    repartition_if_small,
)
from wakeline.llm.fm_index import FMIndex
from wakeline.llm.spans import (
    SPANS_TYPE,
    remove_document_spans,
    merge_spans,
    count_span_words,
)
from wakeline.llm.words import NOT_ALPHANUMERIC, Words, split_words

_END_OF_DOCUMENT = 1
_FIRST_WORD_SYMBOL = 2
_SPAN_TYPE = pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each document's ``n_words``, merged ``spans`` matching benchmark windows, ``n_hit`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    A window is ``window_words`` consecutive words of an item's ``text``; a shorter item forms a single
    window. ``item_ids`` are sorted as strings.

    In both tables, null texts and texts without words count as empty, and long texts are not truncated.
    Duplicate items count once. An item with a null ``item_id`` still matches but is omitted from
    ``item_ids``. Null and duplicate ``doc_id`` values are handled as in ``corpus.deduplicate_by_id``, and
    other columns are ignored. An empty benchmark produces no matches, and an empty corpus no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    texts = repartition_if_small(deduplicate_by_id(select_id_and_text(documents)))
    schema = f"doc_id long, n_words long, spans {SPANS_TYPE}, item_ids array<string>"
    passes = [
        texts.mapInArrow(partial(_search_shards, block, window_words), schema)
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    ]
    results = passes[0] if len(passes) == 1 else _merge_pass_results(passes)
    return results.withColumn("n_hit", count_span_words(F.col("spans")))


def remove_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove words matching benchmark windows from the documents; see ``spans.remove_document_spans``."""
    return remove_document_spans(
        documents,
        find_contamination(documents, benchmark, window_words),
        NOT_ALPHANUMERIC,
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    n_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for block in range(n_blocks):
        block_items = items.filter((block_id == block) & (F.col("text") != ""))
        yield benchmark.sparkSession.sparkContext.broadcast(block_items.toArrow())


def _merge_pass_results(passes: list[DataFrame]) -> DataFrame:
    by_document = reduce(DataFrame.union, passes).groupBy("doc_id", "n_words")
    return by_document.agg(
        merge_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )


class _BenchmarkWindows:
    """Sliding windows over a block of benchmark items, stored as slices of their word hashes."""

    def __init__(self, items: pa.Table, width: int):
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
        self.hashes = words.hashes
        self.starts = concat_ranges(words.offsets[:-1], n_windows)
        self.lengths = np.repeat(np.minimum(words.counts, width), n_windows)
        self.item_ids = np.repeat(items["item_id"].to_numpy(), n_windows)


def _search_shards(
    block: Broadcast, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    windows = _BenchmarkWindows(block.value, width)
    for shard in split_text_batches(batches):
        words = split_words(shard["text"], NOT_ALPHANUMERIC)
        columns = [shard["doc_id"], words.counts, *_search_shard(words, windows)]
        yield pa.record_batch(columns, ["doc_id", "n_words", "spans", "item_ids"])


def _search_shard(
    words: Words, windows: _BenchmarkWindows
) -> tuple[pa.Array, pa.Array]:
    """Return the merged spans and matching item ids for each document in the shard."""
    encoded = pa.array(words.hashes).dictionary_encode()
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD_SYMBOL,
            words.offsets[1:],
            _END_OF_DOCUMENT,
        )
    )
    symbols = pc.add(
        pc.index_in(windows.hashes, value_set=encoded.dictionary), _FIRST_WORD_SYMBOL
    ).fill_null(-1)
    first_rows, counts = index.search(
        symbols.to_numpy(), windows.starts, windows.lengths
    )

    # Identical windows from different items share a suffix array range, so locate each range only once.
    items_by_phrase = defaultdict(set)
    for window in np.flatnonzero(counts):
        items_by_phrase[
            first_rows[window], counts[window], windows.lengths[window]
        ].add(windows.item_ids[window])
    first_rows, counts, lengths = (
        np.array(list(items_by_phrase), np.int64).reshape(-1, 3).T
    )
    positions = index.locate(concat_ranges(first_rows, counts))
    document_starts = words.offsets + np.arange(len(words.offsets))
    doc_indices = np.searchsorted(document_starts, positions, "right") - 1

    item_ids = [set() for _ in words.counts]
    for items, phrase_doc_indices in zip(
        items_by_phrase.values(), np.split(doc_indices, np.cumsum(counts))
    ):
        for doc_index in set(phrase_doc_indices.tolist()):
            item_ids[doc_index] |= items
    sorted_item_ids = pa.array(
        [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
    )
    return (
        _build_removal_spans(
            positions, positions + np.repeat(lengths, counts), document_starts
        ),
        sorted_item_ids,
    )


def _build_removal_spans(
    starts: np.ndarray, ends: np.ndarray, document_starts: np.ndarray
) -> pa.Array:
    """Merge a shard's matches into per-document spans. End-of-document markers prevent cross-document merges."""
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    group_starts = np.flatnonzero(
        starts > np.maximum.accumulate(np.append(-1, ends))[:-1]
    )
    starts = starts[group_starts]
    ends = np.maximum.reduceat(ends, group_starts)
    offsets = np.searchsorted(starts, document_starts)
    base_offsets = np.repeat(document_starts[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], type=_SPAN_TYPE
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
