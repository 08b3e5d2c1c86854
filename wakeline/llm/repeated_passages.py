"""Detect and remove exact and near-duplicate passages across documents.

1. *Seeds* are word k-mers sampled as minimizers, so identical text yields identical seeds. Each is
   joined to its first occurrence in the corpus, so a passage in n documents produces n - 1 pairs.
2. Where a run of duplicate seeds spans the minimum passage length, a second join uses a passage-length
   seed at every word position. This finds every exact duplicate, even when all the short seeds are
   common phrases or quotations that first occur in other documents.
3. The seeds that a document shares with one earlier document are chained in order, with gap penalties.
4. The words around each chain are fetched from both documents in fixed-size tiles and aligned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_text_batches,
)
from wakeline.llm.chaining import Match, align, find_chains, drop_redundant_anchors
from wakeline.llm.corpus import (
    deduplicate_by_id,
    select_id_and_text,
    join_by_id,
    build_corpus,
    checkpoint_to_storage,
)
from wakeline.llm.shared_keys import (
    KeyOccurrences,
    DuplicateKeyOccurrences,
    join_on_keys,
)
from wakeline.llm.spans import (
    SPANS_TYPE,
    remove_document_spans,
    merge_spans,
    remove_spans,
    count_span_words,
)
from wakeline.llm.words import WHITE_SPACE, split_words
from wakeline.operators.joins import lookup

_TILE_WORDS = 256
_BYTES_PER_SEED = 24
_MARGIN_GROWTH = 32

# Both lists hold flattened tuples: (source, start, end, source_start) per anchor and (start, end) per candidate span.
_REPEATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "anchors": pa.list_(pa.int64()),
        "stretches": pa.list_(pa.int64()),
    }
)
_REPEATS_DDL = "doc_id long, anchors array<long>, stretches array<long>"
_CHAIN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "chain": pa.int64(),
        "source_id": pa.int64(),
        "anchors": pa.list_(
            pa.struct({name: pa.int64() for name in Match._fields[:4]})
        ),
    }
)
_CHAIN_DDL = (
    "doc_id long, chain long, source_id long, "
    "anchors array<struct<start: long, end: long, source_start: long, source_end: long>>"
)
_PASSAGE_COLUMNS = (
    "doc_id",
    "source_id",
    "first_word",
    "end_word",
    "source_first_word",
    "source_end_word",
    "edits",
)
_ALIGNED_COLUMNS = (*_PASSAGE_COLUMNS, "chain", "open_start", "open_end")


class _Excerpt(NamedTuple):
    """Word hashes fetched from a document, starting at word offset ``skipped``."""

    skipped: int
    words: Sequence[int]


class _FetchedChain(NamedTuple):
    """A chain with anchor positions relative to the start of each excerpt."""

    doc_id: int
    source_id: int
    chain: int
    anchors: list[Match]
    text: _Excerpt
    source: _Excerpt


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for duplicate passage detection.

    A passage has at least ``min_words`` words, of which at least a fraction ``min_identity`` match without
    edits. Any run of ``2 * seed_words - 1`` matching words contains a short seed. An exact duplicate of
    ``min_words`` words is always found, regardless of the rest of the corpus.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 7

    def __post_init__(self):
        if not (0 < self.seed_words < self.min_words and 0 < self.min_identity <= 1):
            raise ValueError(
                "seeds must be shorter than passages, and the identity must lie in (0, 1]"
            )

    @property
    def spacing(self) -> int:
        """Maximum distance in words between consecutive short seeds."""
        return min(self.seed_words, self.min_words - self.seed_words + 1)


def find_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage in ``doc_id`` that duplicates one in ``source_id``, a document with a smaller id.

    ``first_word``, ``end_word``, ``source_first_word`` and ``source_end_word`` give its offsets in both
    documents, and ``edits`` counts word insertions, deletions and substitutions. Text is split on ASCII
    whitespace and A-Z are lowercased. Duplicates within a single document are not reported.

    Null, empty and short texts yield no passages, and long texts are not truncated. Null and duplicate
    ids are handled as in ``corpus.deduplicate_by_id``, other columns are ignored, and empty input returns
    no rows.
    """
    corpus = build_corpus(documents)
    extract_seeds = partial(_extract_short_seeds, rules)
    n_seeds = corpus.text_bytes // _BYTES_PER_SEED
    repeats = checkpoint_to_storage(
        join_on_keys(
            corpus.documents,
            extract_seeds,
            n_seeds,
            partial(_find_short_repeats, rules),
            _REPEATS_DDL,
        )
    )
    anchors = repeats.union(
        _find_exact_repeats(repeats, corpus.documents, rules)
    ).filter(F.size("anchors") > 0)
    anchors_by_doc = anchors.groupBy("doc_id").agg(
        F.flatten(F.collect_list("anchors")).alias("anchors")
    )
    chains = checkpoint_to_storage(
        anchors_by_doc.mapInArrow(partial(_chain_anchors, rules), _CHAIN_DDL)
    )
    return _align_with_growing_margins(chains, corpus.documents, rules)


def build_passage_report(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each document's ``text`` without duplicate passages, plus removal details; see :func:`find_passages`.

    ``spans`` and ``n_cut_words`` describe the removed text, and ``source_ids`` lists the earlier documents it
    matches. ``shares_passage`` is also true for those sources, which keep their copy. Null text stays null.
    """
    passages = find_passages(documents, rules)
    sources = passages.select(
        F.col("source_id").alias("doc_id"), F.lit(True).alias("is_source")
    ).distinct()
    texts = deduplicate_by_id(select_id_and_text(documents))
    joined = join_by_id(join_by_id(texts, _cuts(passages), "left"), sources, "left")
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return joined.select(
        "doc_id",
        (F.isnotnull("spans") | F.isnotnull("is_source")).alias("shares_passage"),
        count_span_words(spans).alias("n_cut_words"),
        spans.alias("spans"),
        F.coalesce("source_ids", F.array()).alias("source_ids"),
        remove_spans(F.col("text"), spans, WHITE_SPACE).alias("text"),
    )


def remove_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove each duplicate passage from all but its earliest document; see ``spans.remove_document_spans``."""
    return remove_document_spans(
        documents, _cuts(find_passages(documents, rules)), WHITE_SPACE
    )


def _cuts(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        merge_spans(F.collect_set(F.struct("first_word", "end_word"))).alias("spans"),
        F.sort_array(F.collect_set("source_id")).alias("source_ids"),
    )


def _extract_short_seeds(rules: PassageRules, batch: pa.RecordBatch) -> KeyOccurrences:
    """Extract minimizer seeds, tagged with their word positions."""
    words = split_words(batch["text"])
    rows, starts = words.window_starts(rules.seed_words)
    keys = words.window_hashes(starts, rules.seed_words)
    sampled = _find_minimizers(keys, rules.spacing)
    rows = rows[sampled]
    starts = starts[sampled]
    keys = keys[sampled]
    return KeyOccurrences(
        keys.view(np.int64),
        batch["doc_id"].to_numpy()[rows],
        starts - words.offsets[rows],
    )


def _extract_long_seeds(rules: PassageRules, batch: pa.RecordBatch) -> KeyOccurrences:
    """Hash every ``min_words`` window in the candidate spans (``stretches``) and tag it with its position."""
    words = split_words(batch["text"])
    rows, (starts, ends) = _unpack_lists(batch["stretches"], 2)
    n_windows = np.maximum(
        np.minimum(ends, words.counts[rows]) - starts - rules.min_words + 1, 0
    )
    rows = np.repeat(rows, n_windows)
    starts = concat_ranges(starts, n_windows)
    keys = words.window_hashes(words.offsets[rows] + starts, rules.min_words)
    return KeyOccurrences(keys.view(np.int64), batch["doc_id"].to_numpy()[rows], starts)


def _find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the indices of hashes that are the minimum of some window of ``window_size`` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_mins = hashes[:n_windows].copy()
    is_minimizer = np.zeros(len(hashes), bool)
    for shift in range(1, window_size):
        np.minimum(window_mins, hashes[shift : shift + n_windows], out=window_mins)
    for shift in range(window_size):
        is_minimizer[shift : shift + n_windows] |= (
            hashes[shift : shift + n_windows] == window_mins
        )
    return np.flatnonzero(is_minimizer)


def _find_short_repeats(
    rules: PassageRules, seeds: DuplicateKeyOccurrences
) -> pa.Table:
    return _pack_repeats(
        _find_anchors(seeds, rules.seed_words), _find_candidate_spans(rules, seeds)
    )


def _find_long_repeats(rules: PassageRules, seeds: DuplicateKeyOccurrences) -> pa.Table:
    return _pack_repeats(
        _find_anchors(seeds, rules.min_words), np.zeros((0, 3), np.int64)
    )


def _find_exact_repeats(
    repeats: DataFrame, documents: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return anchors covering every ``min_words`` window that also occurs in an earlier document."""
    candidate_spans = repeats.filter(F.size("stretches") > 0).select(
        "doc_id", "stretches"
    )
    bounds = candidate_spans.select(F.posexplode("stretches").alias("place", "bound"))
    n_words = (
        bounds.agg(F.expr("sum(if(place % 2 = 0, -bound, bound))")).first()[0] or 0
    )
    candidate_docs = join_by_id(documents, candidate_spans, "inner")
    extract_seeds = partial(_extract_long_seeds, rules)
    find_repeats = partial(_find_long_repeats, rules)
    return checkpoint_to_storage(
        join_on_keys(candidate_docs, extract_seeds, n_words, find_repeats, _REPEATS_DDL)
    )


def _find_candidate_spans(
    rules: PassageRules, seeds: DuplicateKeyOccurrences
) -> np.ndarray:
    """Return sorted ``(doc, start, end)`` rows covering every exact duplicate, including its first occurrence.

    All copies of a passage share the seeds sampled within it. These are at most ``spacing`` words apart
    and leave fewer than ``spacing`` words uncovered at either end.
    """
    order = np.lexsort((seeds.tag, seeds.doc))
    doc = seeds.doc[order]
    positions = seeds.tag[order].astype(np.int64)
    group_starts = _find_group_starts(positions, positions + rules.spacing, doc)
    start = np.maximum(positions[group_starts] - rules.spacing + 1, 0)
    end = (
        np.maximum.reduceat(positions, group_starts)
        + rules.seed_words
        + rules.spacing
        - 1
    )
    return np.stack((doc[group_starts], start, end), axis=1)[
        end - start >= rules.min_words
    ]


def _find_anchors(seeds: DuplicateKeyOccurrences, seed_words: int) -> np.ndarray:
    """Build anchors from seeds of length ``seed_words`` that match earlier documents; see :func:`_merge_anchors`."""
    seeds = DuplicateKeyOccurrences(
        *(field[seeds.doc != seeds.first_doc] for field in seeds)
    )
    start = seeds.tag.astype(np.int64)
    return _merge_anchors(
        seeds.doc, seeds.first_doc, start, start + seed_words, seeds.first_tag
    )


def _merge_anchors(
    doc: np.ndarray,
    source: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    source_start: np.ndarray,
) -> np.ndarray:
    """Merge overlapping matches on the same diagonal into sorted ``(doc, source, start, end, source_start)`` rows."""
    diagonal = source_start - start
    order = np.lexsort((start, diagonal, source, doc))
    doc, source, diagonal, start, end = (
        field[order] for field in (doc, source, diagonal, start, end)
    )
    group_starts = _find_group_starts(start, end, doc, source, diagonal)
    end = np.maximum.reduceat(end, group_starts)
    doc, source, diagonal, start = (
        field[group_starts] for field in (doc, source, diagonal, start)
    )
    return np.stack((doc, source, start, end, start + diagonal), axis=1)[
        np.lexsort((start, source, doc))
    ]


def _find_group_starts(
    start: np.ndarray, end: np.ndarray, *keys: np.ndarray
) -> np.ndarray:
    """Return the indices of intervals that neither overlap nor touch an earlier interval with the same keys.

    Intervals must be sorted by keys, then by start.
    """
    # Offset each key into a disjoint range so that a single running maximum works for all keys.
    _, lengths = find_runs(*keys)
    key_offsets = np.repeat(np.arange(len(lengths)) << 32, lengths)
    return np.flatnonzero(
        start + key_offsets
        > np.maximum.accumulate(np.append(-1, end + key_offsets))[:-1]
    )


def _pack_repeats(anchors: np.ndarray, candidate_spans: np.ndarray) -> pa.Table:
    """Flatten anchors and spans into one row per document. Both must be sorted by document id, their first column."""
    doc_ids = np.union1d(anchors[:, 0], candidate_spans[:, 0])
    lists = []
    for rows in (anchors, candidate_spans):
        offsets = np.append(np.searchsorted(rows[:, 0], doc_ids), len(rows)) * (
            rows.shape[1] - 1
        )
        lists.append(pa.ListArray.from_arrays(offsets, rows[:, 1:].ravel()))
    return pa.table([doc_ids, *lists], schema=_REPEATS_SCHEMA)


def _unpack_lists(lists: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack flattened tuples of ``width`` values, returning each tuple's parent list index and the columns."""
    parent_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy() // width
    )
    return parent_indices, lists.flatten().to_numpy().reshape(-1, width).T


def _chain_anchors(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, columns = _unpack_lists(batch["anchors"], 4)
        anchors = _filter_anchors_by_span(
            rules, _merge_anchors(batch["doc_id"].to_numpy()[rows], *columns)
        )
        yield from _build_chain_table(rules, anchors).to_batches()


def _filter_anchors_by_span(rules: PassageRules, anchors: np.ndarray) -> np.ndarray:
    """Keep groups of nearby anchors that together span at least a third of ``min_words``.

    Anchors are grouped regardless of source, because some seeds may match a document that quotes
    part of a passage instead of the document that contains all of it.
    """
    order = np.lexsort((anchors[:, 2], anchors[:, 0]))
    doc, _, start, end, _ = anchors[order].T
    group_starts = _find_group_starts(start, end + 2 * rules.min_words, doc)
    meets_min_span = (
        np.maximum.reduceat(end, group_starts) - start[group_starts]
        >= rules.min_words / 3
    )
    return anchors[
        np.sort(
            order[np.repeat(meets_min_span, np.diff(group_starts, append=len(order)))]
        )
    ]


def _build_chain_table(rules: PassageRules, anchors: np.ndarray) -> pa.Table:
    records = []
    for run_start, length in zip(*find_runs(anchors[:, 0], anchors[:, 1])):
        doc_id, source_id = anchors[run_start, :2]
        positions = anchors[run_start : run_start + length, 2:].tolist()
        pair_anchors = [
            Match(start, end, source_start, source_start + end - start)
            for start, end, source_start in positions
        ]
        for chain in find_chains(drop_redundant_anchors(pair_anchors, rules.min_words)):
            bounds = [anchor[:4] for anchor in chain]
            records.append(
                {
                    "doc_id": doc_id,
                    "chain": len(records),
                    "source_id": source_id,
                    "anchors": bounds,
                }
            )
    return pa.Table.from_pylist(records, _CHAIN_SCHEMA)


def _align_with_growing_margins(
    chains: DataFrame, documents: DataFrame, rules: PassageRules
) -> DataFrame:
    """Align the chains, retrying with wider margins where a removal span may be truncated by the excerpt bounds."""

    def align_with_margin(selected_chains: DataFrame, margin: int) -> DataFrame:
        with_excerpts = selected_chains.join(
            _fetch_excerpts(selected_chains, documents, margin), join_keys
        )
        return checkpoint_to_storage(
            with_excerpts.mapInArrow(partial(_align_chains, rules, margin), schema)
        )

    join_keys, margin = ["doc_id", "chain"], 2 * rules.min_words
    schema = ", ".join(f"{name} long" for name in _ALIGNED_COLUMNS)
    has_open_span_boundary = (
        "open_start = 1 AND array_contains(spans.first_word, first_word) "
        "OR open_end = 1 AND array_contains(spans.end_word, end_word)"
    )
    passages = align_with_margin(chains, margin)
    while True:
        with_spans = join_by_id(
            passages.filter("open_start + open_end > 0"), _cuts(passages), "inner"
        )
        retry_keys = checkpoint_to_storage(
            with_spans.filter(has_open_span_boundary).select(join_keys)
        )
        if retry_keys.isEmpty():
            return passages.select(*_PASSAGE_COLUMNS)
        margin *= _MARGIN_GROWTH
        realigned = align_with_margin(
            chains.join(retry_keys, join_keys, "left_semi"), margin
        )
        passages = checkpoint_to_storage(
            passages.join(retry_keys, join_keys, "left_anti").unionByName(realigned)
        )


def _fetch_excerpts(chains: DataFrame, documents: DataFrame, margin: int) -> DataFrame:
    """Fetch the ``tiles`` of both documents that cover each chain plus ``margin`` words on either side."""

    def select_covering_tiles(
        id_col: str, start_field: str, end_field: str
    ) -> DataFrame:
        first_tile = (
            f"greatest(anchors[0].{start_field} - {margin}, 0) div {_TILE_WORDS}"
        )
        last_tile = f"(array_max(anchors.{end_field}) + {margin}) div {_TILE_WORDS}"
        return chains.selectExpr(
            "doc_id",
            "chain",
            f"{id_col} AS holder",
            f"explode(sequence({first_tile}, {last_tile})) AS tile",
        )

    required_tiles = select_covering_tiles("doc_id", "start", "end").union(
        select_covering_tiles("source_id", "source_start", "source_end")
    )
    tiles_by_doc = required_tiles.groupBy(F.col("holder").alias("doc_id")).agg(
        F.collect_set("tile").alias("tiles")
    )
    required_docs = join_by_id(documents, tiles_by_doc, "inner")
    tiles = checkpoint_to_storage(
        required_docs.mapInArrow(_extract_tiles, "holder long, tile long, words binary")
    )
    tile = F.struct(
        (F.col("holder") != F.col("doc_id")).alias("of_source"), "tile", "words"
    )
    fetched = lookup(required_tiles, tiles, ["holder", "tile"], "inner")
    return fetched.groupBy("doc_id", "chain").agg(
        F.sort_array(F.collect_list(tile)).alias("tiles")
    )


def _extract_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = split_words(batch["text"])
        rows = np.repeat(
            np.arange(len(batch)), batch["tiles"].value_lengths().to_numpy()
        )
        tiles = batch["tiles"].flatten().to_numpy()
        starts = words.offsets[rows] + tiles * _TILE_WORDS
        lengths = np.clip(words.offsets[rows + 1] - starts, 0, _TILE_WORDS)
        packed = to_binary_array(
            words.hashes[concat_ranges(starts, lengths)].astype("<u4"),
            lengths_to_offsets(lengths),
        )
        yield pa.record_batch(
            {"holder": batch["doc_id"].take(rows), "tile": tiles, "words": packed}
        )


def _align_chains(
    rules: PassageRules, margin: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = [
            passage
            for chain in _iter_fetched_chains(batch)
            for passage in _align_fetched_chain(rules, margin, chain)
        ]
        columns = np.array(passages, np.int64).reshape(-1, len(_ALIGNED_COLUMNS)).T
        yield pa.record_batch(list(columns), _ALIGNED_COLUMNS)


def _iter_fetched_chains(batch: pa.RecordBatch) -> Iterator[_FetchedChain]:
    """Yield one chain per row. Excerpts are zero-copy views of the batch, as most alignments read only a few words."""
    tiles = batch["tiles"].flatten()
    anchors = batch["anchors"].flatten()
    data, byte_offsets = get_bytes_and_offsets(tiles.field("words"))
    words = memoryview(data.view(np.uint32))
    # Each row's tiles are sorted, so the document's tiles form one run, followed by the source's.
    run_starts, _ = find_runs(tiles.field("of_source").to_numpy(zero_copy_only=False))
    excerpt_offsets = tiles.field("tile").to_numpy()[run_starts] * _TILE_WORDS
    buffer_offsets = np.append(byte_offsets[run_starts], len(data)) // words.itemsize
    excerpts = map(
        _Excerpt,
        excerpt_offsets.tolist(),
        (words[start:end] for start, end in pairwise(buffer_offsets.tolist())),
    )

    n_anchors = batch["anchors"].value_lengths().to_numpy()
    base_offsets = excerpt_offsets.repeat(2).reshape(-1, 4).repeat(n_anchors, axis=0)
    bounds = (
        np.stack([field.to_numpy() for field in anchors.flatten()], axis=1)
        - base_offsets
    )
    id_columns = (batch[name].to_numpy().tolist() for name in _FetchedChain._fields[:3])
    for *ids, (start, end) in zip(
        *id_columns, pairwise(lengths_to_offsets(n_anchors).tolist())
    ):
        relative_anchors = [Match(*anchor) for anchor in bounds[start:end].tolist()]
        yield _FetchedChain(*ids, relative_anchors, next(excerpts), next(excerpts))


def _align_fetched_chain(
    rules: PassageRules, margin: int, fetched_chain: _FetchedChain
) -> Iterator[tuple[int, ...]]:
    """Yield the aligned passages along a chain. A boundary is open if it falls in the outer half of the margin."""
    doc_id, source_id, chain_id, anchors, text, source = fetched_chain
    for *bounds, edits in align(
        anchors, text.words, source.words, rules.min_words, rules.min_identity
    ):
        base_offsets = np.repeat([text.skipped, source.skipped], 2)
        is_open = (
            anchors[0].start - bounds[0] > margin // 2,
            bounds[1] - anchors[-1].end > margin // 2,
        )
        yield doc_id, source_id, *(base_offsets + bounds), edits, chain_id, *is_open
