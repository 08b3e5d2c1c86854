"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending document frequency. Two sets with enough overlap share one shingle
in their minimal prefixes, and ``m`` shingles once both prefixes are extended by ``m - 1`` (Wang, Li
and Feng, 2012). Each document uses the prefix length that minimises its estimated cost, and a pair
is verified only if its prefixes meet the lower of the two required match counts.

Candidate pairs are never materialised as rows:

* A shingle unique to one document only affects its set size. Documents of equal size that match on
  all other shingles form an *equivalence class*, which is processed through one representative.
* Similar classes tend to be assigned to the same size-bounded *block*. A class also *probes* other
  blocks with enough prefix matches. Block assignment affects only performance.
* Each block's task counts all links, but emits only enough edges to keep components connected.
* When only components are needed, large near-duplicate clusters are first merged along a tree of their blocks.
  Further links within a merged cluster are redundant, so its blocks don't probe each other and its cost is linear.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    argsort_hashes,
    downcast_unsigned,
    concat_ranges,
    find_runs,
    mix64,
)
from wakeline.llm.components import connected_components
from wakeline.llm.corpus import (
    deduplicate_by_id,
    join_by_id,
    build_corpus,
    checkpoint_to_storage,
)
from wakeline.llm.shared_keys import (
    KeyOccurrences,
    DuplicateKeyOccurrences,
    join_on_keys,
)
from wakeline.llm.words import split_words
from wakeline.operators.joins import lookup
from wakeline.operators.reshape import union_all

_MAX_MATCHES = 16
_BLOCK_SHINGLES = 1 << 18
_POSTINGS_PER_LIST = 1 << 16
_BYTES_PER_WORD = 6
_ROWS_PER_BATCH = 10_000
# Every document emits this key twice, tagged with its set size, so it survives the join even with no shared shingles.
_DOC_SENTINEL = 0

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "class_key": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "prefix": pa.int64(),
        "matches": pa.int64(),
        "cell": pa.int64(),
    }
)
_PROFILE_DDL = "doc_id long, size long, class_key binary, shingles array<long>, prefix long, matches long, cell long"


class _BlockMember(NamedTuple):
    """An equivalence class in a block, with its set size and its shared shingles, rarest first."""

    block: int
    visiting: bool
    doc_id: int
    copies: int
    size: int
    prefix: int
    matches: int
    shingles: np.ndarray


def find_similarity_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_classes: int = 1024,
    count_links: bool = True,
    fold_case: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links`` per document.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit
    hash. A text shorter than a shingle yields one shingle. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``, using integer arithmetic. ``component_id``
    is the smallest id in the connected component, and ``n_links`` is the number of other documents
    directly linked. Components are always exact, but counting links is quadratic in the number of
    distinct near duplicates.

    A null text or one without words has no shingles and no links. Texts are never truncated. Null and
    duplicate ids are handled as in ``corpus.deduplicate_by_id``, other columns are ignored, and empty
    input returns no rows. ``block_classes`` bounds task memory and doesn't affect the result.
    With ``fold_case``, non-ASCII letters are lowercased too.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("a shingle needs a word, and the threshold must lie in (0, 1]")
    least = Fraction(threshold).limit_denominator(1_000_000)
    corpus = build_corpus(documents)
    shingle_fn = partial(_build_shingle_sets, shingle_words)
    estimated_shingles = corpus.text_bytes // _BYTES_PER_WORD
    texts = (
        corpus.documents.withColumn("text", F.lower("text"))
        if fold_case
        else corpus.documents
    )
    profile_fn = partial(_build_profiles, least)
    joined = join_on_keys(
        texts,
        shingle_fn,
        estimated_shingles,
        profile_fn,
        _PROFILE_DDL,
        with_first=False,
        store_answers=True,
    )
    profiles = checkpoint_to_storage(joined)
    candidates = profiles.filter(F.isnotnull("class_key"))
    classes = _assign_blocks(
        _build_equivalence_classes(candidates), candidates, block_classes
    )
    links = []
    if not count_links and not classes.filter("n_parts > 1").isEmpty():
        links.append(_find_tree_links(classes, least))
        classes = _assign_blocks(
            _regroup_large_components(classes, links[0]), candidates, block_classes
        )
    links.append(
        _verified_links(
            classes,
            classes.drop("block").join(
                _find_candidate_blocks(classes, least), "doc_id"
            ),
            least,
        )
    )

    class_labels = _label_linked_classes(classes, union_all(links))
    labelled = lookup(
        candidates.select("doc_id", "size", "class_key"), class_labels, ["class_key"]
    )
    singletons = profiles.filter(F.isnull("class_key")).select("doc_id", "size")
    result = labelled.unionByName(singletons, allowMissingColumns=True).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    components = find_similarity_components(
        documents, shingle_words, threshold, count_links=False
    )
    duplicate_ids = components.filter("component_id != doc_id").select("doc_id")
    return join_by_id(deduplicate_by_id(documents), duplicate_ids, "left_anti")


def choose_adaptive_prefix(
    frequencies: np.ndarray, min_overlap: int
) -> tuple[int, int]:
    """Return the lowest-cost prefix length and its required match count, given ascending shingle frequencies.

    The cost is the number of postings scanned plus one verification per candidate. Each candidate
    needs ``matches`` of those postings, so requiring more matches leaves fewer candidates.
    """
    min_prefix_length = len(frequencies) - min_overlap + 1
    matches = np.arange(1, min(_MAX_MATCHES, min_overlap) + 1)
    n_postings = np.cumsum(frequencies[: min_prefix_length + len(matches) - 1] - 1.0)[
        min_prefix_length - 1 :
    ]
    verification_cost = 4 + len(frequencies) / 64
    extension = int(np.argmin(n_postings + verification_cost * n_postings / matches))
    return min_prefix_length + extension, 1 + extension


def _build_shingle_sets(shingle_words: int, batch: pa.RecordBatch) -> KeyOccurrences:
    """Return the sentinel keys and distinct shingle hashes of each document."""
    words = split_words(batch["text"])
    rows, starts = words.window_starts(shingle_words)
    shingles = np.split(
        words.window_hashes(starts, shingle_words),
        np.searchsorted(rows, np.arange(1, len(batch))),
    )
    word_counts = words.counts
    for row in np.flatnonzero((word_counts > 0) & (word_counts < shingle_words)):
        shingles[row] = words.window_hashes(
            words.offsets[row : row + 1], word_counts[row]
        )

    sentinels = np.full(2, _DOC_SENTINEL, np.uint64)
    keys_by_doc = [
        np.concatenate((sentinels, hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
        for hashes in map(np.sort, shingles)
    ]
    lengths = np.array([len(doc_keys) for doc_keys in keys_by_doc])
    keys = np.concatenate(keys_by_doc).view(np.int64)
    tags = np.repeat(lengths - len(sentinels), lengths) * (keys == _DOC_SENTINEL)
    return KeyOccurrences(keys, np.repeat(batch["doc_id"].to_numpy(), lengths), tags)


def _build_profiles(least: Fraction, shared: DuplicateKeyOccurrences) -> pa.Table:
    """Build one profile per document. Documents with too few shared shingles to link get only an id and a size."""
    key_order = argsort_hashes(shared.key)
    doc_codes = pa.array(shared.doc).dictionary_encode().indices.to_numpy()
    order = key_order[
        np.lexsort(
            (
                downcast_unsigned(shared.total)[key_order],
                downcast_unsigned(doc_codes)[key_order],
            )
        )
    ]
    profiles = []
    for start, length in zip(*find_runs(shared.doc[order])):
        doc_rows = order[start : start + length]
        size = int(shared.tag[doc_rows].max())
        profile = {"doc_id": shared.doc[doc_rows[0]], "size": size}
        doc_rows = doc_rows[shared.key[doc_rows] != _DOC_SENTINEL]
        min_overlap = -(-size * least.numerator // least.denominator)
        if len(doc_rows) >= min_overlap > 0:
            shingles = shared.key[doc_rows]
            prefix_length, required_matches = choose_adaptive_prefix(
                shared.total[doc_rows], min_overlap
            )
            # Near duplicates share most shingles except the rarest, and the most frequent may be boilerplate.
            blocking_shingles = shingles[len(doc_rows) - min_overlap :][: size // 3 + 1]
            profile |= {
                "class_key": xxhash.xxh3_128_digest(shingles, seed=size),
                "shingles": shingles,
                "prefix": prefix_length,
                "matches": required_matches,
                "cell": blocking_shingles[
                    np.argmin(mix64(blocking_shingles.view(np.uint64)))
                ],
            }
        profiles.append(profile)
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)


def _build_equivalence_classes(profiles: DataFrame) -> DataFrame:
    """Return one row per class, with its smallest ``doc_id`` and its document count in ``copies``."""
    representatives = profiles.groupBy("class_key", "cell", "size").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return representatives.withColumn("united", F.lit(False))


def _assign_blocks(
    classes: DataFrame, profiles: DataFrame, block_classes: int
) -> DataFrame:
    """Return each class's profile and block. A cell of ``crowd`` classes is hash-partitioned into ``n_parts`` blocks.

    Classes in the same group (``team``) need no cross-block probes: they share a block or are already connected.
    """
    n_parts = F.ceil(
        F.greatest(F.count("*") / block_classes, F.sum("size") / _BLOCK_SHINGLES)
    )
    cell_stats = classes.groupBy("cell", "united").agg(
        F.count("*").alias("crowd"), n_parts.alias("n_parts")
    )
    assigned = lookup(
        classes, checkpoint_to_storage(cell_stats), ["cell", "united"], "inner"
    )
    assigned = assigned.withColumn("part", F.pmod(F.xxhash64("doc_id"), "n_parts"))
    assigned = assigned.withColumn("block", F.xxhash64("cell", "united", "part"))
    assigned = assigned.withColumn(
        "team", F.when(F.col("united"), F.col("cell")).otherwise(F.col("block"))
    )
    assignments = assigned.select(
        "doc_id", "copies", "united", "crowd", "n_parts", "part", "block", "team"
    )
    return checkpoint_to_storage(profiles.join(assignments, "doc_id"))


def _find_tree_links(classes: DataFrame, least: Fraction) -> DataFrame:
    """For multi-block cells, find links within each block and to its parent block in a binary tree."""
    multi_block_classes = classes.filter("n_parts > 1")
    parent_block = F.xxhash64("cell", "united", F.expr("(part - 1) div 2"))
    return _verified_links(
        multi_block_classes,
        multi_block_classes.filter("part > 0").withColumn("block", parent_block),
        least,
    )


def _regroup_large_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Move each connected component larger than a block into its own cell, flagged as ``united``."""
    roots = connected_components(links.select("doc_id", "partner")).toDF(
        "doc_id", "root"
    )
    with_roots = (
        classes.drop("united")
        .join(roots, "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
    )
    exceeds_block_size = F.count("*") > F.max(F.col("crowd") / F.col("n_parts"))
    large_components = (
        with_roots.filter("n_parts > 1")
        .groupBy("root")
        .agg(exceeds_block_size.alias("united"))
        .filter("united")
    )
    regrouped = lookup(
        with_roots.select("doc_id", "copies", "size", "cell", "root"),
        checkpoint_to_storage(large_components),
        ["root"],
    )
    return checkpoint_to_storage(
        regrouped.withColumns(
            {"cell": F.expr("if(united, root, cell)"), "united": F.isnotnull("united")}
        )
    )


def _find_cross_group_postings(classes: DataFrame) -> DataFrame:
    """Return one posting per class and prefix ``shingle`` that also occurs in another group (``team``).

    Groups are ranked by cell size (``crowd``), which determines whether a posting can be on the probe
    side (``may_visit``) or the index side (``may_host``). Each shingle's index-side postings are
    sharded across ``n_lists`` posting lists to bound the size of each list.
    """
    shingle = F.explode(F.slice("shingles", 1, F.col("prefix").cast("int"))).alias(
        "shingle"
    )
    postings = classes.select(
        shingle, "doc_id", "size", "matches", "crowd", "team", "block"
    )
    rank = F.struct("crowd", "team")
    n_lists = F.ceil(F.count("*") / _POSTINGS_PER_LIST).alias("n_lists")
    rank_bounds = postings.groupBy("shingle").agg(
        F.min(rank).alias("lowest"), F.max(rank).alias("highest"), n_lists
    )
    cross_group = lookup(
        postings,
        checkpoint_to_storage(rank_bounds.filter("lowest != highest")),
        ["shingle"],
        "inner",
    )
    side_flags = {
        "may_visit": rank < F.col("highest"),
        "may_host": rank > F.col("lowest"),
    }
    return checkpoint_to_storage(
        cross_group.withColumns(side_flags).drop("lowest", "highest")
    )


def _find_candidate_blocks(classes: DataFrame, least: Fraction) -> DataFrame:
    """Find blocks in other groups that may contain a match for each class. Groups in smaller cells probe larger ones."""
    postings = _find_cross_group_postings(classes)
    index_postings = postings.filter("may_host").withColumn(
        "list", F.pmod("block", "n_lists")
    )
    block_stats = index_postings.groupBy(
        "shingle", "list", "crowd", "team", "block"
    ).agg(
        F.min("matches").alias("matches"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    block_entry = F.struct("crowd", "team", "block", "matches", "smallest", "largest")
    inverted_index = checkpoint_to_storage(
        block_stats.groupBy("shingle", "list").agg(
            F.collect_list(block_entry).alias("hosts")
        )
    )
    block_filter_sql = f"""filter(hosts, host -> (host.crowd, host.team) > (crowd, team)
        AND host.largest * {least.denominator} >= size * {least.numerator}
        AND size * {least.denominator} >= host.smallest * {least.numerator})"""
    list_ids = F.expr("explode(sequence(0L, n_lists - 1)) AS list")
    probes = postings.filter("may_visit").select(
        "shingle", list_ids, "doc_id", "size", "matches", "crowd", "team"
    )
    matched = lookup(probes, inverted_index, ["shingle", "list"], "inner").withColumn(
        "host", F.explode(F.expr(block_filter_sql))
    )
    has_enough_matches = F.count("*") >= F.min(F.least("matches", "host.matches"))
    return (
        matched.groupBy("doc_id", "host.block")
        .agg(has_enough_matches.alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _verified_links(
    indexed_classes: DataFrame, probe_classes: DataFrame, least: Fraction
) -> DataFrame:
    """Verify candidates by block. Each row adds ``n_links`` to the class of ``doc_id`` and may link it to ``partner``."""
    members = indexed_classes.withColumn("visiting", F.lit(False)).unionByName(
        probe_classes.withColumn("visiting", F.lit(True))
    )
    sorted_members = (
        members.select(*_BlockMember._fields)
        .repartition("block")
        .sortWithinPartitions("block", "visiting", "doc_id")
    )
    return checkpoint_to_storage(
        sorted_members.mapInArrow(
            partial(_verify_blocks, least), "doc_id long, partner long, n_links long"
        )
    )


def _verify_blocks(
    least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        _BlockMember(*scalar_fields, shingles.values.to_numpy())
        for batch in batches
        for *scalar_fields, shingles in zip(
            *(column.to_pylist() for column in batch.columns[:-1]), batch["shingles"]
        )
    )
    links = (
        link
        for _, block in groupby(members, attrgetter("block"))
        for link in _find_block_links(block, least)
    )
    while rows := list(islice(links, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows)],
            ["doc_id", "partner", "n_links"],
        )


def _find_block_links(
    members: Iterable[_BlockMember], least: Fraction
) -> Iterator[tuple[int, int | None, int]]:
    """Index the block's own classes in memory, then stream probes from other blocks against the index."""
    sides = groupby(members, attrgetter("visiting"))
    indexed_members = list(next(sides)[1])
    index = _PrefixIndex(indexed_members, least)
    copies = np.array([member.copies for member in indexed_members])
    n_links = (copies - 1) * _meets_jaccard_threshold(
        index.n_shared, index.sizes, index.sizes, least
    )
    roots = np.arange(len(indexed_members))

    def merge_components(positions: np.ndarray) -> int:
        roots[np.isin(roots, roots[positions])] = roots[positions].min()
        return indexed_members[roots[positions[0]]].doc_id

    for position, member in enumerate(indexed_members[1:], start=1):
        if len(neighbours := index.partners(member, among_first=position)):
            n_links[neighbours] += member.copies
            n_links[position] += copies[neighbours].sum()
            merge_components(np.append(neighbours, position))
    for _, probes in sides:
        for probe in probes:
            if len(
                neighbours := index.partners(probe, among_first=len(indexed_members))
            ):
                n_links[neighbours] += probe.copies
                yield probe.doc_id, merge_components(neighbours), copies[
                    neighbours
                ].sum()
    for member, root, count in zip(indexed_members, roots, n_links):
        if count:
            yield member.doc_id, indexed_members[root].doc_id, count


def _meets_jaccard_threshold(
    overlap: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray | int,
    least: Fraction,
) -> np.ndarray:
    return (
        overlap * least.denominator >= (sizes + other_sizes - overlap) * least.numerator
    )


class _PrefixIndex:
    """Inverted index over the prefixes of a block's classes, with their shingle sets stored as bitsets."""

    def __init__(self, members: list[_BlockMember], least: Fraction):
        self.least = least
        self.sizes = np.array([member.size for member in members])
        self.matches = np.array([member.matches for member in members])
        self.n_shared = np.array([len(member.shingles) for member in members])

        prefixes = np.concatenate(
            [member.shingles[: member.prefix] for member in members]
        )
        order = np.argsort(prefixes)
        self.posted_shingles = prefixes[order]
        self.posted_by = np.repeat(
            np.arange(len(members)), [member.prefix for member in members]
        )[order]

        shingles = np.sort(np.concatenate([member.shingles for member in members]))
        self.vocabulary = shingles[find_runs(shingles)[0]]
        self.sets = np.stack([self._bits(member.shingles) for member in members])

    def partners(self, probe: _BlockMember, among_first: int) -> np.ndarray:
        """Return the positions of indexed classes whose similarity to the probe meets the threshold."""
        prefix = probe.shingles[: probe.prefix]
        starts, ends = (
            np.searchsorted(self.posted_shingles, prefix, side)
            for side in ("left", "right")
        )
        match_counts = np.bincount(
            self.posted_by[concat_ranges(starts, ends - starts)],
            minlength=len(self.sizes),
        )
        candidates = np.flatnonzero(
            (match_counts >= np.minimum(self.matches, probe.matches))[:among_first]
        )
        overlap = np.bitwise_count(
            self.sets[candidates] & self._bits(probe.shingles)
        ).sum(axis=1, dtype=np.int64)
        return candidates[
            _meets_jaccard_threshold(
                overlap, self.sizes[candidates], probe.size, self.least
            )
        ]

    def _bits(self, shingles: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.vocabulary, shingles) % len(self.vocabulary)
        mask = np.zeros(-(-len(self.vocabulary) // 64) * 64, bool)
        mask[positions[self.vocabulary[positions] == shingles]] = True
        return np.packbits(mask).view(np.uint64)


def _label_linked_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` per ``class_key`` for classes whose documents have at least one link."""
    components = connected_components(links.select("doc_id", "partner")).toDF(
        "doc_id", "component_id"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    linked_classes = (
        classes.select("doc_id", "class_key")
        .join(link_counts, "doc_id")
        .join(components, "doc_id", "left")
    )
    return checkpoint_to_storage(
        linked_classes.select(
            "class_key",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            "n_links",
        )
    )
