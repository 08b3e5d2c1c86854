"""Best-fit packing of documents into training sequences, with source and cluster constraints.

A document is split into chunks only if it exceeds the sequence capacity. Chunks from the most frequent
source each need their own sequence, so they are placed first; the rest follow in descending length order.
Open sequences are sorted by remaining capacity and track their sources and duplicate clusters in two
bitmaps. The search starts at the fullest sequence that fits the chunk and scans forward until neither
bitmap conflicts.

Documents are hash-partitioned by id into shards of bounded size, which are packed independently.
This spreads a skewed source or cluster across all shards.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import concat_ranges
from wakeline.llm.corpus import (
    deduplicate_by_id,
    join_by_id,
    repartition_if_small,
    checkpoint_to_storage,
)
from wakeline.llm.jaccard_join import find_similarity_components
from wakeline.llm.tokens import Tokenizer

_PLACEMENT_DDL = "doc_id long, piece long, first_token long, n_tokens long, sequence_id long, position long"


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int = 2048
) -> DataFrame:
    """Count each document's tokens and :func:`pack` the documents, clustering exact duplicates.

    Duplicate matching is case-insensitive. Use this when near-duplicates have already been removed;
    otherwise use :func:`pack_separating_near_duplicates`.
    """
    texts = repartition_if_small(
        deduplicate_by_id(documents.select("doc_id", "text", "source"))
    )
    n_tokens = tokenizer.token_count(F.col("text"))
    cluster_id = F.xxhash64(F.lower("text"))
    return pack(
        texts.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            "source",
            cluster_id.alias("cluster_id"),
        ),
        capacity,
    )


def pack_separating_near_duplicates(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Pack like :func:`pack_documents`, using clusters from ``jaccard_join.find_similarity_components``.

    Texts are lowercased for comparison, so duplicates that :func:`pack_documents` separates stay separated.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text", "source"))
    components = find_similarity_components(
        texts, shingle_words, threshold, count_links=False, fold_case=True
    )
    # Texts without words have no similarity edges, but have tokens and may be duplicates. They need no lowercasing.
    n_tokens = tokenizer.token_count(F.col("text"))
    text_hash = F.xxhash64("text")
    token_counts = repartition_if_small(texts).select(
        "doc_id", n_tokens.alias("n_tokens"), "source", text_hash.alias("copy")
    )
    cluster_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("copy")
    )
    return pack(
        join_by_id(token_counts, components, "left").withColumn(
            "cluster_id", cluster_id
        ),
        capacity,
    )


def pack(
    token_counts: DataFrame, capacity: int = 2048, shard_documents: int = 4096
) -> DataFrame:
    """Assign documents, given as ``doc_id``, ``n_tokens``, ``source`` and ``cluster_id``, to sequences.

    Returns one row per chunk (``piece``): the ``n_tokens`` tokens starting at the document's ``first_token``
    are placed at ``position`` in ``sequence_id``. No sequence exceeds ``capacity`` or contains two documents
    from the same source or cluster. A null source or cluster never conflicts. Sequence ids are unique but
    not consecutive.

    A document with a zero or null token count gets one empty chunk with a null sequence and position.
    Ties between chunks go to the smaller id, and ties between sequences to the one opened first, so the
    result is independent of input partitioning. Null and duplicate ids are handled as in
    ``corpus.deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")
    n_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    token_counts = deduplicate_by_id(
        checkpoint_to_storage(
            token_counts.select(
                F.col("doc_id").cast("long"), n_tokens, "source", "cluster_id"
            )
        )
    )
    shard = F.pmod(
        F.xxhash64("doc_id"), F.lit(token_counts.count() // shard_documents + 1)
    )
    schema = f"{_PLACEMENT_DDL}, {token_counts.select('source', 'cluster_id').schema.toDDL()}"
    shards = token_counts.withColumn("shard", shard).groupBy("shard")
    return shards.applyInArrow(
        lambda documents: _pack_shard(capacity, documents), schema
    )


def assemble_sequences(
    documents: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and its chunks' ``doc_ids`` and ``positions``."""
    chunk = F.struct("sequence_id", "position", "first_token", "n_tokens")
    chunks = (
        placements.filter("n_tokens > 0")
        .groupBy("doc_id")
        .agg(F.collect_list(chunk).alias("pieces"))
    )
    encoded = deduplicate_by_id(documents.select("doc_id", "text")).join(
        chunks, "doc_id"
    )
    encoded = encoded.select(
        "doc_id", "pieces", tokenizer.token_ids(F.col("text")).alias("ids")
    )
    parts = encoded.selectExpr(
        "inline(transform(pieces, p -> struct(p.sequence_id, struct(p.position, doc_id, "
        "slice(ids, int(p.first_token) + 1, int(p.n_tokens)) AS ids) AS part)))"
    )
    sequences = parts.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts")
    )
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.position AS positions",
    )


def pack_best_fit(
    chunks: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the sequence id and position for each ``(length, source_bit, cluster_bit)`` chunk."""
    open_sequences: list[tuple[int, int, int, int]] = []
    n_sequences = 0
    for length, source_bit, cluster_bit in chunks:
        for index in range(bisect_left(open_sequences, (length,)), len(open_sequences)):
            remaining, sequence_id, source_mask, cluster_mask = open_sequences[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_sequences[index]
                break
        else:
            remaining = capacity
            sequence_id = n_sequences
            source_mask = 0
            cluster_mask = 0
            n_sequences += 1
        yield sequence_id, capacity - remaining
        if remaining > length:
            insort(
                open_sequences,
                (
                    remaining - length,
                    sequence_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )


def _pack_shard(capacity: int, documents: pa.Table) -> pa.Table:
    documents = documents.sort_by("doc_id")
    token_counts = documents["n_tokens"].to_numpy()
    n_chunks = np.maximum(-(-token_counts // capacity), 1)
    rows = np.repeat(np.arange(len(documents)), n_chunks)
    chunk_indices = concat_ranges(0, n_chunks)
    lengths = np.minimum(token_counts[rows] - chunk_indices * capacity, capacity)
    sources = _encode_labels(documents["source"])[rows]
    clusters = _encode_labels(documents["cluster_id"])[rows]
    most_frequent_source = np.argmax(np.bincount(sources[sources >= 0], minlength=1))
    order = np.lexsort((-lengths, sources != most_frequent_source, lengths == 0))
    chunks = documents.take(rows[order])
    chunk_indices = chunk_indices[order]
    lengths = lengths[order]

    is_empty = lengths == 0
    chunks_to_pack = zip(
        lengths[~is_empty].tolist(), _bits(sources[order]), _bits(clusters[order])
    )
    placements = np.zeros((len(chunks), 2), np.int64)
    placements[~is_empty] = np.array(
        list(pack_best_fit(chunks_to_pack, capacity))
    ).reshape(-1, 2)
    return pa.table(
        {
            "doc_id": chunks["doc_id"],
            "piece": chunk_indices,
            "first_token": chunk_indices * capacity,
            "n_tokens": lengths,
            "sequence_id": pa.array(
                (documents["shard"][0].as_py() << 32) + placements[:, 0], mask=is_empty
            ),
            "position": pa.array(placements[:, 1], mask=is_empty),
            "source": chunks["source"],
            "cluster_id": chunks["cluster_id"],
        }
    )


def _encode_labels(labels: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode a shard's labels as integers, using -1 for null."""
    return labels.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()


def _bits(codes: np.ndarray) -> Iterator[int]:
    return (1 << code if code >= 0 else 0 for code in codes.tolist())
