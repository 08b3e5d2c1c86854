"""Self-join a corpus on keys that occur about once per word, such as shingles or seeds.

Two shuffles annotate every occurrence of a duplicate key with the key's total count and first occurrence:

1. Each batch of documents sends its first occurrence of a key, with a partial count, to the key's
   bucket. A hot key therefore adds only one entry per batch to its bucket, as in any partial
   aggregation. The batch's other occurrences are relayed as one block that no bucket unpacks.
2. Each bucket sums the counts and emits responses for duplicate keys only. The responses and relayed
   occurrences are regrouped by batch id (the ``home`` column), which colocates all data for a batch.

Entries are shuffled as packed arrays, one row per batch and bucket, at about half the size of plain rows.
A batch's id is its first ``doc_id``. Ids are stored as offsets from it, and integers are downcast to save space.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    argsort_hashes,
    downcast_unsigned,
    lengths_to_offsets,
    find_runs,
    split_text_batches,
)
from wakeline.llm.corpus import repartition_if_small, checkpoint_to_storage
from wakeline.session import settings_applied

_ENTRIES_PER_BUCKET = 1_250_000
_FIELD_DTYPES = {
    "key": "<i8",
    "doc": "<i8",
    "tag": "<u4",
    "total": "<u4",
    "first_doc": "<i8",
    "first_tag": "<u4",
}
_REQUEST_SCHEMA = "bucket long, home long, relayed boolean, key binary, doc binary, tag binary, total binary"
_RESPONSE_SCHEMA = "home long, relayed boolean, " + ", ".join(
    f"{name} binary" for name in _FIELD_DTYPES
)
# Blocks contain many small integers and are never duplicated. Small row groups limit reader memory usage.
_BLOCK_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
}


class KeyOccurrences(NamedTuple):
    """Keys, each with its document id and a caller-defined integer tag, such as a position."""

    key: np.ndarray
    doc: np.ndarray
    tag: np.ndarray


class DuplicateKeyOccurrences(NamedTuple):
    """Occurrences of duplicate keys, with each key's count and its first occurrence in the lowest ``doc_id``."""

    key: np.ndarray
    doc: np.ndarray
    tag: np.ndarray
    total: np.ndarray
    first_doc: np.ndarray
    first_tag: np.ndarray


def join_on_keys(
    documents: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyOccurrences],
    expected_keys: int,
    process_duplicates: Callable[[DuplicateKeyOccurrences], pa.Table],
    schema: str,
    with_first: bool = True,
    store_answers: bool = False,
) -> DataFrame:
    """Apply ``process_duplicates`` to the duplicate keys of each batch of documents.

    ``extract_keys`` returns a batch's occurrences, ordered by row and position within each key.
    ``expected_keys`` only sets the number of buckets. Ids must be unique and non-null. If ``with_first``
    is false, first occurrences are not shuffled and are returned as zeros. With ``store_answers``, the
    first shuffle runs eagerly and is cleaned up before the second begins, which reduces peak disk usage.
    """
    # Sort so that a retried task produces the same batches, since their blocks reference each other.
    sorted_documents = repartition_if_small(documents).sortWithinPartitions("doc_id")
    requests = sorted_documents.mapInArrow(
        partial(
            _build_request_blocks,
            extract_keys,
            expected_keys // _ENTRIES_PER_BUCKET + 1,
        ),
        _REQUEST_SCHEMA,
    )
    responses = requests.groupBy("bucket").applyInArrow(
        lambda blocks: _build_response_blocks(blocks, with_first), _RESPONSE_SCHEMA
    )
    if store_answers:
        with settings_applied(documents.sparkSession, _BLOCK_STORAGE_CONF):
            responses = checkpoint_to_storage(responses)
    return responses.groupBy("home").applyInArrow(
        lambda blocks: process_duplicates(_decode_response_blocks(blocks, with_first)),
        schema,
    )


def _build_request_blocks(
    extract_keys: Callable[[pa.RecordBatch], KeyOccurrences],
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        occurrences = extract_keys(batch)
        batch_id = batch["doc_id"][0].as_py()
        key_order = argsort_hashes(occurrences.key)
        starts, counts = find_runs(occurrences.key[key_order])
        totals = np.zeros(len(key_order), np.uint32)
        totals[key_order[starts]] = counts
        doc_offsets = downcast_unsigned((occurrences.doc - batch_id).view(np.uint64))
        fields = {
            "key": occurrences.key,
            "doc": doc_offsets,
            "tag": downcast_unsigned(occurrences.tag),
            "total": downcast_unsigned(totals),
        }
        buckets = downcast_unsigned(
            np.where(totals > 0, occurrences.key, batch_id).view(np.uint64) % n_buckets
        )
        for is_relayed in (False, True):
            indices = np.flatnonzero((totals == 0) == is_relayed)
            indices = indices[np.argsort(buckets[indices], kind="stable")]
            bucket_ids, blocks = _pack_blocks(
                {name: values[indices] for name, values in fields.items()},
                buckets[indices],
            )
            metadata = {
                "bucket": bucket_ids,
                "home": np.full(len(bucket_ids), batch_id),
                "relayed": np.full(len(bucket_ids), is_relayed),
            }
            yield pa.record_batch(metadata | blocks)


def _build_response_blocks(blocks: pa.Table, with_first: bool) -> pa.Table:
    relayed = blocks.filter(blocks["relayed"]).drop_columns("bucket")
    batch_ids, packed = _pack_blocks(
        *_find_duplicate_entries(
            blocks.filter(pc.invert(blocks["relayed"])), with_first
        )
    )
    pa.default_memory_pool().release_unused()
    responses = pa.table(
        {"home": batch_ids, "relayed": np.zeros(len(batch_ids), bool)} | packed
    )
    responses = pa.concat_tables([responses, relayed], promote_options="default")
    for name in _FIELD_DTYPES:
        if name not in packed:
            responses = responses.append_column(
                name, pa.nulls(len(responses), pa.binary())
            )
    return responses


def _find_duplicate_entries(
    blocks: pa.Table, with_first: bool
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the responses and batch ids for entries with duplicate keys, in input order for better compression."""
    keys = _unpack_field(blocks, "key").view(np.int64)
    counts = _unpack_field(blocks, "total")
    key_order = argsort_hashes(keys)
    sorted_keys = keys[key_order]
    is_duplicate = (counts > 1)[key_order]
    equals_next = sorted_keys[1:] == sorted_keys[:-1]
    is_duplicate[1:] |= equals_next
    is_duplicate[:-1] |= equals_next
    indices = key_order[is_duplicate]

    keys = sorted_keys[is_duplicate]
    doc_offsets = _unpack_field(blocks, "doc")[indices]
    tags = _unpack_field(blocks, "tag")[indices]
    starts, lengths = find_runs(keys)
    totals = np.add.reduceat(counts[indices], starts, dtype=np.int64).clip(
        max=np.iinfo(np.uint32).max
    )
    responses = {
        "key": keys,
        "doc": doc_offsets,
        "tag": tags,
        "total": np.repeat(downcast_unsigned(totals), lengths),
    }
    block_indices = np.repeat(
        downcast_unsigned(np.arange(len(blocks))), _count_entries(blocks)
    )[indices]
    batch_ids = blocks["home"].to_numpy()[block_indices]
    if with_first:
        doc_ids = batch_ids + doc_offsets.astype(np.int64)
        responses["first_doc"] = np.repeat(
            np.minimum.reduceat(doc_ids, starts), lengths
        )
        responses["first_tag"] = np.repeat(
            tags[doc_ids == responses["first_doc"]], lengths
        )

    # Shift the indices into the high bits so that they sort as fast as hashes.
    input_order = argsort_hashes(indices << len(indices).bit_length())
    return {name: values[input_order] for name, values in responses.items()}, batch_ids[
        input_order
    ]


def _decode_response_blocks(
    blocks: pa.Table, with_first: bool
) -> DuplicateKeyOccurrences:
    def decode_field(table: pa.Table, name: str) -> np.ndarray:
        return _unpack_field(table, name).astype(_FIELD_DTYPES[name])

    responses = blocks.filter(pc.invert(blocks["relayed"]))
    relayed = blocks.filter(blocks["relayed"])
    keys, doc_offsets, tags = (
        np.append(decode_field(responses, name), decode_field(relayed, name))
        for name in KeyOccurrences._fields
    )
    totals = decode_field(responses, "total")
    key_order = argsort_hashes(keys[: len(totals)])
    response_indices = np.append(
        np.arange(len(totals)),
        key_order[np.searchsorted(keys[key_order], keys[len(totals) :])],
    )
    first_doc = first_tag = np.zeros(len(keys), np.int64)
    if with_first:
        first_doc = decode_field(responses, "first_doc")[response_indices]
        first_tag = decode_field(responses, "first_tag")[response_indices]
    return DuplicateKeyOccurrences(
        keys,
        blocks["home"][0].as_py() + doc_offsets,
        tags,
        totals[response_indices],
        first_doc,
        first_tag,
    )


def _pack_blocks(
    fields: Mapping[str, np.ndarray], shuffle_keys: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Pack each run of entries with the same shuffle key into one block per field, and return the keys and blocks."""
    starts, lengths = find_runs(shuffle_keys)
    offsets = lengths_to_offsets(lengths)
    return shuffle_keys[starts].astype(np.int64), {
        name: to_binary_array(values, offsets) for name, values in fields.items()
    }


def _unpack_field(blocks: pa.Table, name: str) -> np.ndarray:
    """Unpack a field from all blocks into one array of the widest unsigned integer type among them."""
    data, offsets = get_bytes_and_offsets(blocks[name].combine_chunks())
    widths = np.diff(offsets) // _count_entries(blocks)
    chunks = [
        data[offsets[start] : offsets[start + length]].view(f"<u{widths[start]}")
        for start, length in zip(*find_runs(widths))
    ]
    return (
        chunks[0]
        if len(chunks) == 1
        else np.concatenate([np.zeros(0, np.uint8), *chunks])
    )


def _count_entries(blocks: pa.Table) -> np.ndarray:
    return (
        pc.binary_length(blocks["key"]).to_numpy()
        // np.dtype(_FIELD_DTYPES["key"]).itemsize
    )
