from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from wakeline.llm.arrays import argsort_hashes
from wakeline.llm.jaccard_join import _build_shingle_sets
from wakeline.llm.shared_keys import (
    KeyOccurrences,
    _build_response_blocks,
    _decode_response_blocks,
    _build_request_blocks,
    join_on_keys,
)

LONGS = st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)
TAGS = st.sampled_from([0, 255, 256, 70_000, 2**32 - 1])


def split_by_column(blocks: pa.Table, column: str) -> list[pa.Table]:
    return [
        blocks.filter(pc.equal(blocks[column], value))
        for value in pc.unique(blocks[column])
    ]


@given(st.lists(LONGS))
def test_hash_sort_is_stable_even_when_keys_differ_only_in_low_bits(keys):
    assert argsort_hashes(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@settings(deadline=None)
@given(
    st.dictionaries(LONGS, st.lists(st.tuples(LONGS, TAGS), min_size=1), min_size=1),
    st.booleans(),
)
def test_duplicate_keys_round_trip_for_any_integer_width(keys_by_doc, with_first):
    def extract_keys(batch):
        rows = [
            (key, doc, tag)
            for doc in batch["doc_id"].to_pylist()
            for key, tag in keys_by_doc[doc]
        ]
        return KeyOccurrences(*np.array(rows, np.int64).T.copy())

    texts = pa.table({"doc_id": sorted(keys_by_doc), "text": [""] * len(keys_by_doc)})
    requests = pa.Table.from_batches(
        _build_request_blocks(extract_keys, 3, texts.to_batches(2))
    )
    responses = pa.concat_tables(
        _build_response_blocks(blocks, with_first)
        for blocks in split_by_column(requests, "bucket")
    )
    actual = [
        row
        for blocks in split_by_column(responses, "home")
        for row in zip(*_decode_response_blocks(blocks, with_first))
    ]

    rows = list(zip(*extract_keys(texts)))
    key_counts = Counter(key for key, _, _ in rows)
    first_occurrences = {
        key: (doc, tag) if with_first else (0, 0) for key, doc, tag in reversed(rows)
    }
    assert sorted(actual) == sorted(
        (*row, key_counts[row[0]], *first_occurrences[row[0]])
        for row in rows
        if key_counts[row[0]] > 1
    )


def test_small_integers_are_encoded_as_single_bytes():
    texts = pa.record_batch(
        {"doc_id": [10**15, 10**15 + 9], "text": ["a b c", "b c d"]}
    )
    for block in pa.Table.from_batches(
        _build_request_blocks(partial(_build_shingle_sets, 1), 2, [texts])
    ).to_pylist():
        assert [8 * len(block[name]) for name in ("doc", "tag", "total")] == [
            len(block["key"])
        ] * 3


def test_storing_responses_removes_first_shuffle_from_plan(spark):
    def build_result(shared_keys):
        return pa.table({"key": shared_keys.key, "doc": shared_keys.doc})

    docs_df = spark.createDataFrame(
        [(1, "a b c"), (2, "b c d")], "doc_id long, text string"
    )
    run_join = partial(
        join_on_keys,
        docs_df,
        partial(_build_shingle_sets, 1),
        6,
        build_result,
        "key long, doc long",
    )
    stored_df = run_join(store_answers=True)
    assert (
        stored_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(run_join())
