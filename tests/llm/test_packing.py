import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.texts import collect_by_id, documents, generate_text
from wakeline.llm.packing import assemble_sequences, pack_best_fit, pack, pack_documents
from wakeline.llm.tokens import Tokenizer, _encode, _TokenCounter

BITS = st.sampled_from([0, 1, 2, 4, 8])
CHARACTERS = "aZ7.'é字😀—¿ \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u3000"
# The invalid UTF-8 bytes are intentional, synthetic test data.
SNIPPETS = [
    *map(str.encode, CHARACTERS),
    b"  ",
    b"\n\n",
    b"'ll",
    b"'s",
    b" the",
    b"<|endoftext|>",
    b"\xff",
    b"\xe2",
]
TEXTS = st.none() | st.lists(st.sampled_from(SNIPPETS), max_size=20).map(b"".join)


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), max_size=40))
def test_best_fit_assigns_each_chunk_to_fullest_compatible_sequence(chunks):
    sequences, expected = [], []
    for length, source_mask, cluster_mask in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in sequence), sequence_idx)
            for sequence_idx, sequence in enumerate([*sequences, []])
            if sum(chunk[0] for chunk in sequence) + length <= 10
            and not any(
                chunk[1] & source_mask or chunk[2] & cluster_mask for chunk in sequence
            )
        ]
        negated_offset, sequence_idx = min(candidates)
        sequences += [[]] * (sequence_idx == len(sequences))
        sequences[sequence_idx].append((length, source_mask, cluster_mask))
        expected.append((sequence_idx, -negated_offset))
    assert list(pack_best_fit(chunks, 10)) == expected


def test_packs_all_tokens_without_overlap_or_conflict(spark):
    rng = random.Random(6)
    sources = ["hot"] * 5 + [None, *"abcdefghij"]
    rows = [
        (n, rng.randint(1, 250), rng.choice(sources), rng.choice([7, None, n, n]))
        for n in range(900)
    ]
    edge_cases = [(-1, 0, "a", 1), (-2, None, None, None), rows[0], (None, 5, "a", 1)]
    input_df = spark.createDataFrame(
        rows + edge_cases, "doc_id long, n_tokens long, source string, cluster_id long"
    )
    packed_df = pack(input_df, capacity=100, shard_documents=400)

    token_counts = Counter()
    sequences = defaultdict(list)
    for chunk in packed_df.orderBy("position").collect():
        token_counts[chunk.doc_id] += chunk.n_tokens
        sequences[chunk.sequence_id].append(chunk)
    assert dict(token_counts) == {row[0]: row[1] for row in rows} | {-1: 0, -2: 0}
    assert {chunk.doc_id for chunk in sequences.pop(None)} == {-1, -2}
    for chunks in sequences.values():
        end_offsets = [chunk.position + chunk.n_tokens for chunk in chunks]
        assert [chunk.position for chunk in chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 100
        for column in ("source", "cluster_id"):
            non_null_values = [
                chunk[column] for chunk in chunks if chunk[column] is not None
            ]
            assert len(set(non_null_values)) == len(non_null_values)
    assert token_counts.total() > 0.97 * 100 * len(sequences)
    assert collect_sorted_rows(
        pack(input_df.repartition(5), capacity=100, shard_documents=400)
    ) == collect_sorted_rows(packed_df)


def test_sequences_decode_to_original_documents(spark):
    tokenizer = Tokenizer.from_file()
    texts = {n: generate_text(n, 10 * n) for n in range(1, 12)} | {
        20: generate_text(0, 9000),
        21: " " * 90_000,
        22: "<|endoftext|> 😀",
    }
    input_df = documents(spark, texts | {30: None, 31: ""}).withColumn(
        "source", F.col("doc_id").cast("string")
    )
    packed_df = pack_documents(input_df, tokenizer, capacity=256)
    sequences = collect_by_id(
        assemble_sequences(input_df, packed_df, tokenizer), "sequence_id"
    )

    id_to_token = {rank: token for token, rank in tokenizer.ranks.items()} | {
        len(tokenizer.ranks): b"[end]"
    }
    decoded = defaultdict(bytes)
    for chunk in packed_df.filter("n_tokens > 0").orderBy("piece").collect():
        token_ids = sequences[chunk.sequence_id].token_ids[
            chunk.position : chunk.position + chunk.n_tokens
        ]
        decoded[chunk.doc_id] += b"".join(map(id_to_token.get, token_ids))
    assert decoded == {
        doc_id: f"{text}[end]".encode() for doc_id, text in texts.items()
    }
    assert pack_documents(documents(spark, {}), tokenizer).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    tokenizer = Tokenizer.from_file()
    return tokenizer._encoding(), tokenizer.ranks


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TEXTS, min_size=1, max_size=6), max_size=3))
def test_per_word_token_counting_matches_full_text_encoding(vocabulary, batches):
    counter = _TokenCounter(*vocabulary)
    for texts in (pa.array(batch, pa.binary()) for batch in batches):
        assert counter.count(texts).tolist() == [
            len(_encode(vocabulary[0], text)) for text in texts
        ]


def test_token_counts_are_exact_with_long_texts_and_cache_eviction(
    vocabulary, monkeypatch
):
    monkeypatch.setattr("wakeline.llm.tokens._REMEMBERED_WORDS", 5)
    counter = _TokenCounter(*vocabulary)
    texts = pa.array([generate_text(0, 9000), "\n" * 20_001 + "é" * 20_001])
    expected = [len(_encode(vocabulary[0], text)) for text in texts.cast(pa.binary())]
    assert [counter.count(texts).tolist() for _ in range(2)] == [expected] * 2


def test_repeated_word_is_encoded_once(vocabulary):
    encoding = Mock(wraps=vocabulary[0], n_vocab=vocabulary[0].n_vocab)
    counter = _TokenCounter(encoding, vocabulary[1])
    for _ in range(3):
        counter.count(pa.array([" calm sea." * 100, " sea calm."]))
    assert "".join(call.args[0] for call in encoding.method_calls) == " calm sea."
