import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import collect_by_id, documents, generate_text, split
from wakeline.llm.decontamination import remove_contamination, find_contamination
from wakeline.llm.fm_index import FMIndex, build_suffix_array

WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SYMBOLS = st.lists(st.integers(1, 3) | st.just(70), max_size=200)
BENCHMARK_ITEMS = [
    (2, generate_text(1, 25)),
    (2, generate_text(1, 25)),
    (10, generate_text(1, 12)),
    (3, "What is 2+2?"),
    (4, "b a " * 7),
    (5, "a b b"),
    (6, None),
    (7, "?!"),
    (None, "unnamed item"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force(text: str | None) -> tuple:
    doc_words, hits, matched_ids = split(text, WORD_PATTERN), set(), set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split(item, WORD_PATTERN)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                hits |= set(range(i, i + ngram_size))
                matched_ids.add(item_id)
    spans = list(
        zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i + 1 for i in hits if i + 1 not in hits),
        )
    )
    return len(doc_words), spans, sorted(map(str, matched_ids - {None})), len(hits)


@given(SYMBOLS)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(SYMBOLS, st.lists(st.integers(-1, 4), min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FMIndex(np.array(text, np.int64), sample_every=5)
    (start,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(3)
    texts = [
        None,
        "",
        "...",
        "what IS",
        "2 2",
        "so WHAT is: 2, 2",
        generate_text(1, 9),
        generate_text(1, 10),
        "an unnamed item",
    ]
    texts += [
        f"{generate_text(2, 50_000)} {generate_text(1, 25)}",
        *(" ".join(rng.choices("ab", k=60)) for _ in range(40)),
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            documents(spark, dict(enumerate(texts))), benchmark(spark), 10, block_bytes
        )
    )
    actual = [
        (row.n_words, list(map(tuple, row.spans)), row.item_ids, row.n_hit)
        for _, row in sorted(rows_by_id.items())
    ]
    assert actual == list(map(brute_force, texts))


def test_removes_only_contaminated_words(spark):
    rows = [
        (1, "Né? What is 2+2? Four."),
        (2, "Clean  text."),
        (2, "Clean  text."),
        (3, "a b b!"),
        (4, None),
    ]
    input_df = documents(spark, [*rows, (None, "lost")])
    result_df = remove_contamination(input_df, benchmark(spark))
    assert result_df.dtypes == input_df.dtypes
    assert {key: row.text for key, row in collect_by_id(result_df).items()} == {
        1: "Né? ? Four.",
        2: "Clean  text.",
        4: None,
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(documents(spark, {}), benchmark(spark)).count() == 0
    assert (
        find_contamination(documents(spark, {1: "a b b"}), benchmark(spark, []))
        .first()
        .n_hit
        == 0
    )
