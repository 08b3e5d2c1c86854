import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import documents, split
from wakeline.llm.arrays import split_text_batches
from wakeline.llm.corpus import deduplicate_by_id, collect_most_frequent
from wakeline.llm.words import split_words

TEXTS = st.lists(
    st.none()
    | st.text("aA\x00é\u00a0 \n\x0b", max_size=40)
    | st.text("ab", min_size=7),
    max_size=8,
)


@given(TEXTS)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    actual = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split(text)]
    assert actual.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@given(TEXTS)
def test_batch_splitting_preserves_rows_and_order(texts):
    batches = split_text_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes=20
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_deduplication_keeps_max_text_per_id_and_drops_null_ids(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (1, "b"), (2, None), (None, "c")]
    )
    assert deduplicate_by_id(docs_df).columns == docs_df.columns
    assert sorted(
        (row.doc_id, row.text) for row in deduplicate_by_id(docs_df).collect()
    ) == [(1, "b"), (2, None)]


def test_collect_most_frequent_never_exceeds_max_rows(spark):
    counts_df = spark.createDataFrame([(9,), (5,), (5,), (1,)], "n long")
    assert collect_most_frequent(counts_df, "n", max_rows=2, min_count=2)[
        "n"
    ].to_pylist() == [9]
    assert len(collect_most_frequent(counts_df, "n", max_rows=9, min_count=2)) == 3
