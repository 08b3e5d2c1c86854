"""Tests for the corpus queries and pipeline, using the sample tables and synthetic cases."""

import html
import os
import re

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm.texts import collect_by_id, apply_word_edits, generate_text, split, words
from wakeline.llm import definitions, queries
from wakeline.llm.corpus import SCHEMAS, read_table, checkpoint_to_storage
from wakeline.sources.datasets import dataset_path

SQL_BY_QUERY = {
    queries.benchmark_contamination: definitions.BENCHMARK_CONTAMINATION,
    queries.quality_verdicts: definitions.QUALITY_BASE_RULES,
    queries.near_duplicate_components: definitions.NEAR_DUPLICATE_COMPONENTS,
    queries.url_verdicts: definitions.URL_VERDICTS,
}


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            dataset_path(str(data_dir), name)
        )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(dataset_path(sample_dir, name)).create_view(name)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_table(
        query(spark, sample_dir).select(*expected.column_names).toArrow(), expected
    )


def test_toxicity_scores_predict_held_out_labels(spark):
    # The smaller tables have only a handful of toxic examples in most languages.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    outcomes = collect_sorted_rows(
        scored_df.join(read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert outcomes.count((1, 1)) > 9 * outcomes.count((1, 0))
    assert outcomes.count((0, 0)) > 99 * outcomes.count((0, 1))


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = collect_sorted_rows(
        read_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    extracted = collect_sorted_rows(
        queries.page_main_texts(spark, sample_dir), "page_id", "text"
    )
    assert extracted == [(page_id, extract_article(page)) for page_id, page in pages]


def test_near_duplicates_across_sources_are_packed_into_separate_sequences(
    spark, tmp_path
):
    texts = [
        generate_text(1, 100),
        f"{generate_text(1, 99)} new",
        "été",
        "ÉTÉ",
        " ",
        " ",
        generate_text(2, 100),
        None,
    ]
    write_tables(
        spark,
        tmp_path,
        documents=[(n, text, "en", f"site{n}", None) for n, text in enumerate(texts)],
    )
    packed = collect_by_id(queries.packed_sequences(spark, str(tmp_path)))
    assert set(packed) == set(range(len(texts)))
    assert all(packed[n].sequence_id != packed[n + 1].sequence_id for n in (0, 2, 4))
    assert len({row.sequence_id for row in packed.values() if row.n_tokens}) == 2


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = {n: generate_text(n, 200) for n in range(30)} | {
        40: None,
        41: "### ".join(words(41, 200)),
        42: generate_text(1, 200),
        43: " ".join(apply_word_edits(words(2, 200), 70)),
        44: f"{generate_text(44, 100)} {generate_text(3, 60)}",
        45: f"{generate_text(45, 100)} {generate_text(99, 12)}",
    }
    rows = [
        (doc_id, text, "en", f"site{doc_id % 7}", text and len(text))
        for doc_id, text in texts.items()
    ]
    write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[0], (None,) * 5],
        benchmark=[(1, generate_text(99, 30))],
    )
    expected_changes = [
        {40: None, 41: None},
        {42: None, 43: None},
        {44: generate_text(44, 100)},
        {45: generate_text(45, 100)},
    ]

    docs_df = read_table(spark, str(tmp_path), "documents")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), change in zip(filter_stages, expected_changes, strict=True):
        input_dtypes, docs_df, texts = (
            docs_df.dtypes,
            checkpoint_to_storage(stage(spark, docs_df, str(tmp_path))),
            texts | change,
        )
        assert docs_df.dtypes == input_dtypes
        words_by_id = {
            doc_id: split(row.text) for doc_id, row in collect_by_id(docs_df).items()
        }
        assert words_by_id == {
            doc_id: split(text) for doc_id, text in texts.items() if text
        }
    assert {
        row.doc_id for row in packing_stage(spark, docs_df, str(tmp_path)).collect()
    } == set(words_by_id)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, documents=[], benchmark=[])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
