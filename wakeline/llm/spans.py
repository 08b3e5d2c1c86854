"""Spans of words, ``array<struct<first_word, end_word>>``: counted from 0, with the end excluded."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import deduplicate_by_id, join_by_id
from wakeline.llm.words import find_word_bounds

SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint>>"


def merge_spans(spans: Column) -> Column:
    """The spans in order, with those that overlap or touch made one."""

    def extend(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        joined = F.array_append(F.slice(done, 1, F.size(done) - 1), longer)
        return F.when(span.first_word <= last.end_word, joined).otherwise(
            F.array_append(done, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(SPANS_TYPE), extend)


def count_span_words(spans: Column) -> Column:
    """The number of words in spans that don't overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )


def remove_spans(text: Column, spans: Column, separators: bytes) -> Column:
    """The text less its merged spans. The separators on both sides of a span stay.

    Only texts that have a span leave the JVM.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans_of_texts: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.binary()), spans_of_texts)
        return pa.array(
            [
                _remove_spans_from_bytes(data.as_py(), own.as_py(), separators)
                for data, own in pairs
            ],
            pa.string(),
        )

    # Marked as nondeterministic, the cut isn't computed a second time for a filter on its result.
    return F.coalesce(
        cut.asNondeterministic()(F.when(F.size(spans) > 0, text), spans), text
    )


def remove_document_spans(
    documents: DataFrame, cuts: DataFrame, separators: bytes
) -> DataFrame:
    """The identified documents, with all their columns, less the ``spans`` that ``cuts`` has for a ``doc_id``.

    ``n_chars``, if there is such a column, follows a shortened text. A document that loses all its
    words is dropped. One without a span stays exactly as it is, even if it is null or empty.
    """
    rows = deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("row"))
    rows = join_by_id(
        rows, cuts.select("doc_id", "spans").filter(F.size("spans") > 0), "left"
    )
    rows = rows.withColumn(
        "rest", remove_spans(F.col("row.text"), F.col("spans"), separators)
    )
    shortened = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in documents.columns:
        shortened = shortened.withField(
            "n_chars", F.length("rest").cast(documents.schema["n_chars"].dataType)
        )
    word = "[^" + "".join(f"\\x{byte:02x}" for byte in separators) + "]"
    untouched = F.isnull("spans")
    kept = rows.filter(untouched | F.col("rest").rlike(word))
    return kept.select(
        F.when(untouched, F.col("row")).otherwise(shortened).alias("row")
    ).select("row.*")


def _remove_spans_from_bytes(
    data: bytes | None, spans: list[dict], separators: bytes
) -> str | None:
    if data is None:
        return None
    starts, ends = find_word_bounds(
        np.frombuffer(data, np.uint8), np.array([0, len(data)]), separators
    )
    kept, resume = [], 0
    for span in spans:
        kept.append(data[resume : starts[span["first_word"]]])
        resume = ends[span["end_word"] - 1]
    return b"".join([*kept, data[resume:]]).decode(errors="replace")
