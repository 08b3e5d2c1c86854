"""Corpus table readers and preprocessing steps shared by most operators."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.dedup import keep_last
from wakeline.session import settings_applied
from wakeline.sources.datasets import dataset_path
from wakeline.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

_SMALL_BYTES_PER_CORE = 4 << 20
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time, so larger batches would only waste off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Corpus(NamedTuple):
    """Documents deduplicated by ``doc_id``, with their row count and total text size."""

    documents: DataFrame
    n_documents: int
    text_bytes: int


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, using its schema from ``SCHEMAS`` if defined."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(dataset_path(data_dir, name))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id are dropped because results can't reference them. For duplicate ids, the row
    whose text sorts last is kept. Text is shuffled only if there are duplicate ids.
    """
    with_id = documents.filter(F.isnotnull("doc_id"))
    if with_id.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return with_id
    rows = with_id.select("doc_id", F.struct("*").alias("row"))
    text_order = ["row.text"] if "text" in with_id.columns else []
    return keep_last(rows, ["doc_id"], [*text_order, F.to_json("row")]).select("row.*")


def build_corpus(documents: DataFrame) -> Corpus:
    """Return ids and texts deduplicated by ``doc_id``, with the size statistics used to partition work."""
    texts = deduplicate_by_id(select_id_and_text(documents))
    n_documents, text_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return Corpus(texts, n_documents, text_bytes or 0)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def join_by_id(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join a narrow table with one row per ``doc_id``.

    The table grows with the corpus, and a shuffle hash join avoids sorting the document text.
    """
    return documents.join(results.hint("shuffle_hash"), "doc_id", how)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input with fewer files than cores across all cores. Other inputs are unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    is_small = (
        size <= cores * _SMALL_BYTES_PER_CORE and 0 < len(rows.inputFiles()) < cores
    )
    return rows.repartition(cores) if is_small else rows


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing the rows to shared storage, and clean up upstream shuffle files."""
    with settings_applied(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)


def collect_most_frequent(
    frequencies: DataFrame, count: str, max_rows: int, min_count: int
) -> pa.Table:
    """Collect up to ``max_rows`` rows with the highest counts. Tied rows are all included or all excluded."""
    threshold, n_rows = min_count, 0
    # The histogram is safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
    for value, rows_with_value in sorted(
        frequencies.groupBy(count).agg(F.count("*")).collect(), reverse=True
    ):
        n_rows += rows_with_value
        if n_rows > max_rows:
            threshold = max(value + 1, min_count)
            break
    return frequencies.filter(F.col(count) >= threshold).toArrow()
