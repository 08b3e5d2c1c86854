"""Pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. All stages except the last return the columns of ``docs``. See each
stage's underlying operator for how it handles nulls, duplicate ids and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.corpus import read_table, checkpoint_to_storage
from wakeline.llm.decontamination import remove_contamination
from wakeline.llm.jaccard_join import drop_near_duplicates
from wakeline.llm.packing import pack_documents
from wakeline.llm.quality import drop_low_quality
from wakeline.llm.repeated_passages import remove_repeated_passages
from wakeline.llm.tokens import Tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in a lower-id document."""
    return remove_repeated_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every word covered by a 10-gram that also appears in the benchmark."""
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, with no duplicate source or text within a sequence."""
    return pack_documents(docs, Tokenizer.from_file())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
