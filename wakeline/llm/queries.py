"""Queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_table
from wakeline.llm.decontamination import find_contamination
from wakeline.llm.jaccard_join import find_similarity_components
from wakeline.llm.main_text import extract_main_text
from wakeline.llm.packing import pack_separating_near_duplicates
from wakeline.llm.pseudo_likelihood import score_documents, train_masked_model
from wakeline.llm.quality import evaluate_quality
from wakeline.llm.repeated_passages import build_passage_report
from wakeline.llm.tokens import Tokenizer
from wakeline.llm.toxicity import score_toxicity, train_toxicity_model
from wakeline.llm.url_filter import classify_urls

# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOXICITY_THRESHOLD = 0.3


def pseudo_likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a masked language model on all documents and score each by pseudo-likelihood."""
    documents = read_table(spark, sf_dir, "documents")
    return score_documents(documents, train_masked_model(documents))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove and report passages of 50 or more words that match an earlier document exactly or approximately."""
    return build_passage_report(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, base rule result and outlier check for its language and source."""
    evaluated = evaluate_quality(read_table(spark, sf_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component and degree at a Jaccard threshold of 0.85 on four-word shingles."""
    return find_similarity_components(
        read_table(spark, sf_dir, "documents"), shingle_words=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "log_ratio"
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, sf_dir, "pages"), rules)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, placing near-duplicates in separate sequences."""
    return pack_separating_near_duplicates(
        read_table(spark, sf_dir, "documents"), Tokenizer.from_file()
    )
