"""Filter out documents whose text statistics are outliers for their language and source.

Each document has a feature vector of seven text statistics, transformed to be approximately normal.
A document is an outlier if that vector's Mahalanobis distance from a robust estimate for its group
exceeds a threshold. No Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import (
    deduplicate_by_id,
    join_by_id,
    repartition_if_small,
    checkpoint_to_storage,
)
from wakeline.llm.robust_covariance import (
    chi_squared_quantile,
    fit_estimates,
    squared_distance,
)
from wakeline.llm.text_statistics import compute_text_statistics
from wakeline.operators.joins import lookup

# Maps each feature expression to its minimum scale. The constants added to the counts are pseudocounts
# representing one line of plain text, which smooth the ratios for short documents.
_FEATURE_SCALES = {
    "ln((word_chars + 100) / (n_words + 20))": 0.08,
    "sqrt(n_symbols / (word_chars + 100))": 0.025,
    "sqrt((n_capitals + 2) / (word_chars + 100))": 0.04,
    "sqrt((n_non_letters + 3) / (word_chars + 100))": 0.05,
    "sqrt(n_doubled_words / (n_words + 20))": 0.06,
    "sqrt(n_dup_lines / (n_lines + 1))": 0.12,
    "sqrt(n_repeat_words / (n_words + 20))": 0.12,
}
# Number of grouping columns, in fallback order: language and source, language only, then the whole corpus.
_GROUPING_LEVELS = (2, 1, 0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base quality rules and outlier detection.

    ``tail`` is the fraction of a normally distributed group that would be rejected, and ``support`` the
    fraction of a group used to fit its estimate. A language and source pair with fewer than ``min_peers``
    distinct feature vectors falls back to the language's estimate, or to the corpus-wide estimate if the
    language also has too few.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    tail: float = 1e-5
    support: float = 0.75
    min_peers: int = 100


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``compute_text_statistics`` counts, ``base_failed``, ``distance`` and ``kept`` per row.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. Such texts
    are always rejected and excluded from fitting. Estimates are fitted on all other documents, with
    feature vectors deduplicated so that heavily duplicated documents cannot skew them.

    Long texts are not truncated. A null ``lang`` or ``source`` forms its own group. Duplicate rows and
    null ids are preserved, identical documents get identical results, other columns are ignored, and
    empty input returns no rows.
    """
    texts = repartition_if_small(documents.select("doc_id", "lang", "source", "text"))
    text_stats = checkpoint_to_storage(
        texts.select(
            "doc_id",
            "lang",
            "source",
            F.inline(F.array(compute_text_statistics(F.col("text")))),
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    evaluated = text_stats.withColumns(
        {
            "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
            "x": F.array(*map(F.expr, _FEATURE_SCALES)),
        }
    )

    groups = F.explode(F.array(*map(_group, _GROUPING_LEVELS))).alias("group")
    points = checkpoint_to_storage(
        evaluated.filter("NOT base_failed").select(groups, "x").distinct()
    )
    estimates = fit_estimates(points, list(_FEATURE_SCALES.values()), rules.support)
    is_usable = (F.col("n_points") >= rules.min_peers) | (
        F.json_array_length("group") == 0
    )
    estimates = checkpoint_to_storage(
        estimates.filter(is_usable).select("group", F.col("estimate").alias("offered"))
    )

    evaluated = evaluated.withColumn("estimate", F.lit(None))
    for n_labels in _GROUPING_LEVELS:
        evaluated = lookup(
            evaluated.withColumn("group", _group(n_labels)), estimates, ["group"]
        )
        evaluated = evaluated.withColumn(
            "estimate", F.coalesce("estimate", "offered")
        ).drop("offered")
    max_distance = chi_squared_quantile(1 - rules.tail, len(_FEATURE_SCALES)) ** 0.5
    evaluated = evaluated.withColumn(
        "distance", F.sqrt(squared_distance(len(_FEATURE_SCALES)))
    )
    passes_checks = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    return evaluated.select(
        "doc_id",
        *text_stats.columns[3:],
        "base_failed",
        "distance",
        passes_checks.alias("kept")
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Deduplicate documents by id and return those that pass :func:`evaluate_quality`, with all their columns."""
    documents = deduplicate_by_id(documents)
    rejected = evaluate_quality(documents, rules).filter("NOT kept").select("doc_id")
    return join_by_id(documents, rejected, "left_anti")


def _group(n_labels: int) -> Column:
    return F.to_json(
        F.slice(
            F.array(F.col("lang").cast("string"), F.col("source").cast("string")),
            1,
            n_labels,
        )
    )
