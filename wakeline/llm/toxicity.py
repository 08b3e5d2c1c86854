"""Score toxicity using the per-token log-likelihood ratio between a toxic and a non-toxic language model.

Platt scaling calibrates the ratio to a probability. It is fitted on out-of-fold ratios from
two-fold cross-validation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import split_text_batches
from wakeline.llm.corpus import (
    select_id_and_text,
    repartition_if_small,
    checkpoint_to_storage,
)
from wakeline.llm.kneser_ney import ClassModels, fit_class_models


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier whose log-odds of toxicity are ``slope`` times the per-token log-likelihood ratio, plus ``intercept``."""

    models: ClassModels
    slope: float
    intercept: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = 10_000,
    max_ngrams: int = 400_000,
) -> ToxicityModel:
    """Train a model on labelled documents. ``labels`` maps ``doc_id`` to a ``toxic`` value of 0 or 1.

    At most ``max_examples_per_class`` labels per class are sampled by a hash of the id, and the
    scores are reweighted to the original class distribution. ``max_ngrams`` limits the model size.

    Null labels, null ids and texts without words are ignored. An id with conflicting labels is treated as
    toxic, and texts are deduplicated. If either class has no examples, all texts get the same score.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    valid_labels = checkpoint_to_storage(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    class_sizes = np.array(
        valid_labels.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).first()
    )
    non_toxic, toxic = (
        valid_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples_per_class)
        for label in (False, True)
    )
    examples = (
        _lowercase_texts(documents)
        .where("text != ''")
        .join(F.broadcast(non_toxic.union(toxic)), "doc_id")
    )
    examples = examples.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    examples = repartition_if_small(checkpoint_to_storage(examples))

    held_out = []
    in_first_fold = F.xxhash64("text") < 0
    for in_fold in (in_first_fold, ~in_first_fold):
        scored = _compute_log_likelihoods(
            examples.where(in_fold),
            fit_class_models(examples.where(~in_fold), max_ngrams),
        )
        log_ratios = (
            scored.dropna()
            .groupBy("doc_id", "toxic")
            .agg(F.avg("log_ratio").alias("log_ratio"))
        )
        held_out.append(log_ratios.toArrow())
    held_out = pa.concat_tables(held_out).sort_by("doc_id")
    coefficients = _fit_platt_scaling(
        held_out["log_ratio"].to_numpy(),
        held_out["toxic"].to_numpy().astype(int),
        class_sizes,
    )
    return ToxicityModel(fit_class_models(examples, max_ngrams), *coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, both per-token log-likelihoods, their ``log_ratio``, and a ``score`` from 0 to 1.

    The score depends only on the text, which is not truncated. Null texts and texts without words score 0
    with null likelihoods. Duplicate rows and null ids are preserved, identical texts get the same score,
    other columns are ignored, and an empty input returns no rows.
    """
    scored = _compute_log_likelihoods(
        _lowercase_texts(repartition_if_small(select_id_and_text(documents))),
        model.models,
    )
    probability = 1 / (1 + F.exp(-(F.col("log_ratio") * model.slope + model.intercept)))
    return scored.withColumn("score", F.coalesce(probability, F.lit(0.0)))


def _lowercase_texts(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).withColumn("text", F.lower("text"))


def _compute_log_likelihoods(texts: DataFrame, models: ClassModels) -> DataFrame:
    schema = f"{texts.drop('text').schema.toDDL()}, ordinary_log_likelihood double, toxic_log_likelihood double"
    scored = texts.mapInArrow(partial(_score_text_batches, models), schema)
    return scored.withColumn(
        "log_ratio", F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    )


def _score_text_batches(
    models: ClassModels, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        non_toxic, toxic = (
            pa.array(values, from_pandas=True)
            for values in models.mean_log_likelihoods(batch["text"])
        )
        scored = batch.drop_columns("text").append_column(
            "ordinary_log_likelihood", non_toxic
        )
        yield scored.append_column("toxic_log_likelihood", toxic)


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Soft targets keep the slope finite when the classes are separable."""
    prior_log_odds = float(np.log((class_sizes[1] + 0.1) / (class_sizes[0] + 1)))
    n_examples = np.bincount(labels, minlength=2)
    if n_examples.min() == 0 or (scale := log_ratios.std()) < 1e-9:
        return 0.0, prior_log_odds
    weights = (class_sizes / class_sizes.sum() / n_examples)[labels]
    targets = np.where(
        labels, (n_examples[1] + 1) / (n_examples[1] + 2), 1 / (n_examples[0] + 2)
    )
    features = np.stack((log_ratios / scale, np.ones(len(log_ratios))), axis=1)

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    coefficients, step = np.array([0.0, prior_log_odds]), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + 1e-12 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (weights * (targets - probabilities))
        )
        while np.abs(step).max() > 1e-8 and compute_loss(
            coefficients + step
        ) >= compute_loss(coefficients):
            step /= 2
        coefficients += step
    return (
        (float(coefficients[0] / scale), float(coefficients[1]))
        if coefficients[0] > 0
        else (0.0, prior_log_odds)
    )
