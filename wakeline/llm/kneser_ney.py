"""Interpolated Kneser-Ney bigram models for toxic and non-toxic text, with shared backoff counts.

For a class c, a context h and a token w::

    P_c(w | h) = (lift_c(hw) * max(count(hw) - D, 0) + lift_c(h) * backoff_mass(h) * P_c(w | no h)) / total_c(h)

``count`` is pooled over both classes: the occurrence count for a bigram, or the continuation count
(distinct preceding tokens) for a unigram. ``backoff_mass`` is the mass freed by discounting and pruning.
``lift`` is the class's share of the n-gram divided by its share of all text. An n-gram in too few
documents for a reliable estimate falls back to the share implied by its tokens. Rare n-grams therefore
rely on the shared counts, and the two models differ only where there is evidence.

Long words are split into stem and suffix tokens, so unseen inflections of a known word are
recognised. Counting runs in Spark, and only n-grams kept by the size-limited model are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.numeric import sum_columns
from wakeline.llm.arrays import find_runs, split_text_batches
from wakeline.llm.corpus import collect_most_frequent, checkpoint_to_storage
from wakeline.llm.words import NOT_ALPHANUMERIC, split_words

# Token hash width in bits. Token 0 also marks the start and end of a text.
TOKEN_BITS = 31

_STEM_BYTES = 5
_DISCOUNT = 0.75
# Prior log-odds against an n-gram's class distribution differing from the one implied by its tokens.
_PRIOR_STRENGTH = 7.0
_MIN_SHARE = 1e-4


@dataclass(frozen=True)
class _NgramLevel:
    """Parameters for n-grams of one order. The arrays have one row per class, non-toxic first."""

    ngrams: pd.Index
    log_probabilities: np.ndarray
    contexts: pd.Index
    # Padded with a final column of zeros for unknown contexts.
    log_backoffs: np.ndarray


@dataclass(frozen=True)
class ClassModels:
    """The non-toxic and toxic models. Each n-gram is packed into an integer, with its last token in the lowest bits."""

    levels: tuple[_NgramLevel, ...]

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return log P(last token | context) for each n-gram, with one row per class, non-toxic first."""
        if not self.levels:
            return np.full((2, len(ngrams)), -TOKEN_BITS * np.log(2), np.float32)
        *lower_levels, level = self.levels
        positions = level.ngrams.get_indexer(ngrams)
        result = np.take(level.log_probabilities, positions, axis=1)
        missing = np.flatnonzero(positions < 0)
        backoffs = level.log_backoffs[
            :, level.contexts.get_indexer(ngrams[missing] >> TOKEN_BITS)
        ]
        suffixes = _ngram_suffix(ngrams[missing], len(lower_levels))
        result[:, missing] = backoffs + ClassModels(
            tuple(lower_levels)
        ).log_probabilities(suffixes)
        return result

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-token log-likelihood under both models, or NaN if it has no words."""
        rows, bigrams = _extract_bigrams(texts)
        lengths = np.bincount(rows, minlength=len(texts))
        totals = np.stack(
            [
                np.bincount(rows, log_probs, len(texts))
                for log_probs in self.log_probabilities(bigrams)
            ]
        )
        return totals / np.where(lengths > 0, lengths, np.nan)


def fit_class_models(examples: DataFrame, max_ngrams: int) -> ClassModels:
    """Fit both models on ``text`` and boolean ``toxic``, keeping the n-grams with the highest document frequency."""
    schema = "length int, ngram long, n long, n_toxic long, docs long, toxic_docs long"
    ngram_counts = examples.select("text", "toxic").mapInArrow(_count_ngrams, schema)
    ngram_counts = checkpoint_to_storage(
        ngram_counts.groupBy("length", "ngram").agg(
            *sum_columns(*ngram_counts.columns[2:])
        )
    )

    bigrams = ngram_counts.where("length = 2")
    last_tokens = bigrams.select(
        F.lit(1).alias("length"), (F.col("ngram") % (1 << TOKEN_BITS)).alias("ngram")
    )
    continuation_counts = last_tokens.groupBy("length", "ngram").count()
    candidates = ngram_counts.where("docs > 1").join(
        continuation_counts, ["length", "ngram"], "left"
    )
    top_ngrams = collect_most_frequent(
        checkpoint_to_storage(candidates.withColumn("count", F.coalesce("count", "n"))),
        "docs",
        max_ngrams,
        2,
    )
    return _estimate_models(top_ngrams.sort_by("ngram").to_pandas(), bigrams.count())


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bigram for every token, including an end marker for each text that has tokens."""
    words = split_words(texts, NOT_ALPHANUMERIC, _STEM_BYTES)
    has_words = words.counts > 0
    tokens = np.insert(
        _ngram_suffix(words.hashes.view(np.int64), 1), words.offsets[1:][has_words], 0
    )
    return (
        np.repeat(np.arange(len(texts)), words.counts + has_words),
        np.roll(tokens, 1) << TOKEN_BITS | tokens,
    )


def _ngram_suffix(ngrams: np.ndarray, n_tokens: int) -> np.ndarray:
    return ngrams & ((1 << TOKEN_BITS * n_tokens) - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count occurrences and documents per bigram and unigram. The empty n-gram holds the totals."""
    for batch in split_text_batches(batches):
        rows, bigrams = _extract_bigrams(batch["text"])
        is_toxic = pc.cast(batch["toxic"], pa.int64()).to_numpy()
        for length in range(3):
            order = np.argsort(_ngram_suffix(bigrams, length), kind="stable")
            ngrams = _ngram_suffix(bigrams[order], length)
            doc_indices = rows[order]
            doc_run_starts, counts = find_runs(ngrams, doc_indices)
            run_is_toxic = is_toxic[doc_indices[doc_run_starts]]
            starts, n_docs = find_runs(ngrams[doc_run_starts])
            yield pa.record_batch(
                {
                    "length": np.full(len(starts), length, np.int32),
                    "ngram": ngrams[doc_run_starts[starts]],
                    "n": np.add.reduceat(counts, starts),
                    "n_toxic": np.add.reduceat(counts * run_is_toxic, starts),
                    "docs": n_docs,
                    "toxic_docs": np.add.reduceat(run_is_toxic, starts),
                }
            )


def _estimate_models(ngram_counts: pd.DataFrame, n_bigrams: int) -> ClassModels:
    models = ClassModels(())
    lower_counts = ngram_counts[ngram_counts.length == 0]
    base_rates = shares = _compute_toxic_shares(lower_counts)

    def compute_lifts(toxic_shares: np.ndarray) -> np.ndarray:
        return np.stack(
            (
                (1 - toxic_shares[0]) / (1 - base_rates[0]),
                toxic_shares[0] / base_rates[0],
            )
        )

    for length in (1, 2):
        level_counts = ngram_counts[ngram_counts.length == length]
        ngrams = level_counts.ngram.to_numpy()
        suffixes = _ngram_suffix(ngrams, length - 1)
        contexts = np.searchsorted(lower_counts.ngram, ngrams >> TOKEN_BITS)
        starts, sizes = find_runs(contexts)
        discounted = level_counts["count"].to_numpy(float) - _DISCOUNT
        # Each token occurrence is the context of one bigram, and each distinct bigram is one continuation.
        context_counts = (
            lower_counts.n.to_numpy()[contexts[starts]] if length == 2 else n_bigrams
        )
        backoff_masses = compute_lifts(shares[:, contexts[starts]]) * (
            context_counts - np.add.reduceat(discounted, starts)
        )

        odds = (
            _odds(shares[:, contexts])
            * _odds(shares[:, np.searchsorted(lower_counts.ngram, suffixes)])
            / _odds(base_rates)
        )
        shares = _compute_smoothed_shares(
            level_counts, implied=(odds / (1 + odds)).clip(_MIN_SHARE, 1 - _MIN_SHARE)
        )
        masses = compute_lifts(shares) * discounted
        totals = backoff_masses + np.add.reduceat(masses, starts, axis=1)
        masses += np.repeat(backoff_masses, sizes, axis=1) * np.exp(
            models.log_probabilities(suffixes)
        )
        level = _NgramLevel(
            pd.Index(ngrams),
            _padded_logs(masses / np.repeat(totals, sizes, axis=1)),
            pd.Index(ngrams[starts] >> TOKEN_BITS),
            _padded_logs(backoff_masses / totals),
        )
        models = ClassModels((*models.levels, level))
        lower_counts = level_counts
    return models


def _odds(shares: np.ndarray) -> np.ndarray:
    return shares / (1 - shares)


def _padded_logs(values: np.ndarray) -> np.ndarray:
    return np.pad(np.log(values), ((0, 0), (0, 1))).astype(np.float32)


def _compute_toxic_shares(ngram_counts: pd.DataFrame) -> np.ndarray:
    """Return each n-gram's toxic share of occurrences (row 0) and of documents (row 1)."""
    return np.stack(
        (
            ngram_counts.n_toxic / ngram_counts.n,
            ngram_counts.toxic_docs / ngram_counts.docs,
        )
    ).clip(_MIN_SHARE, 1 - _MIN_SHARE)


def _compute_smoothed_shares(
    ngram_counts: pd.DataFrame, implied: np.ndarray
) -> np.ndarray:
    """Interpolate between the implied and observed toxic shares, weighted by document-level evidence.

    The weight uses document counts rather than occurrences, so one text repeating a word can't inflate it.
    """
    observed = _compute_toxic_shares(ngram_counts)
    doc_share = observed[1]
    expected_share = implied[1]
    kl_divergence = doc_share * np.log(doc_share / expected_share) + (
        1 - doc_share
    ) * np.log((1 - doc_share) / (1 - expected_share))
    weight = 1 / (
        1 + np.exp(_PRIOR_STRENGTH - ngram_counts.docs.to_numpy() * kl_divergence)
    )
    return weight * observed + (1 - weight) * implied
