"""Score documents by masked pseudo-likelihood: the sum of log P(word | left and right context).

Word frequencies are computed over the whole corpus. Frequent words each get their own token; rarer
words share a token and split its probability in proportion to their counts. Only words seen at most
once fall back to byte-level scoring. Tasks hold a bounded vocabulary of the most frequent words, and
counts for out-of-vocabulary (OOV) words are joined in. The network trains on every document: each task
runs Adam on its own partition, and Spark averages the parameters several times per epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_text_batches,
)
from wakeline.llm.corpus import (
    select_id_and_text,
    collect_most_frequent,
    repartition_if_small,
    checkpoint_to_storage,
)
from wakeline.llm.window_network import WindowNetwork
from wakeline.llm.words import WHITE_SPACE, Words, split_words
from wakeline.operators.joins import lookup

_END_OF_WORD = ord(" ")
_SCORES_DDL = "doc_id long, n_words long, pseudo_log_likelihood double"
_OOV_DDL = "unlisted array<struct<key: long, times: long, log_share: double>>"


@dataclass(frozen=True)
class MaskedModel:
    """A network and its vocabulary. The last entry of ``tokens`` and ``log_shares`` is for OOV words.

    ``log_spelling`` holds the log-probability of each byte within a word; a space marks the end of the word.
    ``rare_words`` holds the ``key`` and ``counted_log_share`` of OOV words seen at least twice, or is None if
    there are none. These share the last token with byte-fallback words, whose portion is ``log_shares[-1]``.
    The table is backed by scratch storage; see ``scratch.scratch_folder`` for its lifetime.
    """

    network: WindowNetwork
    parameters: np.ndarray
    words: pd.Index
    tokens: np.ndarray
    log_shares: np.ndarray
    log_spelling: np.ndarray
    rare_words: DataFrame | None = None


def train_masked_model(
    documents: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    max_words: int = 1 << 18,
    epochs: int = 1,
    syncs_per_epoch: int = 3,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> MaskedModel:
    """Train a masked language model on the entire ``text`` column.

    Counts are retained for every word that occurs at least twice. The vocabulary is capped at ``max_words``
    to bound task memory, and the remaining counts stay in a table. Duplicate rows are counted each time.
    If the input has no words, the network stays untrained. The result depends slightly on input
    partitioning.
    """
    texts = documents.select(F.col("text").cast("string"))
    model, rare_words = _build_frequency_model(
        repartition_if_small(texts), network, max_words, seed
    )
    shard_id = F.pmod(F.xxhash64("text"), F.lit(syncs_per_epoch))
    n_steps = epochs * syncs_per_epoch
    for step in range(n_steps):
        train = partial(
            _train_partition, model, learning_rate * (1 - step / n_steps), seed + step
        )
        shard = repartition_if_small(texts.where(shard_id == step % syncs_per_epoch))
        local_params = shard.mapInArrow(train, "n_words long, parameters array<float>")
        by_index = local_params.select(
            "n_words", F.posexplode("parameters").alias("place", "value")
        ).groupBy("place")
        mean_params = (
            by_index.agg(F.expr("sum(double(value) * n_words) / sum(n_words) AS value"))
            .toArrow()
            .sort_by("place")
        )
        if len(mean_params):
            model = replace(
                model, parameters=mean_params["value"].to_numpy().astype(np.float32)
            )
    return replace(model, rare_words=rare_words)


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``pseudo_log_likelihood`` (in nats) and ``pseudo_perplexity`` for each row.

    Text is split on ASCII whitespace, A-Z are lowercased, and every word is scored regardless of text
    length. A text that is null or has no words gets a log-likelihood of 0 and a null perplexity. Duplicate
    rows and null ids are preserved, identical texts get the same score up to rounding, other columns are
    ignored, and empty input returns no rows.
    """
    texts = repartition_if_small(select_id_and_text(documents))
    if model.rare_words is None:
        scored = texts.mapInArrow(partial(_score_batches, model, False), _SCORES_DDL)
    else:
        scored = _score_with_rare_words(texts, model)
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("pseudo_log_likelihood", "n_words"))
    )


def _score_with_rare_words(texts: DataFrame, model: MaskedModel) -> DataFrame:
    """Score all OOV words with the byte fallback, then substitute count-based probabilities where available."""
    base_scores = texts.mapInArrow(
        partial(_score_batches, replace(model, rare_words=None), True),
        f"{_SCORES_DDL}, {_OOV_DDL}",
    )
    # Ids may be null or duplicated, so add a surrogate key and checkpoint to keep it stable.
    base_scores = checkpoint_to_storage(
        base_scores.withColumn("row", F.monotonically_increasing_id())
    )
    oov_words = base_scores.select("row", F.inline("unlisted"))
    matched_words = lookup(
        oov_words, model.rare_words.hint("shuffle_hash"), ["key"], "inner"
    )
    adjustments = matched_words.groupBy("row").agg(
        F.expr("sum(times * (counted_log_share - log_share)) AS gain")
    )
    scored = base_scores.drop("unlisted").join(
        adjustments.hint("shuffle_hash"), "row", "left"
    )
    return scored.selectExpr(
        "doc_id",
        "n_words",
        "pseudo_log_likelihood + coalesce(gain, 0) AS pseudo_log_likelihood",
    )


def _build_frequency_model(
    texts: DataFrame, network: WindowNetwork, max_words: int, seed: int
) -> tuple[MaskedModel, DataFrame | None]:
    """Return the untrained model to send to tasks and, separately, its rare-word table (if any)."""
    frequencies = texts.mapInArrow(
        _count_words_and_bytes, "is_word boolean, key long, n long"
    )
    frequencies = checkpoint_to_storage(
        frequencies.groupBy("is_word", "key").agg(F.sum("n").alias("n"))
    )
    seen_bytes = frequencies.where("NOT is_word").toArrow()
    byte_counts = (
        np.bincount(seen_bytes["key"].to_numpy(), seen_bytes["n"].to_numpy(), 256) + 1
    )
    vocabulary = collect_most_frequent(
        frequencies.where("is_word"), "n", max_words, min_count=2
    )
    vocabulary = vocabulary.sort_by([("n", "descending"), ("key", "ascending")])
    counts = vocabulary["n"].to_numpy()
    rare_words = frequencies.where("is_word AND n >= 2")
    if len(counts):
        rare_words = rare_words.where(F.col("n") < int(counts[-1]))
    n_rare = rare_words.agg(F.sum("n")).first()[0] or 0

    tokens = np.append(
        _assign_tokens_by_frequency(counts, network.n_tokens - 1), network.n_tokens - 1
    )
    counts = np.append(counts, byte_counts[_END_OF_WORD] - counts.sum())
    token_counts = np.bincount(tokens, counts, network.n_tokens)
    counts[-1] -= n_rare
    model = MaskedModel(
        network,
        parameters=network.initial_parameters(token_counts, seed),
        words=pd.Index(vocabulary["key"].to_numpy().view(np.uint64)),
        tokens=tokens,
        log_shares=np.log(counts / token_counts[tokens]),
        log_spelling=np.log(byte_counts / byte_counts.sum()),
    )
    log_share = F.log(F.col("n") / float(token_counts[-1])).alias("counted_log_share")
    return model, rare_words.select("key", log_share) if n_rare else None


def _assign_tokens_by_frequency(counts: np.ndarray, n_tokens: int) -> np.ndarray:
    """Assign token ids to words, given their counts in descending order.

    If words outnumber tokens, half the tokens go to the most frequent words, one each. The remaining
    words are grouped into buckets of roughly equal total frequency.
    """
    if len(counts) <= n_tokens:
        return np.arange(len(counts))
    n_dedicated = n_tokens // 2
    tail_counts = counts[n_dedicated:]
    buckets = (
        (np.cumsum(tail_counts) - tail_counts)
        / tail_counts.sum()
        * (n_tokens - n_dedicated)
    )
    return np.concatenate(
        (np.arange(n_dedicated), n_dedicated + buckets.astype(np.int64))
    )


def _count_words_and_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 2 * BATCH_BYTES):
        words = split_words(batch["text"])
        hashes, word_counts = np.unique(words.hashes.view(np.int64), return_counts=True)
        byte_counts = np.bincount(
            np.frombuffer(words.data.translate(None, WHITE_SPACE), np.uint8),
            minlength=256,
        )
        byte_counts[_END_OF_WORD] = len(words.hashes)
        for is_word, keys, counts in (
            (True, hashes, word_counts),
            (False, np.arange(256), byte_counts),
        ):
            yield pa.record_batch(
                {"is_word": np.full(len(keys), is_word), "key": keys, "n": counts}
            )


def _train_partition(
    model: MaskedModel,
    learning_rate: float,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_words = 0

    def iter_token_strips() -> Iterator[np.ndarray]:
        nonlocal n_words
        for batch in split_text_batches(batches):
            words = split_words(batch["text"])
            n_words += len(words.hashes)
            yield model.network.strips(
                model.tokens[model.words.get_indexer(words.hashes)], words.counts
            )[0]

    parameters = model.network.trained(
        model.parameters, iter_token_strips(), learning_rate, seed
    )
    if n_words:
        yield pa.record_batch({"n_words": [n_words], "parameters": [parameters]})


def _score_batches(
    model: MaskedModel, emit_oov: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = split_words(batch["text"])
        rows = np.repeat(np.arange(len(batch)), words.counts)
        vocab_indices = model.words.get_indexer(words.hashes)
        log_shares = model.log_shares[vocab_indices]
        is_oov = vocab_indices < 0
        log_shares[is_oov] += _compute_spelling_log_probs(
            words, is_oov, model.log_spelling
        )
        scores = (
            model.network.log_probabilities(
                model.parameters, model.tokens[vocab_indices], words.counts
            )
            + log_shares
        )
        totals = np.bincount(rows, scores, len(batch)).astype(np.float64)
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "pseudo_log_likelihood": totals,
        }
        if emit_oov:
            columns["unlisted"] = _group_words_by_row(
                len(batch), rows[is_oov], words.hashes[is_oov], log_shares[is_oov]
            )
        yield pa.record_batch(columns)


def _group_words_by_row(
    n_rows: int, rows: np.ndarray, hashes: np.ndarray, log_shares: np.ndarray
) -> pa.ListArray:
    """Return each row's distinct words as structs of hash, occurrence count and the log share used in scoring."""
    order = np.lexsort((hashes, rows))
    starts, counts = find_runs(rows[order], hashes[order])
    first_indices = order[starts]
    fields = [hashes[first_indices].view(np.int64), counts, log_shares[first_indices]]
    distinct_words = pa.StructArray.from_arrays(fields, ["key", "times", "log_share"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows[first_indices], minlength=n_rows)),
        distinct_words,
    )


def _compute_spelling_log_probs(
    words: Words, mask: np.ndarray, byte_log_probs: np.ndarray
) -> np.ndarray:
    starts = words.starts[mask]
    lengths = (words.ends - words.starts)[mask]
    byte_scores = byte_log_probs[
        np.frombuffer(words.data, np.uint8)[concat_ranges(starts, lengths)]
    ]
    return (
        np.add.reduceat(byte_scores, lengths_to_offsets(lengths)[:-1])
        + byte_log_probs[_END_OF_WORD]
    )
