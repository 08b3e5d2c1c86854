import math
import random

import numpy as np
import pytest

from tests.llm.texts import collect_by_id, documents, words
from wakeline.llm.pseudo_likelihood import score_documents, train_masked_model
from wakeline.llm.window_network import WindowNetwork

TINY_NETWORK = WindowNetwork(radius=2, side=3, embedding_size=3, hidden_size=5)
TOKENS = np.array([0, 4, 8, 2, 2, 7, 1, 5, 3])
COUNTS = np.array([6, 0, 3])
VOCABULARY = sorted(set(words(0, 60)))


@pytest.fixture
def parameters():
    return np.random.default_rng(0).normal(
        0, 0.5, len(TINY_NETWORK.initial_parameters(np.ones(9), 0))
    )


def generate_markov_words(seed: int, count: int) -> list[str]:
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    indices = [seed % len(VOCABULARY)]
    while len(indices) < count:
        indices.append((indices[-1] + rng.choice((1, 7, 20))) % len(VOCABULARY))
    return [VOCABULARY[i] for i in indices]


def test_gradient_matches_finite_differences(parameters):
    def loss(weights):
        return -TINY_NETWORK.log_probabilities(weights, TOKENS, COUNTS).mean()

    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert TINY_NETWORK.gradient(
        parameters, TINY_NETWORK.strips(TOKENS, COUNTS)[0]
    ) == pytest.approx(expected, abs=1e-6)


def test_masked_token_prediction_uses_bidirectional_context_within_document(parameters):
    def target_log_prob(position: int, replacement: int) -> float:
        return TINY_NETWORK.log_probabilities(
            parameters, np.where(np.arange(9) == position, replacement, TOKENS), COUNTS
        )[4]

    assert sum(
        math.exp(target_log_prob(4, token)) for token in range(9)
    ) == pytest.approx(1)
    assert [
        i for i in range(9) if target_log_prob(i, 6) != target_log_prob(4, TOKENS[4])
    ] == [2, 3, 4, 5]


def test_held_out_text_has_lower_perplexity_than_shuffled_and_edge_cases_are_scored(
    spark,
):
    train_texts = {n: " ".join(generate_markov_words(n, 2000)) for n in range(200)} | {
        -1: None
    }
    model = train_masked_model(documents(spark, train_texts))
    held_out = generate_markov_words(999, 500)
    shuffled = random.Random(1).sample(held_out, 500)
    texts = {
        1: held_out,
        2: shuffled,
        3: words(5, 500),
        4: [],
        5: generate_markov_words(7, 100_000),
        None: held_out,
    }
    rows = [(doc_id, " ".join(doc_words)) for doc_id, doc_words in texts.items()]
    scores = collect_by_id(score_documents(documents(spark, [*rows, (6, None)]), model))

    assert scores[1].pseudo_perplexity < len(VOCABULARY) / 5
    assert len(VOCABULARY) < scores[2].pseudo_perplexity < scores[3].pseudo_perplexity
    assert scores[None].pseudo_log_likelihood == pytest.approx(
        scores[1].pseudo_log_likelihood, rel=1e-5
    )
    assert scores[5].n_words == 100_000
    assert scores[4][1:] == scores[6][1:] == (0, 0.0, None)
    assert score_documents(documents(spark, rows[:1] * 2), model).count() == 2


@pytest.mark.parametrize("max_words", [0, 1])
def test_preserves_counts_of_repeated_words_beyond_vocabulary_limit(spark, max_words):
    counts = {"the": 20, "harbour": 6, "lighthouse": 2, "quay": 1}
    train_df = documents(
        spark, {1: " ".join(word for word, n in counts.items() for _ in range(n))}
    )
    rows = [
        *enumerate(counts),
        (7, "Harbour unseen harbour the"),
        (7, "lighthouse"),
        (None, "harbour"),
        (8, None),
    ]

    def train_and_score(**train_kwargs):
        model = train_masked_model(train_df, epochs=0, **train_kwargs)
        scored = (
            score_documents(documents(spark, rows + rows[-2:]), model)
            .orderBy("doc_id", "n_words")
            .collect()
        )
        return [row[:2] for row in scored], [
            row.pseudo_log_likelihood for row in scored
        ]

    (keys, scores), (expected_keys, expected_scores) = (
        train_and_score(max_words=max_words),
        train_and_score(),
    )
    assert keys == expected_keys and scores == pytest.approx(expected_scores, rel=1e-5)
    assert scores[keys.index((2, 1))] == pytest.approx(
        math.log(2 / (sum(counts.values()) + 1)), rel=1e-5
    )


def test_empty_corpus_returns_untrained_model(spark):
    model = train_masked_model(documents(spark, {}))
    assert score_documents(documents(spark, {}), model).count() == 0
    assert (
        -math.inf
        < score_documents(documents(spark, {1: "new"}), model)
        .first()
        .pseudo_log_likelihood
        < 0
    )
