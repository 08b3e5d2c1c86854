"""Tests for toxicity scoring. All texts and insults are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.texts import collect_by_id, documents, words
from wakeline.llm.kneser_ney import TOKEN_BITS
from wakeline.llm.toxicity import score_toxicity, train_toxicity_model

VOCABULARY = words(0, 300)


def text(seed: int, insult: str | None, n_words: int = 120) -> str:
    tokens = random.Random(seed).choices([*VOCABULARY, *["get", "lost"] * 3], k=n_words)
    tokens = [
        word
        for word, next_word in zip(tokens, tokens[1:])
        if (word, next_word) != ("get", "lost")
    ]
    if insult:
        tokens[::30] = [insult] * len(tokens[::30])
    return " ".join(tokens)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    insults = {n: {0: "blockhead", 1: "get lost"}.get(n % 10) for n in range(600)}
    texts = [(n, text(n, insult)) for n, insult in insults.items()] + [
        (900, None),
        (901, ""),
        (None, "x"),
    ]
    label_rows = [(n, int(bool(insult))) for n, insult in insults.items()] + [
        (900, 1),
        (901, 0),
        (5, None),
        (None, 1),
    ]
    return train_toxicity_model(
        documents(spark, texts * 2),
        labels(spark, label_rows * 2),
        max_examples_per_class=400,
    )


def test_classifies_held_out_texts_by_words_phrases_and_unseen_inflections(
    spark, model
):
    insults = {
        n: {0: "BLOCKHEAD!", 1: "get lost", 2: "blockish"}.get(n % 6)
        for n in range(1000, 1120)
    }
    texts = {n: text(n, insult) for n, insult in insults.items()}
    scores = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert {n: row.score >= 0.3 for n, row in scores.items()} == {
        n: bool(insult) for n, insult in insults.items()
    }


def test_probabilities_of_both_models_sum_to_one_for_any_context(model):
    seen_tokens = model.models.levels[0].ngrams.to_numpy()
    unseen_token = seen_tokens.max() + 1
    for context in (*seen_tokens[:40], unseen_token):
        probabilities = np.exp(
            model.models.log_probabilities(
                context << TOKEN_BITS | np.append(seen_tokens, unseen_token)
            )
        )
        assert probabilities @ np.append(
            np.ones(len(seen_tokens)), 2**TOKEN_BITS - len(seen_tokens)
        ) == pytest.approx([1, 1], abs=1e-4)


def test_scoring_handles_edge_cases_and_has_no_length_bias(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, text(1, None, 90_000)),
        (5, text(1, "blockhead", 90_000)),
        (None, "hi"),
    ]
    scores = collect_by_id(score_toxicity(documents(spark, rows), model))
    assert [scores[n].score for n in (1, 2, 3)] == [0, 0, 0]
    assert scores[4].score < 0.3 < scores[5].score <= 1
    assert score_toxicity(documents(spark, rows[:3] * 2), model).count() == 6
    assert score_toxicity(documents(spark, {}), model).count() == 0


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)]])
def test_scores_are_equal_and_low_without_toxic_training_examples(spark, known):
    docs_df = documents(spark, {1: text(1, None), 2: text(2, "blockhead")})
    (score,) = {
        row.score
        for row in score_toxicity(
            docs_df, train_toxicity_model(docs_df, labels(spark, known))
        ).collect()
    }
    assert 0 < score < 0.3
