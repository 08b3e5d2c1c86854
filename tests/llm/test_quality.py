import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import collect_by_id, documents, generate_text, words
from wakeline.llm import corpus
from wakeline.llm.quality import QualityRules, evaluate_quality
from wakeline.llm.robust_covariance import fit_estimates
from wakeline.llm.text_statistics import compute_text_statistics


def brute_force(text: str | None) -> tuple:
    data = (text or "").encode()
    doc_words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(doc_words[i : i + 5]) for i in range(len(doc_words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(byte in b"#*$%&|<>" for byte in data)
    return (
        len(doc_words),
        len(b"".join(doc_words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \n \n",
        "a\u00a0b 😀",
        "a a a a a",
        "a a a a a a",
        "x\nx\r\nx",
        f"{generate_text(1, 30_000)}\n" * 3,
    ]
    texts += [
        "".join(rng.choices(["a ", "B ", "\n", "#<\t"], [5, 5, 2, 1], k=60))
        for _ in range(60)
    ]
    stats_df = documents(spark, dict(enumerate(texts))).select(
        "doc_id", compute_text_statistics(F.col("text")).alias("s")
    )
    stats = [row.s for _, row in sorted(collect_by_id(stats_df).items())]
    counts = [
        (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words)
        for s in stats
    ]
    assert counts == list(map(brute_force, texts))


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(5)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    clean = rng.multivariate_normal([10, -3], covariance, 4000)
    mixed = np.concatenate((clean, rng.normal([8, 1], 0.3, (1000, 2))))
    rows = (
        [("clean", x) for x in clean.tolist()]
        + [("mixed", x) for x in mixed.tolist()]
        + [("one", [1.0, 2.0])]
    )
    fits = collect_by_id(
        fit_estimates(
            spark.createDataFrame(rows, "group string, x array<double>"), [1e-3, 1e-3]
        ),
        "group",
    )

    def get_fitted_covariance(group):
        return np.linalg.inv(np.reshape(fits[group].estimate.precision, (2, 2)))

    assert get_fitted_covariance("clean") == pytest.approx(covariance, rel=0.12)
    assert fits["mixed"].estimate.centre == pytest.approx([10, -3], abs=0.1)
    assert get_fitted_covariance("mixed") / get_fitted_covariance("mixed")[
        1, 1
    ] == pytest.approx(covariance, rel=0.1)
    assert fits["one"].estimate.centre == [1.0, 2.0]


def test_evaluates_quality_by_peer_group_without_python_udfs(spark, monkeypatch):
    def generate_symbol_heavy_text(seed: int) -> str:
        return " ".join(f"{word}#*" for word in words(seed, 100))

    valid_rows = [(n, generate_text(n, 60 + n), "en", "web") for n in range(40)]
    valid_rows += [
        (100 + n, generate_symbol_heavy_text(n), "en", "code") for n in range(40)
    ]
    valid_rows += [(200 + n, generate_text(n, 80), None, None) for n in range(120)]
    valid_rows += [
        (400, generate_text(400, 90), None, "rare"),
        (401, generate_text(401, 90), "xx", "web"),
    ]
    valid_rows += [(None, generate_text(1, 90), "en", "web")]
    invalid_rows = [
        (500, generate_text(2, 100).upper(), "en", "web"),
        (501, generate_text(3, 100), "en", "code"),
    ]
    invalid_rows += [
        (502, None, "en", "web"),
        (503, generate_text(4, 9), "en", "web"),
        (504, f"{generate_text(5, 30)} " * 2, "en", "web"),
    ]
    duplicate_outliers = [(505, generate_symbol_heavy_text(6), "en", "web")] * 100

    captured_dfs, materialize = [], corpus.materialize
    monkeypatch.setattr(
        corpus, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    input_df = spark.createDataFrame(
        valid_rows + invalid_rows + duplicate_outliers,
        "doc_id long, text string, lang string, source string",
    )
    result_df = evaluate_quality(
        materialize(input_df.withColumn("kept", F.lit(7))), QualityRules(min_peers=20)
    )
    actual = Counter((row.doc_id, row.kept) for row in result_df.collect())
    assert actual == Counter(
        [(row[0], True) for row in valid_rows]
        + [(row[0], False) for row in invalid_rows + duplicate_outliers]
    )
    physical_plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString()
        for df in (*captured_dfs, result_df)
    )
    assert not any(
        name in physical_plans for name in ("Python", "Pandas", "Arrow", "RDD")
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_corpus_with_no_valid_documents(spark, texts):
    assert [
        row.kept for row in evaluate_quality(documents(spark, texts)).collect()
    ] == [False] * len(texts)
