import random
from fractions import Fraction

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.texts import documents, apply_word_edits, generate_text, split, words
from wakeline.llm import jaccard_join
from wakeline.llm.components import connected_components
from wakeline.llm.jaccard_join import (
    choose_adaptive_prefix,
    drop_near_duplicates,
    find_similarity_components,
)


def label_components(adjacency: dict) -> dict:
    labels = {}
    for root in sorted(adjacency):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = root
                frontier += adjacency[node]
    return labels


def brute_force_components(
    texts: dict, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        doc_words = split(text)
        shingles[doc_id] = {
            tuple(doc_words[i : i + shingle_size])
            for i in range(max(len(doc_words) - shingle_size + 1, 1))
        } - {()}
    adjacency = {
        id_a: [
            id_b
            for id_b, b in shingles.items()
            if id_b != id_a and a and len(a & b) >= threshold * len(a | b)
        ]
        for id_a, a in shingles.items()
    }
    labels = label_components(adjacency)
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], len(adjacency[doc_id]))
        for doc_id in sorted(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_words = words(1, 120)
    sliding_words = words(2, 400)
    long_doc = words(3, 60_000)
    corpus = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one  two\t",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    corpus += [generate_text(4, 50)] * 30 + [
        " ".join(long_doc),
        " ".join(apply_word_edits(long_doc, 90)),
    ]
    corpus += [" ".join(sliding_words[i : i + 100]) for i in range(0, 300, 7)]
    corpus += [f"{generate_text(5, 100)} serial{n}" for n in range(10)] + [
        f"{generate_text(6, 40)} {generate_text(n, 5)}" for n in range(7, 12)
    ]
    corpus += [
        " ".join(
            word if rng.random() > 0.015 else rng.choice("xy") for word in base_words
        )
        for _ in range(80)
    ]
    corpus += [" ".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(80)]
    rng.shuffle(corpus)
    return {3 * i - 40: text for i, text in enumerate(corpus)}


def test_link_counts_and_components_match_brute_force(spark, texts):
    assert collect_sorted_rows(
        find_similarity_components(documents(spark, texts))
    ) == brute_force_components(texts, 5, Fraction(4, 5))


def test_small_blocks_short_posting_lists_and_salted_joins_match_brute_force(
    spark_at_scale, texts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_LIST", 5)
    result_df = find_similarity_components(
        documents(spark_at_scale, texts), 4, 0.85, block_classes=4
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        texts, 4, Fraction(17, 20)
    )


def test_components_are_exact_without_link_counting(spark, texts):
    result_df = find_similarity_components(
        documents(spark, texts), block_classes=4, count_links=False
    )
    assert collect_sorted_rows(result_df) == [
        row[:3] for row in brute_force_components(texts, 5, Fraction(4, 5))
    ]


def test_near_duplicate_cluster_probe_count_is_linear_without_link_counting(
    spark, monkeypatch
):
    original_verify = jaccard_join._verified_links
    probe_counts = []

    def verify_spy(build_df, probe_df, threshold):
        probe_counts.append(probe_df.count())
        return original_verify(build_df, probe_df, threshold)

    monkeypatch.setattr(jaccard_join, "_verified_links", verify_spy)
    near_duplicates = {
        n: f"head{n // 20} {generate_text(1, 150)} tail{n % 20}" for n in range(400)
    }
    result_df = find_similarity_components(
        documents(spark, near_duplicates), block_classes=20, count_links=False
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (n, 0) for n in near_duplicates
    ]
    assert sum(probe_counts) < len(near_duplicates)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_document_per_cluster(
    spark,
):
    base_words = words(1, 14)
    rows = [
        (2, " ".join(base_words)),
        (1, " ".join(base_words[:12])),
        (3, " ".join(base_words[3:])),
        (4, None),
        (4, None),
        (None, "lost"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (3,), (4,)]


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(documents(spark, {})).count() == 0


def test_adaptive_prefix_extends_only_over_rare_shingles():
    assert choose_adaptive_prefix(
        np.array([2] * 21 + [10_000] * 79), min_overlap=80
    ) == (21, 1)
    assert choose_adaptive_prefix(
        np.array([2] * 24 + [10_000] * 76), min_overlap=80
    ) == (24, 4)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(40)] + [(999, n) for n in range(100, 200)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    nodes = {node for edge in edges for node in edge}
    labels = label_components(
        {node: [sum(edge) - node for edge in edges if node in edge] for node in nodes}
    )
    result_df = connected_components(
        spark.createDataFrame([*edges, (5, None)], "a long, b long")
    )
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )
