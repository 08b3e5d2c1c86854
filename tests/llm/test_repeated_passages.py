import random
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    collect_by_id,
    documents,
    apply_word_edits,
    generate_text,
    split,
    words,
)
from wakeline.llm.chaining import (
    _GAP_COST,
    _MAX_GAP_EDITS,
    _OVERLAP,
    Match,
    _edit_distance,
    _waves,
    align,
    compute_chain_scores,
    drop_redundant_anchors,
)
from wakeline.llm.repeated_passages import (
    PassageRules,
    remove_repeated_passages,
    build_passage_report,
)

PASSAGE = words(1, 90)
OTHER = words(2, 70)
LONG = words(3, 40_000)


def join_words(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


@pytest.fixture(scope="module")
def report(spark):
    boilerplate = words(4, 60)
    texts = {
        1: join_words(words(10, 300), PASSAGE, words(11, 40), OTHER),
        2: join_words(words(12, 20), PASSAGE, words(13, 20)).replace("a", "A"),
        3: join_words(words(14, 20), apply_word_edits(PASSAGE, 15), words(15, 20)),
        4: join_words(words(16, 20), PASSAGE[:49], words(17, 20)),
        5: join_words(words(18, 20), PASSAGE[:50], words(19, 20)),
        6: join_words(OTHER, words(20, 5), PASSAGE),
        7: join_words(PASSAGE, words(21, 40), OTHER),
        8: join_words(words(22, 80), words(22, 80)),
        9: None,
        10: "",
        11: join_words(LONG),
        12: join_words(words(23, 9), apply_word_edits(LONG, 40)),
        13: "spam " * 500,
        14: "spam " * 200,
        100: join_words(boilerplate),
        101: join_words(words(24, 9), boilerplate),
    }
    texts |= {
        20 + start: join_words(boilerplate[start : start + 20])
        for start in range(0, 41, 4)
    }
    texts |= {
        1000 + n: join_words(words(1000 + n, 9), [f"own{n}"], PASSAGE)
        for n in range(200)
    }
    return collect_by_id(build_passage_report(documents(spark, texts)))


def spans(row) -> list[tuple]:
    return [tuple(span) for span in row.spans]


def test_passage_is_kept_only_in_first_document(report):
    assert (spans(report[1]), report[1].shares_passage) == ([], True)
    assert (spans(report[2]), report[2].source_ids, report[2].n_cut_words) == (
        [(20, 110)],
        [1],
        90,
    )
    assert split(report[2].text) == split(join_words(words(12, 20), words(13, 20)))
    assert all(spans(report[1000 + n]) == [(10, 100)] for n in range(200))


def test_edited_passages_are_matched_in_full(report):
    assert spans(report[3]) == [(20, 20 + len(apply_word_edits(PASSAGE, 15)))]
    assert split(report[12].text) == split(generate_text(23, 9))


def test_match_requires_fifty_words_shared_with_another_document(report):
    assert spans(report[5]) == [(20, 70)]
    assert not any(report[doc_id].shares_passage for doc_id in (4, 8, 9, 10, 20))
    assert (report[9].text, report[10].text) == (None, "")


def test_preserves_unique_text_between_passages(report):
    assert spans(report[6]) == [(0, 70), (75, 165)]
    assert spans(report[7]) == [(0, 90), (130, 200)]


def test_detects_passages_of_one_repeated_word_or_boilerplate(report):
    assert spans(report[14]) == [(0, 200)]
    assert (spans(report[101]), report[101].source_ids) == ([(9, 69)], [100])


def test_earlier_excerpts_do_not_mask_exact_or_near_duplicates(spark):
    texts, expected = {}, {}
    for n in range(0, 120, 3):
        passage = words(500 + n, 52)
        duplicate = [*passage[:20], "new", *passage[21:]] if n % 2 else passage
        texts |= {
            n: join_words(passage[:45]),
            n + 1: join_words(passage),
            n + 2: join_words(words(700 + n, 9), duplicate),
        }
        expected[n + 2] = ([(9, 61)], [n + 1])

    # Every seed of this long passage, except those in the middle, first occurs in an earlier excerpt.
    passage = words(900, 2000)
    texts |= {
        1000 + start: join_words(passage[start : start + 40])
        for start in range(0, 2000, 20)
        if not 960 <= start <= 1000
    }
    texts |= {
        4000: join_words(passage),
        4001: join_words(apply_word_edits(passage, 24)),
    }
    expected[4001] = ([(0, len(apply_word_edits(passage, 24)))], [4000])
    actual = collect_by_id(build_passage_report(documents(spark, texts)))
    assert {
        doc_id: (spans(row), row.source_ids)
        for doc_id, row in actual.items()
        if row.spans
    } == expected


@pytest.mark.parametrize("min_words", [50, 9])
def test_exact_duplicate_spans_match_brute_force(spark, min_words):
    rng = random.Random(3)
    shared_words = words(800, 20 * min_words)
    texts = {}
    for n in range(150):
        start, length = rng.randrange(len(shared_words)), min_words + (
            rng.randint(0, 5) if n >= 90 else -1
        )
        texts[n] = (
            [f"before{n}"] * (n % 4)
            + shared_words[start : start + length]
            + [f"after{n}"] * (n % 3)
        )
    actual = collect_by_id(
        build_passage_report(
            documents(spark, {n: join_words(texts[n]) for n in texts}),
            PassageRules(min_words, 1),
        )
    )

    first_doc_by_ngram = {}
    for n, text in texts.items():
        windows = [
            range(start, start + min_words)
            for start in range(len(text) - min_words + 1)
        ]
        repeated = [
            window
            for window in windows
            if first_doc_by_ngram.setdefault(tuple(text[pos] for pos in window), n) < n
        ]
        assert {
            pos for span in spans(actual[n]) for pos in range(*span)
        } == set().union(*repeated)


def test_passage_removal_preserves_schema_and_drops_only_emptied_documents(spark):
    text = join_words(PASSAGE)
    input_df = documents(
        spark,
        [
            (1, text),
            (1, text),
            (2, text),
            (3, f"né\n{text} fin"),
            (4, None),
            (None, text),
        ],
    )
    result_df = remove_repeated_passages(input_df)
    assert result_df.dtypes == input_df.dtypes
    actual = {
        doc_id: (row.text, row.n_chars, row.spans)
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == {
        1: (text, len(text), "extra"),
        3: ("né\n fin", 7, "extra"),
        4: (None, None, "extra"),
    }


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_report_handles_corpus_without_words(spark, texts):
    assert build_passage_report(documents(spark, texts)).count() == len(texts)


@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(0, 300), st.integers(4, 20)),
        min_size=1,
        max_size=25,
    )
)
def test_fenwick_chain_scores_match_quadratic_recurrence(seeds):
    anchors = sorted(
        Match(start, start + n, source_start, source_start + n)
        for start, source_start, n in seeds
    )
    expected = []
    for anchor in anchors:
        gains = [
            score
            - _GAP_COST
            * (anchor.start - previous.end + anchor.source_start - previous.source_end)
            for previous, score in zip(anchors, expected)
            if previous.end - _OVERLAP <= anchor.start
            and previous.source_end - _OVERLAP <= anchor.source_start
        ]
        expected.append(anchor.end - anchor.start + max([0, *gains]))
    assert compute_chain_scores(anchors)[0] == pytest.approx(expected)


@given(st.lists(st.tuples(st.integers(0, 60), st.integers(1, 20))))
def test_dropping_redundant_anchors_preserves_passage_coverage(seeds):
    def get_covered_positions(anchors):
        return {
            pos
            for anchor in anchors
            if anchor.end - anchor.start >= 10
            for pos in range(anchor.start, anchor.end)
        }

    anchors = sorted(Match(start, start + n, 0, n) for start, n in seeds)
    assert get_covered_positions(
        drop_redundant_anchors(anchors, min_words=10)
    ) == get_covered_positions(anchors)


@given(
    st.lists(st.integers(0, 2), max_size=25), st.lists(st.integers(0, 2), max_size=25)
)
def test_gap_edit_distance_matches_capped_levenshtein(text, source):
    row = list(range(len(source) + 1))
    for word in text:
        previous_row, row = row, [row[0] + 1]
        for pos, source_word in enumerate(source):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[pos + 1] + 1,
                    previous_row[pos] + (word != source_word),
                )
            )
    assert _edit_distance(text, source) == min(row[-1], _MAX_GAP_EDITS + 1)


def test_single_anchor_extends_across_edits_in_both_directions():
    text = [*PASSAGE[:10], "new", *PASSAGE[11:70], *PASSAGE[71:]]
    assert list(align([Match(40, 47, 40, 47)], text, PASSAGE, 50, 0.8)) == [
        Match(0, 89, 0, 90, edits=2)
    ]


def test_isolated_short_match_is_rejected_without_trying_edits():
    edit_counts = []

    def spy_on_waves(*args):
        for edits, wave in enumerate(_waves(*args)):
            edit_counts.append(edits)
            yield wave

    text = list(range(200))
    source = [word if 90 <= word < 97 else -1 - word for word in range(200)]
    with patch("wakeline.llm.chaining._waves", spy_on_waves):
        assert list(align([Match(90, 97, 90, 97)], text, source, 50, 0.8)) == []
    assert edit_counts == [0, 0]


@pytest.mark.parametrize("min_identity", [0.3, 0.5, 0.7, 0.75, 0.8, 0.9, 1])
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 2), st.integers(0, 12)), max_size=10
    ),
    st.integers(2, 200),
)
def test_early_termination_does_not_change_alignments(min_identity, steps, n_words):
    rng, text, source = random.Random(n_words), [], []
    for n_inserted, n_deleted, n_shared in steps:
        shared_words = rng.choices(range(n_words), k=n_shared)
        text += rng.choices(range(n_words), k=n_inserted) + shared_words
        source += rng.choices(range(n_words), k=n_deleted) + shared_words
    anchor = Match(len(text), len(text) + 1, len(source), len(source) + 1)
    args = (
        [anchor],
        [*text[::-1], -1, *text],
        [*source[::-1], -1, *source],
        1,
        min_identity,
    )
    with patch("wakeline.llm.chaining._edits_may_pay", return_value=True):
        expected = list(align(*args))
    assert list(align(*args)) == expected
