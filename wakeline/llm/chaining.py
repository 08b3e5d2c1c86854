"""Collinear chaining of exact matches (anchors) between two texts, and word-level alignment around each chain."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Penalty per word skipped between two anchors in either text; a matched word scores 1.
_GAP_COST = 0.1
# Overlap tolerance in words, since anchors on either side of an edit can overlap by chance.
_OVERLAP = 3
# A gap that needs more edits than this splits the chain into separate passages.
_MAX_GAP_EDITS = 12
# Stop extending after this many edits without a score improvement.
_EXTENSION_DROPOFF = 4
# Cap on the length of the run of matching words required before trying an extension with edits.
_MIN_SIGNIFICANT_RUN = 4


class Match(NamedTuple):
    """A word span in a text aligned to a span in its source, differing by ``edits``. End offsets are exclusive."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def identity(self) -> float:
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


class _MaxFenwickTree:
    """Fenwick tree over (value, anchor) entries with O(log n) updates and prefix-maximum queries."""

    _NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._nodes = [self._NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], entry)
            index += index & -index

    def best_up_to(self, index: int) -> tuple[float, int]:
        best = self._NOTHING
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def drop_redundant_anchors(anchors: Sequence[Match], min_words: int) -> list[Match]:
    """Among anchors of at least ``min_words`` words, drop those fully covered by their neighbours.

    Text that repeats a short phrase matches its source at every repetition. The remaining anchors
    cover the same words with far fewer alignments. ``anchors`` must be sorted by ``start``.
    """
    cover: list[Match] = []
    for anchor in anchors:
        if anchor.end - anchor.start >= min_words and (
            not cover or anchor.end > cover[-1].end
        ):
            if len(cover) > 1 and anchor.start <= cover[-2].end:
                cover.pop()
            cover.append(anchor)
    return sorted(
        cover + [anchor for anchor in anchors if anchor.end - anchor.start < min_words]
    )


def compute_chain_scores(anchors: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score of the best collinear chain ending at each anchor, and its predecessor index (-1 if none).

    ``anchors`` must be sorted by ``start``. A sweep over the text inserts anchors that have ended into
    a Fenwick tree indexed by source end offset. The gap cost is linear, so it splits into one term
    stored with the earlier anchor and one computed from the later anchor.
    """
    slack = [min(_OVERLAP, anchor.end - anchor.start - 1) for anchor in anchors]
    source_ends = sorted(
        anchor.source_end - anchor_slack for anchor, anchor_slack in zip(anchors, slack)
    )
    pending = sorted(
        ((anchor.end - slack[i], i) for i, anchor in enumerate(anchors)), reverse=True
    )
    tree = _MaxFenwickTree(len(anchors))
    scores = []
    predecessors = []
    for anchor in anchors:
        while pending[-1][0] <= anchor.start:
            _, i = pending.pop()
            adjusted_score = scores[i] + _GAP_COST * (
                anchors[i].end + anchors[i].source_end
            )
            tree.offer(
                bisect_right(source_ends, anchors[i].source_end - slack[i]),
                (adjusted_score, i),
            )
        adjusted_score, predecessor = tree.best_up_to(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = adjusted_score - _GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.end - anchor.start + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
    return scores, predecessors


def find_chains(anchors: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition the anchors into collinear chains, yielding the highest-scoring first."""
    scores, predecessors = compute_chain_scores(anchors)
    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    chain: Sequence[Match],
    text: Sequence,
    source: Sequence,
    min_words: int,
    min_identity: float,
) -> Iterator[Match]:
    """Yield the aligned passages along a chain that meet ``min_words`` and ``min_identity``.

    Gaps between anchors are aligned by edit distance. A passage below ``min_identity`` is split at the
    gap with the most edits, and each segment is extended at both ends while it still meets that threshold.
    """
    anchors = list(_trim_overlaps(chain))
    gap_edits = [
        _edit_distance(
            text[left.end : right.start], source[left.source_end : right.source_start]
        )
        for left, right in zip(anchors, anchors[1:])
    ]
    segments = [(0, len(anchors) - 1)]
    while segments:
        first, last = segments.pop()
        gaps = gap_edits[first:last]
        head = anchors[first]
        tail = anchors[last]
        max_edits = max(gaps, default=0)
        core = Match(
            head.start, tail.end, head.source_start, tail.source_end, sum(gaps)
        )
        if max_edits > _MAX_GAP_EDITS or core.identity < min_identity:
            split_index = first + gaps.index(max_edits)
            segments += [(split_index + 1, last), (first, split_index)]
        elif (
            passage := _extend_match(core, text, source, min_identity)
        ).end - passage.start >= min_words:
            yield passage


def _trim_overlaps(chain: Sequence[Match]) -> Iterator[Match]:
    end = source_end = 0
    for anchor in chain:
        overlap = max(end - anchor.start, source_end - anchor.source_start, 0)
        if anchor.start + overlap < anchor.end:
            end, source_end = anchor.end, anchor.source_end
            yield Match(
                anchor.start + overlap, end, anchor.source_start + overlap, source_end
            )


def _waves(text: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the wavefront for 0, 1, 2... edits: the furthest text offset reached on each diagonal.

    On diagonal ``d``, the source offset is the text offset plus ``d``.
    """
    text_len, source_len = len(text), len(source)
    wave = {0: 0}
    while True:
        for diagonal, offset in wave.items():
            limit = min(text_len, source_len - diagonal)
            while offset < limit and text[offset] == source[offset + diagonal]:
                offset += 1
            wave[diagonal] = min(offset, limit)
        yield wave
        wave = {
            diagonal: max(
                wave.get(diagonal, -1) + 1,
                wave.get(diagonal + 1, -1) + 1,
                wave.get(diagonal - 1, 0),
            )
            for diagonal in range(
                max(min(wave) - 1, -text_len), min(max(wave) + 1, source_len) + 1
            )
        }


def _edit_distance(text: Sequence, source: Sequence) -> int:
    """Return the edit distance, capped at ``_MAX_GAP_EDITS + 1``."""
    for edits, wave in enumerate(_waves(text, source)):
        if edits > _MAX_GAP_EDITS or wave.get(len(source) - len(text)) == len(text):
            return edits


def _extend_match(
    core: Match, text: Sequence, source: Sequence, min_identity: float
) -> Match:
    left = _find_best_extension(
        text[: core.start][::-1], source[: core.source_start][::-1], min_identity
    )
    right = _find_best_extension(
        text[core.end :], source[core.source_end :], min_identity
    )
    return Match(
        core.start - left.end,
        core.end + right.end,
        core.source_start - left.source_end,
        core.source_end + right.source_end,
        core.edits + left.edits + right.edits,
    )


def _edits_may_pay(text: Sequence, source: Sequence, min_identity: float) -> bool:
    """Return False only if edits cannot improve the extension score. Assumes the first words differ.

    An edit breaks even by covering ``1 / (1 - min_identity)`` more words, so one of the first
    ``_EXTENSION_DROPOFF`` edits must be followed by a matching run at most one word shorter than that.
    """
    run_length = int(1 / max(1 - min_identity, 1 / (_MIN_SIGNIFICANT_RUN + 1))) - 1
    prefixes = [
        list(words[: _EXTENSION_DROPOFF * (run_length + 1)]) for words in (text, source)
    ]
    text_ngrams, source_ngrams = [
        zip(*[words[shift:] for shift in range(run_length)]) for words in prefixes
    ]
    return run_length == 0 or not set(text_ngrams).isdisjoint(source_ngrams)


def _find_best_extension(
    text: Sequence, source: Sequence, min_identity: float
) -> Match:
    """Return the highest-scoring extension from offset 0, rewarding covered words and penalising edits."""
    waves = _waves(text, source)
    prefix_len = next(waves)[0]
    best = Match(0, prefix_len, 0, prefix_len)
    best_score = prefix_len * (1 - min_identity)
    if not _edits_may_pay(text[prefix_len:], source[prefix_len:], min_identity):
        return best
    for edits, wave in enumerate(waves, start=1):
        if edits > best.edits + _EXTENSION_DROPOFF:
            return best
        for diagonal, offset in wave.items():
            score = (offset + min(diagonal, 0)) * (1 - min_identity) - edits
            if score > best_score:
                best = Match(0, offset, 0, offset + diagonal, edits)
                best_score = score
