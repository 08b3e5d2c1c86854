"""Extract the main text of web pages using two-pass block classification.

The first pass classifies each block independently by stop-word density, length and link density.
Markup that identifies a block as boilerplate, or places it outside the page's article, also counts
against it. The second pass labels the remaining blocks from their nearest labelled neighbours.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from string import punctuation
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import repartition_if_small
from wakeline.llm.html_blocks import Block, parse_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they
    this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nach nicht sich sie
    sind und von war wie wird zu
    au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas pour que qui se son sont sur un une
    al como con del el ha las lo los más no o para pero por su sus una y
    """.split())


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for classifying blocks as content or boilerplate.

    A block is prose if it meets ``min_chars`` and ``min_stop_word_density`` without exceeding
    ``prose_link_density``. A block above ``max_link_density`` is boilerplate. A page's ``article`` or
    ``main`` markup is trusted if it contains at least ``min_article_share`` of the page's likely content.
    """

    min_chars: int = 70
    min_stop_word_density: float = 0.1
    prose_link_density: float = 0.3
    max_link_density: float = 0.6
    min_article_share: float = 0.1
    stop_words: Collection[str] = STOP_WORDS


class _Neighbour(NamedTuple):
    """The nearest labelled block on one side. More shared ancestors means it is closer in the DOM tree."""

    shared_depth: float
    is_content: bool


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars`` per row.

    The extraction itself needs no shuffle. Blocks are joined with a single space in document order.
    A null or empty page, or one without content, yields an empty string. Pages are parsed in full
    regardless of length or malformed markup. Null ids and URLs pass through, duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    inputs = pages.select("page_id", "url", F.col("html").cast("binary"))
    schema = f"{inputs.drop('html').schema.toDDL()}, text string"
    extracted = repartition_if_small(inputs).mapInArrow(
        partial(_extract_batches, rules), schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page.

    Some sites wrap everything in a form, or in an element with a name like ``content-sidebar-wrap``.
    If no content is found, classification is retried ignoring layout wrappers around the page's only
    article or around all of its text.
    """
    blocks = parse_blocks(html)
    if text := _join_content_blocks(blocks, rules):
        return text
    return _join_content_blocks(list(_unwrap_layout_elements(blocks)), rules)


def _unwrap_layout_elements(blocks: Sequence[Block]) -> Iterator[Block]:
    """Clear the boilerplate flag on blocks that are flagged only because of a layout wrapper.

    An element enclosing all blocks counts as a wrapper if it also contains other boilerplate. A bare form doesn't.
    """
    common_depth = min((block.shared_depth for block in blocks[1:]), default=0)
    has_nested_boilerplate = any(block.layout_depth > common_depth for block in blocks)
    for block in blocks:
        should_unwrap = block.in_sole_article or (
            has_nested_boilerplate and block.layout_depth <= common_depth
        )
        yield replace(block, in_furniture=False) if should_unwrap else block


def _join_content_blocks(blocks: Sequence[Block], rules: BlockRules) -> str:
    labels = [_classify_block(block, rules) for block in blocks]
    has_article = _has_article(blocks, labels, rules)
    if has_article:
        labels = [
            label if block.in_article else False for block, label in zip(blocks, labels)
        ]
    final_labels = _propagate_labels(blocks, labels, has_article)
    return " ".join(
        block.text for block, is_content in zip(blocks, final_labels) if is_content
    )


def _extract_batches(
    rules: BlockRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            extract_page_text(
                (html.as_py() or b"").decode("utf-8-sig", "replace"), rules
            )
            for html in batch["html"]
        ]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )


def _classify_block(block: Block, rules: BlockRules) -> bool | None:
    """Return True for content, False for boilerplate, or None if the block can't be classified without context."""
    if block.in_furniture or (
        block.link_density > rules.max_link_density and not block.is_heading
    ):
        return False
    if (
        len(block.text) < rules.min_chars
        or block.link_density > rules.prose_link_density
    ):
        return None
    words = block.text.lower().split()
    n_stop_words = sum(word.strip(punctuation) in rules.stop_words for word in words)
    return True if n_stop_words >= rules.min_stop_word_density * len(words) else None


def _has_article(
    blocks: Sequence[Block], labels: Sequence[bool | None], rules: BlockRules
) -> bool:
    article_chars = sum(
        len(block.text)
        for block, label in zip(blocks, labels)
        if block.in_article and label is not False
    )
    non_article_chars = sum(
        len(block.text)
        for block, label in zip(blocks, labels)
        if not block.in_article and label
    )
    return article_chars > 0 and article_chars >= rules.min_article_share * (
        article_chars + non_article_chars
    )


def _propagate_labels(
    blocks: Sequence[Block], labels: Sequence[bool | None], has_article: bool
) -> Iterator[bool]:
    """Label each unlabelled block from its two neighbours, using the closer one in the DOM tree if they disagree.

    On a tie, a heading takes the following neighbour's label and any other block is boilerplate.
    Within a trusted article, blocks in boilerplate markup are skipped as neighbours, both boundaries
    count as content, and content on either side is enough, except that a heading must come first
    or precede content.
    """
    seed_labels = [
        None if has_article and (block.in_furniture or not block.in_article) else label
        for block, label in zip(blocks, labels)
    ]
    depths = [block.shared_depth for block in blocks]
    left_neighbours = _find_nearest_labelled(seed_labels, depths, has_article)
    right_neighbours = _find_nearest_labelled(
        seed_labels[::-1], [0, *depths[:0:-1]], has_article
    )[::-1]
    for block, label, left, right in zip(
        blocks, labels, left_neighbours, right_neighbours
    ):
        if label is not None:
            yield label
        elif has_article:
            yield right.is_content or (
                left.is_content and not (block.is_heading and left.shared_depth)
            )
        elif left.shared_depth == right.shared_depth:
            yield right.is_content and (left.is_content or block.is_heading)
        else:
            yield max(left, right).is_content


def _find_nearest_labelled(
    labels: Sequence[bool | None], depths: Sequence[int], boundary_label: bool
) -> list[_Neighbour]:
    nearest = _Neighbour(0, boundary_label)
    neighbours = []
    for label, depth in zip(labels, depths):
        nearest = _Neighbour(min(nearest.shared_depth, depth), nearest.is_content)
        neighbours.append(nearest)
        if label is not None:
            nearest = _Neighbour(float("inf"), label)
    return neighbours
