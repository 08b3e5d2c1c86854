"""Parse HTML, including malformed markup, into blocks of visible text."""

import math
import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how the parser handles them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "script small span strike strong style sub sup time tt u var".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in a class, id or role that indicate boilerplate, and prefixes of names that only describe content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Suffixes of names that describe a state, such as ``comments-open``.
_STATE_WORDS = frozenset("closed disabled enabled open".split())
# Boilerplate keywords and tags that sites also use for layout containers or whole-page wrappers.
_LAYOUT_WORDS = frozenset("footer form header sidebar".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Block:
    """Text between two block-level tags, with whitespace collapsed."""

    text: str
    link_density: float
    is_heading: bool
    in_furniture: bool
    in_article: bool
    # Whether the block is in the page's only article and all boilerplate ancestors could be layout wrappers.
    in_sole_article: bool
    # Depth of the innermost boilerplate ancestor: 0 if there is none, infinite if any can't be a layout wrapper.
    layout_depth: float
    # Number of block-level ancestors shared with the previous block.
    shared_depth: int


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    depth: int = 0
    is_unseen: bool = False
    in_link: bool = False
    is_heading: bool = False
    furniture: frozenset[str] = frozenset()
    in_article: bool = False
    in_sole_article: bool = False
    layout_depth: float = 0


def parse_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in document order, with character references decoded."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    if parser.n_articles > 1:
        return [replace(block, in_sole_article=False) for block in parser.blocks]
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.n_articles = 0
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        if tag not in _INLINE_TAGS:
            self.end_block()
            if tag not in _NON_TEXT_TAGS and not self._open[-1].is_unseen:
                self.handle_endtag("p")
        if tag == self._open[-1].tag and (
            tag in _SIBLING_CLOSED_TAGS or tag in ("a", "p")
        ):
            self.handle_endtag(tag)
        self._open.append(
            _create_element(
                tag, {name: value or "" for name, value in attrs}, self._open[-1]
            )
        )
        self._open_tags[tag] += 1
        self.n_articles += tag == "article" and self._open[-1].in_sole_article

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if tag in _INLINE_TAGS and self._open[-1].tag not in _INLINE_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            element = self._open[-1]
            link_density = self._link_chars / sum(map(len, words))
            flags = (
                element.is_heading,
                bool(element.furniture),
                element.in_article,
                element.in_sole_article,
            )
            self.blocks.append(
                Block(
                    " ".join(words),
                    link_density,
                    *flags,
                    element.layout_depth,
                    self._shared_depth,
                )
            )
            self._shared_depth = element.depth
        self._pieces, self._link_chars = [], 0


def _create_element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
    is_main = tag == "main" or attributes.get("role") == "main"
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    boilerplate_words = (
        set()
        if tag in ("html", "body")
        else _find_boilerplate_words(tag, attributes) | ({tag} & _BOILERPLATE_TAGS)
    )
    if parent.in_article:
        # A header inside an article contains its title, so it is not boilerplate.
        boilerplate_words.discard("header")
    is_inline = tag in _INLINE_TAGS
    may_be_sole_article = tag == "article" and parent.furniture <= _LAYOUT_WORDS
    depth = parent.depth + (not is_inline)
    layout_depth = parent.layout_depth
    if boilerplate_words:
        may_be_layout = boilerplate_words <= _LAYOUT_WORDS and tag not in (
            "header",
            "footer",
        )
        layout_depth = max(layout_depth, depth) if may_be_layout else math.inf
    return _Element(
        tag,
        depth,
        is_unseen=parent.is_unseen
        or tag in _NON_TEXT_TAGS
        or is_hidden
        or (is_inline and bool(boilerplate_words)),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        is_heading=tag in _HEADING_TAGS or (is_inline and parent.is_heading),
        furniture=frozenset() if is_main else parent.furniture | boilerplate_words,
        in_article=parent.in_article or is_main or tag == "article",
        in_sole_article=not boilerplate_words
        and (parent.in_sole_article or may_be_sole_article),
        layout_depth=layout_depth,
    )


def _find_boilerplate_words(tag: str, attributes: dict[str, str]) -> set[str]:
    matches = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if (
            words
            and words[0] not in _MODIFIER_WORDS
            and not (tag == "article" and words[-1] in _STATE_WORDS)
        ):
            matches |= _BOILERPLATE_WORDS.intersection(words)
    return matches
