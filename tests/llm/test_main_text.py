"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest

from tests.compare import collect_sorted_rows
from wakeline.llm.main_text import extract_main_text, extract_page_text

ONE = "The harbour was closed for a week in the spring, and the ferries had to wait outside the wall."
SECOND_PARAGRAPH = "It is not yet known what the repairs will cost, but the town has asked for help with the work."
TAGS = "harbour ferries repairs breakwater dredging pilots moorings tides cranes containers customs quay"
NAV_LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/news>All the news of the day</a></ul>"
)

PAGES = {
    "short blocks follow prose": (
        f"{NAV_LINKS}<div><h1>Title</h1><p>{ONE}<p>Short.<p>{SECOND_PARAGRAPH}<p>The end.</div><div>(c) Someone</div>",
        f"Title {ONE} Short. {SECOND_PARAGRAPH} The end.",
    ),
    "short blocks follow links": (
        f"<div>{NAV_LINKS}<p>More</p>{NAV_LINKS}</div><div><p>{ONE}</p></div>",
        ONE,
    ),
    "keyword lists are no prose": (
        f"<div><p>{TAGS}</p>{NAV_LINKS}</div><div><p>{ONE}</p></div>",
        ONE,
    ),
    "furniture goes even if it reads as prose": (
        f"<header>{SECOND_PARAGRAPH}</header><div class='cookieNotice'>{SECOND_PARAGRAPH}</div><div class='has-sidebar'><p>{ONE}</p></div>"
        f"<aside>{SECOND_PARAGRAPH}</aside><form>{SECOND_PARAGRAPH}</form><div id=comments><article>{SECOND_PARAGRAPH}</article></div><footer>{SECOND_PARAGRAPH}",
        ONE,
    ),
    "an article is kept whole": (
        f"<p>{SECOND_PARAGRAPH}</p><article><header><h1>Title</h1></header><div class=ad>Buy</div><p>Brief.</p>"
        f"<div class=ad>Buy</div><p>{TAGS}</p><p>{ONE}</p><p>Last.</p><h3>Read next</h3>{NAV_LINKS}</article>",
        f"Title Brief. {TAGS} {ONE} Last.",
    ),
    "markup and references": (
        "<title>No</title><style>p{}</style><main><p>a<b>b</b>c &amp;lt; &#233;\n\t d<br>e<!-- no -->"
        "<script>var p='</p>'</script><p hidden>no</p><![odd]><p><i>f<p>g <a href=x>h</a> i",
        "abc &lt; é d e f g h i",
    ),
    "a page inside a form": (
        f"<form><nav>{NAV_LINKS}</nav><article><h1>Title</h1><p>{ONE}</p><div class=ad>{SECOND_PARAGRAPH}</div></article>"
        f"<div id=comments><article>{SECOND_PARAGRAPH}</article></div><footer>{SECOND_PARAGRAPH}</footer></form>",
        f"Title {ONE}",
    ),
    "a layout named after its sidebar": (
        f"<div class=content-sidebar-wrap><article><p>{ONE}</p></article><div class=sidebar>{SECOND_PARAGRAPH}</div></div>",
        ONE,
    ),
    "a page inside a form, without an article": (
        f"<form><nav>{NAV_LINKS}</nav><div><h1>Title</h1><p>{ONE}</p></div><footer>{SECOND_PARAGRAPH}</footer></form>",
        f"Title {ONE}",
    ),
    "a page inside a layout, without an article": (
        f"<div class=layout-right-sidebar><div><p>{ONE}</p></div><div class=sidebar><p>{SECOND_PARAGRAPH}</p></div></div>",
        ONE,
    ),
    "only a form": (f"<form><p>{ONE}</p><p>{SECOND_PARAGRAPH}</p></form>", ""),
    "a form beside the menu": (
        f"<nav>{NAV_LINKS}</nav><form><p>{ONE}</p><div class=notice>{SECOND_PARAGRAPH}</div></form>",
        "",
    ),
    "only a footer": (f"<footer><nav>{NAV_LINKS}</nav><p>{ONE}</p></footer>", ""),
    "an article that takes comments": (
        f"<article class='post comments-open'><p>{ONE}</p></article>",
        ONE,
    ),
    "a teaser beside the content": (
        f"<p>{ONE}</p><div class=sidebar><article>{SECOND_PARAGRAPH}</article></div>",
        ONE,
    ),
    "a teaser beside an empty article": (
        f"<article></article><div class=sidebar><article>{SECOND_PARAGRAPH}</article></div>",
        "",
    ),
    "only a comment": (
        f"<div id=comments><article>{SECOND_PARAGRAPH}</article></div>",
        "",
    ),
    "no content": (NAV_LINKS, ""),
    "very deep": ("<div>" * 50_000 + ONE + "</span>" * 50_000, ONE),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_page_text(name):
    html, expected = PAGES[name]
    assert extract_page_text(html) == expected


def test_extracts_main_text_for_every_row(spark):
    long_text = " ".join([ONE] * 5000)
    rows = [
        (1, "u", None, 0),
        (2, None, "<main>😀", 0),
        (2, None, "<main>😀", 0),
        (None, "v", f"<p>{ONE}" * 5000, 0),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text int"
    )
    expected = [
        (1, "u", "", 0),
        (2, None, "😀", 1),
        (2, None, "😀", 1),
        (None, "v", long_text, len(long_text)),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df)) == expected
    assert extract_main_text(pages_df.limit(0)).count() == 0
