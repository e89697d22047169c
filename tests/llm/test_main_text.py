"""Tests for article extraction, using synthetic HTML pages with known content."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.main_text import (
    DENSITY_THRESHOLD_CHARS,
    WINDOW_LINES,
    _extract_pages,
    extract_articles,
)
from lakeferry.llm.queries import page_articles
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text, read_sample_rows

FIRST, SECOND, OTHER = (
    generate_text(num_words, num_words).replace("\n", " ") for num_words in (80, 70, 25)
)
ARTICLE = f"The title\n{FIRST}\nShort.\n{SECOND}\nEnd."
PARAGRAPHS = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
BODY = f"<h1>The title</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Another page, number {number}</a>'
        for number in range(30)
    )
    + "</ul>"
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section id=comments><article><p>{FIRST}</p></article></section></main><aside>{OTHER}</aside><footer>(c)",
    "named boxes": f"<div class=site-header>{OTHER}</div><div class='page has-sidebar'><div class=post>{BODY}</div>"
    f"<div class=userComments><p>{FIRST}<p>{SECOND}</div></div><div id=cookie-bar>{OTHER}</div>",
    "nameless boxes": f"<div>{LINKS}</div><div><p>We use biscuits.</div><div>{BODY}</div><div><p>{OTHER}</div><div>(c)",
    "title above the text": f"<div>{LINKS}</div><div><h1>The title</h1><div>{PARAGRAPHS}</div></div>",
    "boxes as paragraphs": f"<div>{LINKS}</div><div>{BODY.replace('p>', 'div>')}</div><div>(c)</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy now<tr><td>(c)</table>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br/>'.join(ARTICLE.splitlines())}</div><div><p>(c)</div>",
    "interrupted": f"<article><header><h1>The title</h1></header><section><p>{FIRST}</section>"
    f"<div class=ad>{OTHER}</div><p>Short.<form><p>{OTHER}<input></form><p hidden>x<p>{SECOND}"
    "<script>a='</p>'</script><div><p>End.</div></article>",
    "wrapped in a form": f"<FORM><div class=menu>{LINKS}</div><MAIN>\n  {BODY}\n</MAIN></FORM>",
    "misnamed wrapper": f"<div>(c)</div><div class=content-sidebar-wrap><article>{BODY}</article>"
    f"<div class=sidebar><article><h1>Next</h1><p>{OTHER}</article></div></div>",
    "misnamed article": f"<form><article class='post comments-open'>{BODY}<div id=comments>{OTHER}</div></article>",
    "titled teaser": f"<div class=related><article><h1>Next</h1><p>{FIRST * 3}</article></div><div>{BODY}</div>",
}


def extract_page_text(page: str) -> str:
    return _extract_pages(pa.array([page]), WINDOW_LINES, DENSITY_THRESHOLD_CHARS)[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p>a{}</style></head><body><!-- <p>old</p> -->"
    assert extract_page_text(head + LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600; \n\t c < d</p>", "a &lt; b é😀 c < d"),
        ('<p title="a > b">in<b>line</b> <a href=x>link</a>', "inline link"),
        ("<b><p>one</b> two<p>three</p></p></div>", "one two\nthree"),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>open<!-- comment <p>gone", "open"),
        (f"&#{'9' * 5000};", "�"),
        (LINKS, ""),
        ("<nav>menu</nav><footer>(c)</footer>", ""),
        (f"<aside><article>{BODY}</article></aside>", ""),
    ],
    ids=range(9),
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#='\"! \nx", *re.findall("<[^>]*>", "".join(LAYOUTS.values()))]
        )
    ).map("".join)
)
def test_arbitrary_markup_yields_normalized_nonempty_lines(page):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text(page).splitlines()
    )


def test_sample_page_text_matches_article_element(spark, medium_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_articles(spark, medium_dir), *expected)


def test_handles_edge_case_pages_and_empty_input(frame):
    schema = "page_id bigint, url string, html string, text int"
    nested_html = "<div><b>" * 20_000 + "<p>word" * 20_000
    pages_df = frame(
        schema,
        (1, "u", None, 0),
        (None, None, "", 0),
        *[(2, "u", "Hi", 0)] * 2,
        (3, "u", nested_html, 0),
    )
    expected = [
        (1, "u", ""),
        (None, None, ""),
        *[(2, "u", "Hi")] * 2,
        (3, "u", "\n".join(["word"] * 20_000)),
    ]
    assert_rows_equal(extract_articles(pages_df.coalesce(1)), *expected)
    assert extract_articles(frame(schema)).isEmpty()
