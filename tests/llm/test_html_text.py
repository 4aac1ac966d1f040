"""Test main text extraction on synthetic HTML pages, with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthframe.llm import queries
from growthframe.llm.html_text import (
    extract_main_text,
    find_dense_regions,
    line_block_weights,
    html_to_main_text,
)
from growthframe.runtime import create_small_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
NOISE = generate_text(3, 200)
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in NOISE.split())


def test_dense_regions_span_density_rise_to_drop():
    block_weights = line_block_weights(
        [9, 0, 0, 5, 70, 0, 20, 3, 0, 0, 30, 0, 0, 60], 2
    )
    assert block_weights == [9, 0, 5, 75, 70, 20, 23, 3, 0, 30, 30, 0, 60, 60]
    assert list(find_dense_regions(block_weights, 50, 2)) == [
        slice(3, 8),
        slice(13, 14),
    ]


def test_finds_article_by_text_density_without_semantic_markup():
    page = f"""
        <div><div><p>Welcome to our site</p></div><div><ul>{LINKS}</ul></div></div>
        <div><h1>Title</h1><p>{FIRST}</p><div><img src="a.png"></div><p>Yes.</p><div>{SECOND}</div><div>End.</div></div>
        <div><p>Buy two and get one free, only this week and only in our shop</p></div>
        <div><p>All rights reserved</p></div>
    """
    assert html_to_main_text(page) == f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd."


def test_keeps_title_and_short_paragraphs_across_containers():
    fragments = [
        "<p>Welcome</p>",
        "<h1>Title</h1>",
        f"<p>{FIRST}</p>",
        "<p>Yes.</p>",
        LINKS,
        f"<p>{SECOND}</p>",
        "<p>Bye",
    ]
    assert (
        html_to_main_text("".join(f"<div>{fragment}</div>" for fragment in fragments))
        == f"Title\n{FIRST}\nYes.\n{SECOND}"
    )


@pytest.mark.parametrize(
    "clutter",
    [
        *(
            f"<{tag}><p>{NOISE}</p></{tag}>"
            for tag in ("nav", "footer", "aside", "form", "noscript", "script", "style")
        ),
        *(
            f'<div class="box {css_class}"><p>{NOISE}</div>'
            for css_class in ("ad", "cookieNotice", "sideBar", "user_comments")
        ),
        f"<section id=comments><article><p>{NOISE}</p></article></section>",
        f'<div class="cookie-notice">{NOISE}</div>',
        f"<div hidden>{NOISE}</div>",
        f"<!-- <p>{NOISE}</p> -->",
    ],
    ids=lambda clutter: clutter[:24],
)
def test_removes_boilerplate_regardless_of_position_and_length(clutter):
    assert (
        html_to_main_text(
            f"{clutter}<article><p>{FIRST}</p>{clutter}<p>End.</p></article>{clutter}"
        )
        == f"{FIRST}\nEnd."
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp; &amp;lt; &#233;&#x1F30D; &nosuch; 1 < 2</p>",
            "a bc &lt; é\U0001f30d &nosuch; 1 < 2",
        ),
        ("<p><b>one<br><p>two<ul><li>three<li>four</ul></i>", "one\ntwo\nthree\nfour"),
        ('<SCRIPT>var t="</p>";</SCRIPT><P title="a > b">kept</P>', "kept"),
        (
            "<header>Site</header><article><header><h1>Title</h1></header>Hi</article>",
            "Title\nHi",
        ),
        (f"<div><p>{NOISE}</p></div><article>Short.</article>", "Short."),
        (
            '<form><div class="has-sidebar"><article>Wrapped</article></div></form>',
            "Wrapped",
        ),
        (
            f"<main><article><h1>Title</h1>Hi</article><div>{NOISE}</div></main>",
            "Title\nHi",
        ),
        ("<main><h1>Title</h1><article>Hi</article></main>Legal", "Title\nHi"),
        ("<nav><a>Home<main>After an open menu</main>", "After an open menu"),
        ('<p class="notice">Closed today<p>Next <svg viewBox="0"/>one', "Next one"),
        (
            "<article>See<ul><li><a>a</a><li><a>b</a><li><a>c</a><li><a>d</a></ul>too</article>",
            "See\na\nb\nc\nd\ntoo",
        ),
        ("<p>cut off <a href='x", "cut off"),
        (f"<p>&#{'9' * 5_000};</p>", "�"),
        (f"<title>Only</title><ul>{LINKS}</ul><footer>around</footer>", ""),
    ],
    ids=range(14),
)
def test_handles_edge_case_markup(page, text):
    assert html_to_main_text(page) == text


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' x&",
                "div",
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<nav>",
                "<main>",
                "<a>",
                "<!--",
            ]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    cases = [(None, ""), ("", ""), ("plain", "plain"), ("plain", "plain")]
    cases += [("<div>" * 50_000 + "<" * 50_000 + "!", "<" * 49_999)]
    cases.append((f"<p>{FIRST}" * 10_000, "\n".join([FIRST] * 10_000)))
    pages_df = with_conflicting_columns(
        create_small_df(
            spark, [(page, "old") for page, _ in cases], "html STRING, text STRING"
        )
    )
    assert_rows_equal(extract_main_text(pages_df).select("html", "text"), cases)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_extracts_article_from_each_page(spark, large_tables):
    expected = []
    for page_id, url, page in read_table_rows(
        large_tables, "pages", "page_id", "url", "html"
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(node).split()) for node in text_nodes if node.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, large_tables), expected)
