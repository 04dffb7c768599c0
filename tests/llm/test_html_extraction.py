"""Tests for main-text extraction on synthetic HTML pages."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from motecast.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from motecast.scratch import create_local_table

FIRST_PARAGRAPH = "The river rose all night. " * 12 + "Then it fell."
SECOND_PARAGRAPH = "Boats were tied to the bridge. " * 9 + "None sank."
COMMENT_TEXT = "I was there, and it was much worse than this article says. " * 3
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = (
    f"Flood\n\n{FIRST_PARAGRAPH}\n\nShort.\n\nLater\n\n{SECOND_PARAGRAPH}\n\nEnd."
)
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in "Home News Sport Help".split()
    )
    + "</ul>"
)
COMMENTS_HTML = (
    f'<div><div><a href="/u">ann</a> <i>today</i></div><div>{COMMENT_TEXT}</div><a href="#">Reply</a></div>'
    * 2
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}</article></main><aside>{COMMENT_TEXT}</aside>"
    f"<footer>{COMMENT_TEXT}</footer>",
    "named": f'<div id="cookieBar">{COMMENT_TEXT}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="comments">{COMMENTS_HTML * 9}</div>',
    "unnamed": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>Buy now{MENU_HTML}</div></div>"
    f"<div>{COMMENTS_HTML}</div><div>© Us</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Weather<br><br>Sunny</table>",
    "flat": f"{MENU_HTML}{ARTICLE_HTML}<div>© Us</div>",
    "wrapped in a form": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div>{MENU_HTML}</div></form>',
    "misleading names": f'<div class="content-with-ads"><article class="comments-open">{ARTICLE_HTML}</article></div>'
    f'<ol id="comments">{COMMENTS_HTML * 9}</ol>',
    "cut in two": f'{MENU_HTML}<div><div class="text">'
    + ARTICLE_HTML.replace(
        "<h2>", '</div><div class="promo">Buy!</div><div class="text"><h2>'
    )
    + "</div></div><div>© Us</div>",
    "furniture inside": "<article>"
    + ARTICLE_HTML.replace(
        "<h1>Flood</h1>", "<header><h1>Flood</h1>Share this</header>"
    ).replace(
        "<p>Short.</p>",
        '<div class="ad">Buy!</div><p>Short.<span hidden>no</span><script>x="</p>"</script></p><form>Sign up</form>',
    )
    + f"<section><article><p>{COMMENT_TEXT}</p></article></section></article>",
    "heading outside": f"{MENU_HTML}<div><h1>Flood</h1><div>{ARTICLE_HTML.removeprefix('<h1>Flood</h1>')}</div></div>"
    "<div>© Us</div>",
    "unclosed": "<div>" + ARTICLE_HTML.replace("</p>", "<br>").replace("<p>", "<p><b>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page) == EXPECTED_TEXT


def test_handles_entities_whitespace_lists_and_inline_markup():
    body = "<p> A&amp;B\n\t&lt;p&gt; <i>c</i>af&#233;<br>&amp;amp; <a href='/x'>link</a> </p>"
    body += "<!-- no --><ul><li>x<li>y</ul>"
    assert (
        main_text(f"<article>{body}</article>") == "A&B <p> café &amp; link\n\nx\n\ny"
    )


def test_smoothing_assigns_short_line_between_long_lines_to_high_cluster():
    smoothed = smooth(np.array([1, 2, 1, 1, 0, 0, 300, 3, 300, 0, 0, 1, 2, 1.0]))
    is_high = smoothed >= cluster_threshold(smoothed)
    assert is_high[6:9].all() and not is_high[:3].any() and not is_high[-3:].any()


HTML_FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <li> <td> <tr> <h1> <nav> <header> <article> </article> <section>"
HTML_FRAGMENTS += " <html> </html> <body> </body> <br> <![x <!-- <script> & < text"


@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS.replace("a href", "a\thref").split(" "),
                FIRST_PARAGRAPH,
                "&#" + "9" * 5000,
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert text == "" or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extracts_text_for_every_row(spark):
    long_html = "<div>" + f"<p>{FIRST_PARAGRAPH}</p>" * 10_000
    nested_html = "<div>" * 20_000 + "deep"
    pages = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        "just text",
        "just text",
        long_html,
        nested_html,
    ]
    df = create_local_table(
        spark,
        [(None, html, "old") for html in pages],
        "page_id long, html string, TEXT string",
    )
    texts = [row.text for row in extract_main_text(df).collect()]
    assert texts == [
        "",
        "",
        "",
        "just text",
        "just text",
        "\n\n".join([FIRST_PARAGRAPH] * 10_000),
        "deep",
    ]
    assert extract_main_text(df.limit(0)).collect() == []
