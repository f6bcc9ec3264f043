"""Test minimum cuts against brute-force labelling, and main text extraction on synthetic pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.llm import queries
from lectern.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    main_text,
)
from lectern.llm.min_cut import find_source_side
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import column, table

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower meadows had vanished under a sheet of brown water."
SECOND_PARAGRAPH = "Nobody in the village could remember anything like it, although the miller claimed that his grandmother did."
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>It held.</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH} It held. {SECOND_PARAGRAPH}"
COMMENT_TEXT = "I have lived near that river for forty years, and I can tell you that this report gets everything wrong."
COMMENT_HTML = f"<div><a href=/u>A reader</a><p>{COMMENT_TEXT}</p></div>"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href='/a>b'>About us</a><li><a href=/c>Contact</a></ul>"

PAGES = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main>{STORY}</main><footer>{COMMENT_TEXT}</footer>",
    "class names": f"<div id=cookieNotice>{COMMENT_TEXT}</div><div class=post-body>{STORY}</div><p class=sidebar>{COMMENT_TEXT}",
    "no hints": f"<div>{MENU_HTML}</div><div><div>{STORY}</div></div><div>All rights reserved</div>",
    "no hints, with a notice and comments": f"<div>{COMMENT_TEXT}</div>{MENU_HTML}<div>{STORY}</div><div>{COMMENT_HTML * 3}</div>",
    "wrapped paragraphs": f"{MENU_HTML}<div>{STORY.replace('<p>', '<div><p>').replace('</p>', '</div>')}</div>{COMMENT_HTML}",
    "a layout table": f"<table><tr><td>{MENU_HTML}<td>{STORY}<tr><td><a href=/t>Terms</a></table>",
    "comments": f"<article>{STORY}<section id=comments>{f'<article>{COMMENT_TEXT}</article>' * 30}</section></article>",
    "unmarked comments": f"<article>{STORY}</article><div>{f'<p>{COMMENT_TEXT}</p>' * 3}</div>",
    "adverts inside": "<article>"
    + STORY.replace("</p>", f"</p><div class='ad'>{COMMENT_TEXT}</div>")
    + "</article>",
    "a form around all": f"<body class='has-sidebar'><form><nav>{MENU_HTML}</nav><h1>{FIRST_PARAGRAPH}</h1><p>It held.<p>{SECOND_PARAGRAPH}",
    "unseen parts": f"<script>a='</p><p>{COMMENT_TEXT}'</script><!-- <p>{COMMENT_TEXT} --><p hidden>{COMMENT_TEXT}</p>{STORY}",
    "unclosed tags": f'<ARTICLE><p><b>{FIRST_PARAGRAPH}<br><p>It held.</span><P>{SECOND_PARAGRAPH}</article><footer>{COMMENT_TEXT}<a href="',
}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)).filter(
            lambda edge: edge[0] != edge[1]
        )
    ),
)
def test_min_cut_returns_smallest_optimal_source_side(gains, edges):
    def score_labelling(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_capacity, -sum(labels)

    assert tuple(find_source_side(gains, edges)) == max(
        product([False, True], repeat=7), key=score_labelling
    )


@pytest.fixture(scope="module")
def fitted(spark, data):
    return fit_block_weights(read_with_inferred_schema(spark, data, "pages"))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_each_layout(fitted, layout):
    assert main_text(PAGES[layout]) == main_text(PAGES[layout], fitted) == TEXT


def test_keeps_short_block_only_next_to_main_content():
    assert main_text("<p>It held.</p>") == "" and main_text(STORY) == TEXT


def test_entities_are_decoded_once_and_inline_tags_add_no_whitespace():
    page = (
        "<article><h1>A&nbsp;\n B</h1>x<i>y</i> &amp;lt; 1 < 2 &#x1F525;<br>&eacute;&nosuch; &#"
        + "9" * 5000
        + ";"
    )
    assert main_text(page) == "A B xy &lt; 1 < 2 🔥 é&nosuch; �"


@pytest.mark.parametrize(
    "piece",
    ["<div>", "</div>", "<a b='", "<!--", "<", "<p><b>", "<script>", "<li>", "= "],
)
def test_handles_many_malformed_tags_without_hanging(piece):
    assert (
        main_text(f"<article>{FIRST_PARAGRAPH}</article><x " + piece * 100_000)
        == FIRST_PARAGRAPH
    )


def test_handles_null_empty_and_very_long_pages(spark):
    pages_df = table(
        spark,
        "page_id bigint, html string, url string",
        enumerate([None, "", MENU_HTML, STORY * 10_000]),
    )
    assert fit_block_weights(pages_df) == PRIOR_WEIGHTS
    assert column(extract_main_text(pages_df), "text") == [
        "",
        "",
        "",
        " ".join([TEXT] * 10_000),
    ]


def test_query_returns_article_text_for_each_page(spark, data, fitted):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    expected = list(
        map(
            extract_article,
            column(read_with_inferred_schema(spark, data, "pages"), "html"),
        )
    )
    assert fitted != PRIOR_WEIGHTS
    assert column(queries.page_main_texts(spark, data), "text", "n_chars") == expected
