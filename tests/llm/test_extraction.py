import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import random_prose, read_table_rows
from tests.support import assert_same_rows, make_df
from tiffin.llm.extraction import BlockRules, extract_main_text
from tiffin.llm.jobs import page_texts

# All pages in this module are synthetic.
ONE, TWO, OTHER = (random_prose(40, seed) for seed in range(3))
NAV_LINKS_HTML = '<div><a href="/a">Home</a> | <a href="/b">Shop</a></div>'
SPAM_KEYWORDS = "cheap pills casino bonus " * 10
HTML_FRAGMENTS = [*"<>/=\"' a&", "<p", "<article>", "</a>", "<br>", "<!--", "&#0;"]

main_text = BlockRules().main_text


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (f"<div>{ONE}</div><div>Indeed.</div><div>{TWO}</div>", [ONE, "Indeed.", TWO]),
        (
            f"{NAV_LINKS_HTML}<div>Log in</div>{NAV_LINKS_HTML}<div>{ONE}</div><div>© us</div>",
            [ONE],
        ),
        (
            f"{NAV_LINKS_HTML}<h2>News</h2><p>{ONE}<p>The end.<h2>More</h2>{NAV_LINKS_HTML}",
            ["News", ONE, "The end."],
        ),
        (f"<p>{ONE}</p><p>{SPAM_KEYWORDS}</p>", [ONE]),
        (f'<p>{ONE}</p><p><a href="/x">{TWO}</a></p>', [ONE]),
        (
            f"<p>{ONE}</p><p>{TWO[:90]}.</p>{NAV_LINKS_HTML}<p>{OTHER[:90]}</p>{NAV_LINKS_HTML}",
            [ONE, TWO[:90] + "."],
        ),
        (
            f"<p>{OTHER}</p><article><p>{SPAM_KEYWORDS}</p><p>Hi</p></article>",
            [SPAM_KEYWORDS.strip(), "Hi"],
        ),
        (
            f"<article><p>{ONE}</p>{NAV_LINKS_HTML}<p>Tags</p>{NAV_LINKS_HTML}</article>",
            [ONE],
        ),
        (
            f"<form><main><header><h1>Title</h1></header>{ONE}</main></form>",
            ["Title", ONE],
        ),
        (
            "<article>a<b>b</b>\n c<br>d<br> <br>&lt;e&gt;&nbsp;&#233;&amp;amp;",
            ["ab c d", "<e> é&amp;"],
        ),
        ('<ARTICLE><P title="a>b">1 < 2<img src=x></p></div><p>3', ["1 < 2", "3"]),
        (
            f"<div>{OTHER}</div><div class='wide post'><div>No prose</div></div>",
            ["No prose"],
        ),
    ],
    ids=range(12),
)
def test_block_rules(page, blocks):
    assert main_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "wrapper", ["<article>{}</article>", "<body class='sidebar'>{}"]
)
@pytest.mark.parametrize(
    "furniture",
    [
        "<nav><p>{}</nav>",
        "<aside><article>{}</article></aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label></form>",
        "<div class='cookie-notice'><div><p>{}</p></div></div>",
        "<section id=comments><p>{}</section>",
        "<div style='display: none'>{}</div>",
        "<script>var x = '</p><p>{}';</script>",
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_boilerplate_elements_containing_prose(wrapper, furniture):
    page = wrapper.format(f"<p>{ONE}</p>{furniture.format(OTHER)}<p>{TWO}</p>")
    assert main_text(page) == f"{ONE}\n{TWO}"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_edge_case_pages(spark):
    long_html = f"<p>{ONE}</p>" * 5000
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (2, ONE, None),
        (2, ONE, None),
        (3, long_html, "old"),
    ]
    pages = make_df(spark, "page_id long, html string, text string", rows)
    expected = [(None, ""), (1, ""), (2, ONE), (2, ONE), (3, "\n".join([ONE] * 5000))]
    assert_same_rows(extract_main_text(pages).drop("html"), expected)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, sample_tables):
    expected = []
    for page in read_table_rows(sample_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, sample_tables), expected)


def test_keeps_article_despite_enclosing_form_and_topic_classes():
    article = (
        '<article class="post category-advertising tag-social"><h1>Title</h1><p>Body.</p>'
        "<form><p>Leave a reply.</p></form></article>"
    )
    comments = '<div id="comments"><article><p>First!</p></article></div>'
    assert (
        BlockRules().main_text(f"<form>Log in{article}{comments}</form>")
        == "Title\nBody."
    )
