"""Tests for main-content extraction from synthetic HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm.html_extraction import extract_page_text
from jobmart.llm.queries import page_texts
from tests.llm.support import prose
from tests.support import assert_same_rows

FIRST = prose(1)
SECOND = prose(2)
OTHER = prose(3)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Some section</a>" * 4 + "</ul>"
READ_ALSO_HTML = "<p>Read also: <a href=x>Some other long story</a>"
BODY_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</p>"
EXPECTED_TEXT = f"Title {FIRST} Short. {SECOND}"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article>{BODY_HTML}<aside>{OTHER}</aside></article><p>{OTHER}<footer>{OTHER}",
        f"<div class='cookie-notice'>{OTHER}</div><div>{BODY_HTML}</div><div id='userComments'><article>{OTHER}</article>",
        f"<div>Site</div>{NAV_LINKS_HTML}<div>Log in</div><div>{BODY_HTML}</div>{NAV_LINKS_HTML}<div>{prose(4, 15)}</div><div>© Site</div>",
        f"<table><tr><td class=sidebar>{OTHER}<td>{BODY_HTML}<tr><td>{NAV_LINKS_HTML}</table>",
        f"<body class='comments-open'><form><div class='has-sidebar'><main>{BODY_HTML}<form>Name <input></form></main>",
        f"<article><header><h1>Title</h1></header><p>{FIRST}<div class=ad>Buy</div>Short.{NAV_LINKS_HTML}{SECOND}</article>",
        f"<article>{BODY_HTML}</article><article><h2>Teaser</h2>Read on</article><p hidden>{OTHER}",
        f"<div class=a><p>{OTHER}</div><div class=b>{BODY_HTML}</div><div>"
        + f"<div class=d>Ann<p>{OTHER}</div>" * 4,
        f"<main><h1>Title</h1><div class=x><p>{FIRST}<p>Short.</div><div class=x><p>{SECOND}</div><div><p>{OTHER}",
        f"<title>T</title><style>p{{}}</style><script>'<p>{OTHER}</p>'</script><!-- <p>{OTHER} -->{BODY_HTML}",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize(
    "boilerplate",
    [
        READ_ALSO_HTML,
        "<p>© Some Site",
        "<p>Advertisement",
        f"<h2>More stories</h2>{NAV_LINKS_HTML}<p>Back to top",
        f"{READ_ALSO_HTML}<p>{'cheap flights hotels ' * 12}{NAV_LINKS_HTML}",
    ],
    ids=["pointer", "copyright", "advert", "short", "keywords"],
)
def test_drops_boilerplate_inside_content_container(tag, boilerplate):
    assert (
        extract_page_text(f"<nav>Menu</nav><{tag}>{BODY_HTML}{boilerplate}</{tag}>")
        == EXPECTED_TEXT
    )


def test_classifies_small_regions_by_neighbouring_blocks():
    snippet = prose(4, 20)
    assert (
        extract_page_text(
            f"<div class=article-lead>{snippet}</div><article>{BODY_HTML}</article>"
        )
        == f"{snippet} {EXPECTED_TEXT}"
    )
    assert (
        extract_page_text(
            f"<article>{BODY_HTML}</article>{NAV_LINKS_HTML}<article>{snippet}</article>"
        )
        == EXPECTED_TEXT
    )
    assert (
        extract_page_text(
            f"<h2>Site</h2><article>{BODY_HTML}</article><article>{snippet}{READ_ALSO_HTML}</article>"
        )
        == EXPECTED_TEXT
    )
    assert (
        extract_page_text(
            f"<article><h1>Title</h1>{FIRST}</article>Short.<article>{SECOND}</article>"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "lines",
    [
        ["One line."],
        ["200 g flour"] * 20,
        ["文" * 90],
        [f"{prose(5, 20)} <a href=x>{prose(6, 20)}</a>"],
    ],
    ids=["line", "list", "unknown language", "citations"],
)
def test_keeps_non_prose_article_surrounded_by_links(lines):
    page = f"<article><h1>Title</h1>{READ_ALSO_HTML}<p>{'<p>'.join(lines)}{READ_ALSO_HTML}</article>"
    assert extract_page_text(page) == re.sub("<[^>]*>", "", " ".join(["Title", *lines]))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article>a&amp;b &lt;p&gt; &#233;&#x1F600;\n\t un<b>broken</b><br>line",
            "a&b <p> é😀 unbroken line",
        ),
        (
            "<nav>Menu</nav><article><p>###<p>see <a href=x>this source</a></article>",
            "### see this source",
        ),
        (f"<nav>Menu</nav><article></article><footer>{OTHER}</footer>", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<article><![odd]>text &#" + "9" * 5000 + ";", "text \ufffd"),
        ("<div><b>" * 20_000 + "deep", "deep"),
    ],
    ids=range(6),
)
def test_decodes_entities_and_preserves_text(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? &# ; ' = -- p a li td script article class \x00 é".split()
            + [" "]
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_pages(spark, sample):
    def expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        page_texts(spark, sample),
        map(expected_row, pq.read_table(f"{sample}/pages.parquet").to_pylist()),
    )


def test_handles_edge_case_pages_and_empty_input(spark, odd_corpus, empty_corpus):
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (None, "u", "kept", 4),
        *[(3, "u", "plain", 5)] * 2,
    ]
    assert_same_rows(page_texts(spark, odd_corpus), expected)
    assert_same_rows(page_texts(spark, empty_corpus), [])
