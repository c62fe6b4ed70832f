"""Tests for main text extraction and site template detection. All pages and URLs are synthetic."""

import html
import re
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import queries
from ledgerlake.llm.html_tree import read_page
from ledgerlake.llm.site_templates import (
    TemplateRules,
    extract_main_text,
    extract_main_blocks,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import generate_words, with_conflicting_columns
from tests.rows import frame

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = [
    *'<>&"=x',
    *"<p> </p> <div> </div> <b> </b> <a> </a> <li> <article> <!-- -->".split(),
]


def blocks_of(markup):
    page = read_page(markup, "a.test")
    return extract_main_blocks(page, [False] * len(page.blocks), use_markup=True)


def generate_sentence(seed):
    return " ".join(generate_words(seed, 12))


def make_non_semantic_page(page_number, *paragraphs):
    """Build a page with one of five offers and no markup hints that identify the boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<body class="p{page_number}"><div class="a"><div>Home</div><div>About us</div></div>'
        f'<div class="b">Offer {page_number % 5}</div><div class="c">{body}</div><div>Imprint</div>'
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("plain  text", ["plain text"]),
        ("<p>a &amp;lt; b&nbsp;&#233;&#x41; 1 < 2</p>", ["a &lt; b éA 1 < 2"]),
        (
            "<p><b>one<br>two<p>th<i>re</i>e</b> four</p>five",
            ["one two", "three four", "five"],
        ),
        ('<script>t="</p><p>x"</script><STYLE>p{}</style ><!-- <p>y --><p>z', ["z"]),
        (
            '<title>t</title><p title="a>b">c<span class="ad">buy</span> d<p hidden>e',
            ["c d"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            "<header>a</header><article><header>b</header>c<footer>d</footer></article>e",
            ["b", "c"],
        ),
        (
            '<article>a<div id="userComments"><article>b</article></div></article>',
            ["a"],
        ),
        (
            '<div class="has-sidebar"><p>a<form>b</form><div class="sidebar">c</div></div>',
            ["a"],
        ),
        ("<div><a>Home</a> | <a>News</a></div><p>See <a>this</a>.", ["See this."]),
        (
            "<p>The story itself</p><article>a</article><article>b</article>",
            ["The story itself"],
        ),
        (
            "<div><div><h1>a</h1></div><p>the story</div><div class=x>hi</div>",
            ["a", "the story"],
        ),
        (
            "<div><h1>a</h1>the story</div><div>goes on</div>",
            ["a", "the story", "goes on"],
        ),
        ("<p>a<p class='cut off", ["a"]),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
    ],
    ids=range(15),
)
def test_extracts_main_blocks_from_single_page(source, expected):
    assert blocks_of(source) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_arbitrary_markup_produces_well_nested_subtrees(markup):
    page = read_page(markup, "a.test")
    spans = [(subtree.start, subtree.end) for subtree in page.subtrees]
    assert all(0 <= start < end <= len(page.blocks) for start, end in spans)
    assert not any(a < c < b < d for a, b in spans for c, d in spans)


@pytest.mark.parametrize("max_broadcast", [1000, 0], ids=["broadcast", "joined"])
def test_detects_per_host_templates_from_frequency_alone(spark, max_broadcast):
    # A quarter of the articles share a quote, and duplicates of the first make up half the pages.
    articles = [
        [generate_sentence(n), generate_sentence("quote" if n % 4 == 0 else -n)]
        for n in range(20)
    ]
    article_ids = [*range(20), *[0] * 20]
    rows = [
        (
            page_id,
            f"http://A.test/{page_id}",
            make_non_semantic_page(article_id, *articles[article_id]),
        )
        for page_id, article_id in enumerate(article_ids)
    ]
    rows.append((40, "http://b.test/", make_non_semantic_page(0, "Alone")))
    rules = replace(TemplateRules(use_markup=False), max_broadcast=max_broadcast)
    actual = collect_sorted_rows(
        extract_main_text(frame(spark, PAGE_SCHEMA, rows), rules)
    )
    assert [(text, n_deleted) for _, _, text, _, n_deleted in actual] == [
        *(("\n\n".join(articles[article_id]), 4) for article_id in article_ids),
        ("Home\n\nAbout us\n\nOffer 0\n\nAlone\n\nImprint", 0),
    ]


def test_removes_boilerplate_line_but_keeps_near_duplicate_articles(spark):
    def make_article_page(*paragraphs):
        return "<article>" + "".join(f"<p>{paragraph}" for paragraph in paragraphs)

    boilerplate_rows = [
        (n, "http://a.test/", make_article_page(generate_sentence(n), "Follow us!"))
        for n in range(10)
    ]
    near_duplicate_rows = [
        (n, "http://b.test/", make_article_page(generate_sentence("same"), f"Note {n}"))
        for n in range(10, 20)
    ]
    assert collect_sorted_rows(
        extract_main_text(
            frame(spark, PAGE_SCHEMA, boilerplate_rows + near_duplicate_rows)
        ),
        "page_id",
        "text",
    ) == [
        *((n, generate_sentence(n)) for n in range(10)),
        *((n, f"{generate_sentence('same')}\n\nNote {n}") for n in range(10, 20)),
    ]


def test_handles_edge_case_rows(spark):
    url = "http://a.test/"
    long_text = "word " * 400_000
    rows = [
        (None, None, "<p>🙂"),
        (1, url, None),
        (2, "no url", ""),
        *[(3, url, "<p>same")] * 3,
        (4, url, "<div><b>" * 30_000 + long_text),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(frame(spark, PAGE_SCHEMA, rows))
    )
    assert collect_sorted_rows(result_df, "page_id", "url", "text", "n_chars") == [
        (None, None, "🙂", 1),
        (1, url, "", 0),
        (2, "no url", "", 0),
        *[(3, url, "same", 4)] * 3,
        (4, url, long_text.strip(), len(long_text) - 1),
    ]
    assert extract_main_text(frame(spark, PAGE_SCHEMA, [])).isEmpty()


def test_extracts_only_article_text_from_sample_pages(spark, large_tables):
    def extract_article_text(markup):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = collect_sorted_rows(
        queries.load_corpus_table(spark, large_tables, "pages"), "page_id", "html"
    )
    actual = collect_sorted_rows(
        queries.page_texts(spark, large_tables), "page_id", "text"
    )
    assert actual == [
        (page_id, extract_article_text(markup)) for page_id, markup in pages
    ]
