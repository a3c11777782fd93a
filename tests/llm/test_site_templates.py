"""Tests that extraction removes site templates and boilerplate while preserving the full article text."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from urllib.parse import urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slideloom.llm.html_tree import Page
from slideloom.llm.main_text import extract_article_blocks
from slideloom.llm.site_templates import TemplateConfig, extract_main_text
from slideloom.runtime import create_local_df
from tests.helpers import table_rows
from tests.llm.samples import sort_rows

# The sample articles and user comments in this file are fictional.
ARTICLE_TEXT = (
    "The bridge over the river was opened again on Monday, after two years of repairs."
)


def extract_article_text(html):
    return " ".join(extract_article_blocks(Page(html), {}, 1.0)[0])


def run_extraction(spark, rows, config=TemplateConfig()):
    pages_df = create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return extract_main_text(
        pages_df.selectExpr("*", "'extra' AS text", "0 AS site"), config
    ).collect()


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", ""),
        ("plain 1 < 2 &amp; 3 > 2", "plain 1 < 2 & 3 > 2"),
        (
            "<p>un<b>broken</b>\n\t word<br>next<p>&lt;p&gt; &#x1F600;&nbsp;&eacute;",
            "unbroken word next <p> 😀 é",
        ),
        (
            '<title>T</title><script>var t="</p>"</script><STYLE>p{}</STYLE><!-- <p>x --><p title="a>b">y',
            "y",
        ),
        (
            "<header>H</header><article><header><h1>A</h1></header>b<footer>F</footer></article><div>x</div>",
            "A b",
        ),
        (
            "<main><p>a</p><div class='ad-slot'>x</div><form>y</form><p hidden>z</p><p class=read>b</main>",
            "a b",
        ),
        (
            "<article>a<section id=comments><p>x</section><article>y</article></article><aside>z</aside>",
            "a",
        ),
        (
            "<div class='has-sidebar'><p>a <span class=ad><span>x</span>y</span> b</div><ul><li><a>Home</a></ul>",
            "a b",
        ),
        (
            "<form><div class=menu>x</div><h1>Title</h1><p>Body text</p></form>",
            "Title Body text",
        ),
        (
            "<article><a href=/>Teaser</a></article><div><p>The story <a>linked</a></div>",
            "The story linked",
        ),
        (
            "<article><h2 id=related>a</h2><pre>b <span class=comment>c</span></pre></article>",
            "a b c",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></p>d<p>cut <b", "a b c d cut"),
        (
            "<header><h1>Site</h1></header><div><div class=entry-header><h1>Title</h1></div><p>a</div>",
            "Title a",
        ),
        (
            f"<main><p>{ARTICLE_TEXT}</p><article><p>First! nice post</p></article></main>",
            ARTICLE_TEXT,
        ),
        (
            f"<main><p>{ARTICLE_TEXT}</p></main><article>First! nice post</article>",
            ARTICLE_TEXT,
        ),
        (
            f"<div><h1>Open</h1><p>{ARTICLE_TEXT}</div><article><h2>Next</h2><p>Why ferries are back</article>",
            f"Open {ARTICLE_TEXT}",
        ),
        (
            f"<article><h1>Open</h1><p>{ARTICLE_TEXT}</p></article><article><p>Why ferries are back</article>",
            f"Open {ARTICLE_TEXT}",
        ),
        (
            "<article>a<section id=related-work><p>b</section><div id=social-impact><p>c</div></article>",
            "a b c",
        ),
        (
            "<article>a<div class=related-posts><p>x</div><div id=related-news><p><a>y</a></div></article>",
            "a",
        ),
        ("<nav>only a menu</nav><script>never closed", ""),
    ],
)
def test_extracts_article_using_markup_only(html, expected):
    assert extract_article_text(html) == expected


@pytest.mark.parametrize(
    "filler", ["<div>", "</div>", "<a ", "<!--", "<script ", '<p a="', "<li><ul>"]
)
def test_parses_pathological_markup_in_linear_time(filler):
    assert extract_article_text("<p>kept</p>" + filler * 50_000) == "kept"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <li> <a> </a> <article> </div> <!-- &# = " x <nav> <br/>'.split()
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "templates", [TemplateConfig(), TemplateConfig(max_broadcast=0)]
)
def test_detects_unmarked_templates_per_host(spark, templates):
    def make_page(n):
        shared_html = "<p>A line that many stories quote.</p>" * (n % 2)
        article_html = f"<h1>Story {n}</h1><p>What happened on day {n}.</p>{shared_html}<div>Tell a friend</div>"
        return f"<div class=x{n}>Daily Example</div><div>{article_html}</div><div><p>Printed on paper.</p></div>"

    rows = [
        (n, f"https://{'News' if n % 3 else 'me@news'}.example:80/{n}", make_page(n))
        for n in range(12)
    ]
    quoted_text = " A line that many stories quote."
    expected = [
        (n, f"Story {n} What happened on day {n}.{quoted_text * (n % 2)}")
        for n in range(12)
    ]
    full_text = (
        "Daily Example Story 0 What happened on day 0. Tell a friend Printed on paper."
    )
    rows += [
        rows[0],
        (20, "http://other.example/", make_page(0)),
        (None, None, make_page(0)),
        (21, rows[0][1], None),
    ]
    expected += [expected[0], (20, full_text), (None, full_text), (21, "")]
    actual = run_extraction(spark, rows, templates)
    assert sort_rows((row.page_id, row.text) for row in actual) == sort_rows(expected)
    assert all(row.n_chars == len(row.text) for row in actual)
    assert {row.n_template_chars for row in actual} == {
        0,
        len("Daily ExampleTell a friendPrinted on paper."),
    }


@pytest.mark.parametrize(
    "templates", [TemplateConfig(), TemplateConfig(max_broadcast=0)]
)
def test_removes_template_from_small_section_of_large_host(spark, templates):
    def make_page(n):
        quote, notice = (
            ("<p>A shared quote.</p>", "<div>Garden section</div>")
            if n < 4
            else ("", "")
        )
        return f"{notice}<div><h1>Story {n}</h1><p>What happened on day {n}.</p>{quote}</div>"

    actual = run_extraction(
        spark,
        [(n, f"http://large.example/{n}", make_page(n)) for n in range(1000)],
        templates,
    )
    expected = {
        n: f"Story {n} What happened on day {n}.{' A shared quote.' * (n < 4)}"
        for n in range(1000)
    }
    assert {row.page_id: row.text for row in actual} == expected


def test_duplicate_articles_are_not_treated_as_templates(spark):
    article_html = "<p>The same long story, told again and again.</p>"
    rows = [
        (n, f"http://copies.example/{n}", f"<div>{article_html}</div><!-- {n} -->")
        for n in range(20)
    ]
    rows += [
        (
            100 + n,
            f"http://edits.example/{n}",
            f"<article>{article_html}<p>{n}</p></article>",
        )
        for n in range(20)
    ]
    assert all(
        row.text.startswith("The same long story")
        for row in run_extraction(spark, rows)
    )


def test_preserves_near_duplicate_articles_and_common_list_items(spark):
    def make_recipe_page(n):
        items = f"<li>Spice {n}</li>" + "<li>Salt</li>" * (n < 3)
        return f"<div>Kitchen Corner</div><div><h1>Dish {n}</h1><p>Stir for {n} minutes.</p><ul>{items}</ul></div>"

    rows = [(n, f"http://food.example/{n}", make_recipe_page(n)) for n in range(200)]
    for start_id, article_html in (
        (1000, f"<p>{ARTICLE_TEXT}</p>"),
        (2000, "<h1>Open</h1><p>The bridge is open again.</p>"),
    ):
        pages = (
            f"<div>{article_html}</div><div>Viewed {n} times</div>" for n in range(3)
        )
        rows += [
            (page_id, f"http://{start_id}.example/", html)
            for page_id, html in enumerate(pages, start_id)
        ]
    actual = {row.page_id: row.text for row in run_extraction(spark, rows)}
    assert all(
        actual[n] == f"Dish {n} Stir for {n} minutes. Spice {n}{' Salt' * (n < 3)}"
        for n in range(200)
    )
    assert all(
        ARTICLE_TEXT in actual[1000 + n]
        and "Open The bridge is open again." in actual[2000 + n]
        for n in range(3)
    )


def test_removes_template_by_frequency_without_semantic_markup(spark, generated_dir):
    def strip_html(html):
        return " ".join(unescape(re.sub("<[^>]*>", " ", html)).split())

    rows = []
    parts_by_page = {}
    articles_by_block = defaultdict(set)
    for page in table_rows(generated_dir, "pages"):
        host, article = (
            urlsplit(page.url).hostname,
            re.search("<article>(.*)</article>", page.html, re.S)[1],
        )
        header_blocks = [
            f"News of {host}",
            f"Desk {page.page_id % 7}",
            f"No. {page.page_id}",
        ]
        parts_by_page[page.page_id] = host, header_blocks, strip_html(article)
        rows.append(
            (
                page.page_id,
                page.url,
                "".join(f"<div>{block}</div>" for block in [*header_blocks, article]),
            )
        )
        for block in header_blocks:
            articles_by_block[host, block].add(article)
    actual, baseline = (
        {
            row.page_id: row.text
            for row in run_extraction(spark, rows, TemplateConfig(n))
        }
        for n in (3, 10**9)
    )
    expected = {
        page_id: " ".join(
            [
                *(
                    block
                    for block in header_blocks
                    if len(articles_by_block[host, block]) < 3
                ),
                article,
            ]
        )
        for page_id, (host, header_blocks, article) in parts_by_page.items()
    }
    assert actual == expected != baseline


def test_extracts_multi_megabyte_page_without_truncation(spark):
    (row,) = run_extraction(
        spark,
        [
            (
                1,
                "http://long.example/",
                f"<article>{f'<p>{ARTICLE_TEXT}</p>' * 40_000}</article>",
            )
        ],
    )
    assert row.text == " ".join([ARTICLE_TEXT] * 40_000)


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []
