"""Tests for main text extraction on synthetic pages, with and without markup that identifies boilerplate."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest

from ballast.llm import frames, joins
from ballast.llm.page_layout import PageLayout
from ballast.llm.site_templates import extract_main_text, detect_site_templates
from ballast.sources.tables import read_table
from tests.llm.support import collect_by_id, prose, with_conflicting_columns
from tests.support import table

SCHEMA = "page_id BIGINT, url STRING, html STRING"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<p>a<b>b</b>c<br>d<p>e \n\t f</p><ul><li>g<li>h</ul>", "abc d e f g h"),
        ("<p>&amp;lt; &#233;&#x1F600; &copy &am", "&lt; é😀 © &am"),
        (
            "<head><title>t</title><style>p{}</style></head><SCRIPT>x='</p>'</SCRIPT><!-- <p>c -->kept",
            "kept",
        ),
        ('<p title="a > b">kept<script>never closed', "kept"),
        (
            "<header>h</header><nav>n</nav><p>kept</p><aside>a</aside><form>f</form><footer>f</footer>",
            "kept",
        ),
        (
            '<div class="cookie-notice">c</div><div id=comments><article>c</article></div><p>kept',
            "kept",
        ),
        (
            '<p class="ad">a<p hidden>h<p style="display: none">h<p role=navigation>n<p class="read">kept',
            "kept",
        ),
        (
            "outside<article><header><h1>Title</h1></header><p>kept<footer>f</footer></article>outside",
            "Title kept",
        ),
        (
            '<article class="tag-social">one</article><article class="comment">c</article><article>two',
            "one two",
        ),
        ("<div>outside</div><main><p>kept</p></main>", "kept"),
        (
            '<form class="has-sidebar"><h1>Title</h1><p>kept<button>b</button></form>',
            "Title kept",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>see <a href=/b>this</a></p>",
            "see this",
        ),
        (f"<div><a href=/>{'long menu ' * 9}</a><article>kept</article></div>", "kept"),
        (
            '<div class="layout with-sidebar"><article><h2>Title</h2><p>kept</article><aside>a</aside>',
            "Title kept",
        ),
        (
            '<nav>a long menu</nav><div class="sidebar-left"><article>kept</article></div><footer>long notice',
            "kept",
        ),
        (
            "<form><nav>n</nav><article><p>kept</article><button>b</button></form>",
            "kept",
        ),
        (f"<form><nav>n</nav><div>{'kept ' * 50}</div></form>", ("kept " * 50).strip()),
        (
            "<h1>Title</h1><p>kept</p><div id=comments><article>a much longer comment than the story",
            "Title kept",
        ),
        (
            '<article><section id="related-work">one</section><h2 id="social-impact">two</h2><p id=comments>c',
            "one two",
        ),
        (
            "<main><h1>Title</h1><p>the story</p></main><div><article>small</article></div>",
            "Title the story",
        ),
        ("<article><b>one<div>two</b> three</div></span></article>", "one two three"),
    ],
)
def test_extracts_main_text_from_markup(markup, text):
    assert PageLayout(markup).main_text() == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<b>", "</i>", '<a b="', "<!--", "<", "<p>x", "&"]
)
def test_parses_very_long_malformed_markup(unit):
    assert PageLayout("<p>kept</p>" + unit * 50_000).main_text().startswith("kept")


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_template_removal_is_scoped_to_each_host(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", max_broadcast)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 3)
    boilerplate = "<div><p>All about us</p></div>"
    pages = []
    expected = []

    def add_page(url, markup, expected_text):
        pages.append((len(pages), url, markup))
        expected.append(expected_text)

    for i in range(10):
        body = prose(i, 30)
        host = "PLAIN" if i % 2 else "plain"
        extra = " Seen twice" * (i < 2)
        add_page(
            f"https://{host}.example:80/{i}",
            f"{boilerplate}<p>{body}</p><p>{extra}</p>",
            body + extra,
        )
        # Within articles, a line on every page is removed, but a line on only half the pages is kept.
        licence = " Free to copy" * (i % 2)
        add_page(
            f"//blog.example/{i}",
            f"<article><p>{body}<p>{licence}<p>Tell a friend</article>",
            body + licence,
        )
        add_page(
            f"http://mirror.example/{i}",
            f"<nav>{i}</nav><p>One page, many addresses</p>",
            "One page, many addresses",
        )
        add_page(
            None if i % 2 else "no host",
            f"{boilerplate}<p>{body}</p>",
            f"All about us {body}",
        )
        # This host's boilerplate repeats only by position. The lead and the short last section are main content.
        noise = [prose(100 * i + n, 5) for n in range(3)]
        article = f"<h1>T{i}</h1><div class=x>lead{i}</div><div class=y><p>{body}</div><div class=y>end{i}</div>"
        layout = f"<div>{noise[0]}</div><div class=q{i}>{noise[1]}</div><div>{article}</div><div>{noise[2]}</div>"
        add_page(f"//shapes.example/{i}", layout, f"T{i} lead{i} {body} end{i}")
        add_page(
            f"//terms.example/{i}",
            f"<div class=a>{prose(99, 70)}</div><div class=b>{body}</div>",
            body,
        )
        # Near-duplicates that differ by a counter or a whole paragraph.
        shared = prose(98, 80)
        add_page(
            f"//counter.example/{i}",
            f"<article><p>{shared}<p>Read {i} times</article>",
            f"{shared} Read {i} times",
        )
        add_page(
            f"//bare.example/{i}",
            f"<div>{shared}</div><div>Read {i} times</div>",
            f"{shared} Read {i} times",
        )
        add_page(
            f"//edited.example/{i}",
            f"<article><p>{shared}<p>{body}</article>",
            f"{shared} {body}",
        )
    for i in range(300):
        add_page(
            f"//large.example/{i}",
            "<div>Sport News Weather</div>" * (i < 100) + f"<p>{prose(i, 9)}",
            prose(i, 9),
        )
    add_page(
        "http://small.example/", f"{boilerplate}<p>Alone</p>", "All about us Alone"
    )
    add_page("http://plain.example/null", None, "")
    add_page(
        "http://plain.example/long",
        f"{boilerplate}<p>{prose(0, 50_000)}",
        prose(0, 50_000),
    )

    pages_df = with_conflicting_columns(table(spark, SCHEMA, [*pages, pages[0]]))
    result = extract_main_text(pages_df)
    assert (
        result.columns == [*pages_df.columns, "text"]
        and result.count() == len(pages) + 1
    )
    rows_by_id = collect_by_id(result, "page_id")
    assert [rows_by_id[i].text for i in range(len(pages))] == expected


def test_template_page_counts_match_reference(spark):
    def make_blocks(i: int) -> list[str]:
        return [
            f'<div class="{name}">{name} {i % n}</div>'
            for name, n in (("a", 1), ("b", 3), ("c", 7))
            if i % 5 != n
        ]

    pages = [
        (
            i,
            f"//host{i % 2}/",
            f"<article>{prose(i, 20)}</article>{''.join(make_blocks(i))}",
        )
        for i in range(50)
    ]
    contents = Counter(
        (f"host{i % 2}", "content", block)
        for i in range(50)
        for block in make_blocks(i)
    )
    shapes = Counter(
        (f"host{i % 2}", "shape", block.partition(">")[0])
        for i in range(50)
        for block in make_blocks(i)
    )
    actual = (
        detect_site_templates(table(spark, SCHEMA, pages + pages[:9]))
        .select("host", "kind", "n_pages")
        .collect()
    )
    assert sorted(actual) == sorted(
        (host, kind, n) for (host, kind, _), n in (contents + shapes).items() if n >= 4
    )


def test_extracts_sample_articles_without_markup_hints(spark, medium_dir):
    def extract_article(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table(spark, medium_dir, "pages")
    rows = extract_main_text(pages, use_markup=False).collect()
    n_articles = Counter(
        host
        for host, _ in {
            (row.url.split("/")[2].lower(), extract_article(row.html)) for row in rows
        }
    )
    large_host_rows = [
        row for row in rows if n_articles[row.url.split("/")[2].lower()] >= 4
    ]
    assert len(large_host_rows) > len(rows) / 2 and all(
        row.text == extract_article(row.html) for row in large_host_rows
    )
    assert all(
        row.text == extract_article(row.html)
        for row in extract_main_text(pages).collect()
    )


def test_empty_input(spark):
    assert extract_main_text(table(spark, SCHEMA, [])).collect() == []
