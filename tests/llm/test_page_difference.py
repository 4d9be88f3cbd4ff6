"""Tests for main text extraction on synthetic pages, and for LCS alignment against a dynamic programming reference."""

import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings, strategies

from rainloom.llm import queries
from rainloom.llm.html_lines import extract_page_lines
from rainloom.llm.page_difference import find_lcs_positions, extract_main_text
from rainloom.sources.tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import prose

SEQUENCES = strategies.lists(strategies.integers(0, 5), max_size=30)


def _make_pages(spark, rows):
    return create_local_dataframe(spark, rows, "page_id long, url string, html string")


def _make_unstructured_html(template: str, article: str) -> str:
    """Build a page without semantic markup, so its template can only be detected by comparing pages."""
    return f"<div>Welcome to {template}</div><div>{prose(template, 8)}</div><p>{article}</p><div>© {template}</div>"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = Counter()
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            lengths[i, j] = (
                lengths[i - 1, j - 1] + 1
                if left_item == right_item
                else max(lengths[i - 1, j], lengths[i, j - 1])
            )
    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[position] in right_iter for position in positions
    )
    assert len(positions) == lengths[len(left) - 1, len(right) - 1]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>T</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>no --><p>Yes",
            ["Yes"],
        ),
        (
            "<p> a&amp;b\n\t<b>bo</b>ld &#x1F600;&lt;i&gt; <p><b>open<br><p>1 < 2",
            ["a&b bold 😀<i>", "open", "1 < 2"],
        ),
        (
            "<nav><ul><li>a<li>b</nav><div class='ad'><div>buy</div>now</div><div class='read'>kept</div>",
            ["kept"],
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1>Share</header><p>Body</article>",
            ["Title", "Body"],
        ),
        (
            "<div class='has-sidebar'>kept<aside>x</aside><div id='userComments'>y</div><form>z</form></div>",
            ["kept"],
        ),
        ("<p hidden>x<p role='alert'>y<p style='display: none'>z<p>kept", ["kept"]),
        (
            "<p><a href=/a>Home</a> | <a href=/b>Blog</a><p>See <a href=/c>this</a>",
            ["See this"],
        ),
        (f"<form>x<main>kept &#{'9' * 5000};</main></form>", ["kept \ufffd"]),
        (
            "<ul><li class='ad'>x<li>kept</ul></div></span><![odd[ x ]]><p>end",
            ["kept", "end"],
        ),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_content_lines_from_html(html, expected):
    assert [line.text for line in extract_page_lines(html)] == expected


def test_removes_template_shared_with_nearest_page(spark):
    # Disable AQE coalescing so the large host spans all shuffle partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sections = [("big", f"section{n}") for n in range(30)] + [("small", "section0")]
    url_parts = [(host, section, page) for host, section in sections for page in "ab"]
    rows = [
        (
            i,
            f"https://{host}.example.org/{section}/{page}",
            _make_unstructured_html(host + section, prose(i, 20)),
        )
        for i, (host, section, page) in enumerate(url_parts)
    ]
    actual = sorted(extract_main_text(_make_pages(session, rows)).collect())
    assert [(row.text, row.n_template_lines) for row in actual] == [
        (prose(i, 20), 3) for i in range(len(rows))
    ]


def test_preserves_article_text_for_duplicate_pages_and_shared_paragraphs(spark):
    def make_article_html(seed: int) -> str:
        return f"<div>{seed} visitors</div><article><p>{prose(seed, 30)}<p>Both say this.<div>Print me</div></article>"

    rows = [
        (1, "http://a.org/1", _make_unstructured_html("a", "Copied")),
        (2, "https://A.org/1?x#y", _make_unstructured_html("a", "Copied")),
    ]
    rows = [(i, url, html.replace("Copied", prose(0, 20))) for i, url, html in rows]
    rows.append((3, "http://a.org/2", _make_unstructured_html("a", prose(3, 20))))
    rows += [(4, "b.org/1", make_article_html(4)), (5, "b.org/2", make_article_html(5))]
    texts = [
        row.text
        for row in sorted(extract_main_text(_make_pages(spark, rows)).collect())
    ]
    assert texts == [
        prose(0, 20),
        prose(0, 20),
        prose(3, 20),
        *(f"{prose(i, 30)}\nBoth say this." for i in (4, 5)),
    ]


def test_skips_near_duplicates_when_choosing_comparison_page(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    story = prose("story", 100)
    pages = [
        ("a.org/blog/1", "blog", prose(1, 20)),
        ("a.org/blog/2", "blog", prose(2, 20)),
    ]
    pages += [
        (f"a.org/news/{n:02}", "news", f"{story}\nDay {n // 2}\nView {n}")
        for n in range(12)
    ]
    pages.append(("a.org/news/other", "news", prose(3, 20)))
    # Each of these pages is a near-duplicate of its adjacent pages only.
    pages += [
        (f"b.org/{n}", "b", "\n".join(f"{n + i:02} {story}" for i in range(15)))
        for n in range(3)
    ]
    pages += [(f"c.org/{n}", "c", f"{story}\nView {n}") for n in range(3)]
    rows = [
        (i, url, _make_unstructured_html(site, text.replace("\n", "<p>")))
        for i, (url, site, text) in enumerate(pages)
    ]
    actual = sorted(extract_main_text(_make_pages(session, rows)).collect())
    assert [row.text for row in actual[:15]] == [text for _, _, text in pages[:15]]
    assert [row.n_template_lines for row in actual] == [3] * 15 + [16, 0, 16] + [0] * 3


def test_handles_edge_cases(spark):
    lines = [[prose((page, n), 3) for n in range(3000)] for page in (0, 1)]
    long_pages = [
        (6 + page, f"http://b.org/{page}", "<div>" + "<div>Rule<div>".join(lines[page]))
        for page in (0, 1)
    ]
    rows = [
        (1, "http://a.org/", None),
        (2, "http://a.org/", ""),
        (None, None, "<p>No URL"),
        (4, "::", "plain"),
    ]
    rows += [*long_pages, long_pages[0]]
    actual = extract_main_text(
        corpus.with_conflicting_columns(_make_pages(spark, rows)).selectExpr(
            "*", "0 AS text"
        )
    ).collect()
    expected = ["", "", "No URL", "plain", *map("\n".join, [*lines, lines[0]])]
    assert Counter((row.page_id, row.text) for row in actual) == Counter(
        zip([row[0] for row in rows], expected)
    )
    assert (
        corpus.preserves_conflicting_columns(actual)
        and extract_main_text(_make_pages(spark, [])).isEmpty()
    )


def test_query_extracts_exact_article_text(spark, tables):
    html_by_id = {
        row.page_id: row.html or ""
        for row in spark.read.parquet(f"{tables}/pages.parquet").collect()
    }
    actual = queries.page_main_text(spark, tables).collect()
    assert len(actual) == len(html_by_id)
    for row in actual:
        blocks = re.split(
            r"(?:</?\w+>)+",
            html_by_id[row.page_id]
            .partition("<article>")[2]
            .partition("</article>")[0],
        )
        assert row.text == "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        assert row.n_chars == len(row.text)
