"""Tests for main text extraction on pages with known articles. All pages and URLs are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings, strategies

from enrichlake.llm import queries
from enrichlake.llm.alignment import find_lcs_positions
from enrichlake.llm.html_lines import parse_html_lines
from enrichlake.llm.page_diff import diff_page, extract_main_text, line_hashes
from tests.llm.support import NO_COALESCE_CONF, generate_text, with_conflicting_columns
from tests.support import assert_rows, configured, create_df, run_sql

LAYOUTS = {
    "semantic": """<title>{title}</title><header><h1>Site</h1></header><nav>{links}</nav>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{advert}</div>
        <section id="comments"><article><p>{comment}</p></article></section></article></main>
        <aside>{advert}</aside><form><label>Mail</label><button>Go</button></form>
        <footer>{notice}</footer><script>var s = "<p>no</p>";</script><style>p {{}}</style>""",
    "named": """<body class="has-sidebar"><form id="page"><div class="cookieBanner">{notice}</div>
        <div id="menu">{links}</div><div class="post"><h1>{title}</h1><div class="text">{body}</div>
        </div><div class="sidebar">{advert}</div><div class="comment">{comment}</div></form>""",
    "meaningless": """<div class="k1">{notice}</div><div class="k2">{links}</div>
        <div class="k3">{advert}</div><div class="k4"><h1>{title}</h1>{body}
        <p class="k5">Thank you for reading.</p></div><div class="k6"><p>{comment}</p></div>""",
    "table": """<table><tr><td>{notice}<tr><td>{links}<td><h1>{title}</h1>{body}
        <tr><td>All rights reserved</table>""",
    "flat": "<body><p>Welcome</p><p>{notice}</p><h1>{title}</h1>{body}<p>Goodbye</p></body>",
}


def generate_line(seed: int, n_words: int) -> str:
    return " ".join(generate_text(seed, n_words).split())


def generate_page(layout: str, seed: int, quote: str | None = None) -> tuple[str, str]:
    """Return a page's HTML and article text, optionally including a quoted paragraph."""
    blocks = [
        generate_line(seed, 5),
        generate_line(seed + 1, 60),
        quote,
        generate_line(seed + 2, 40),
    ]
    title, *paragraphs = filter(None, blocks)
    markup = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links="".join(
            f'<li><a href="/{n}">{generate_line(seed + n, 2)}</a>' for n in range(3, 6)
        ),
        advert=generate_line(seed + 6, 12),
        comment=generate_line(seed + 7, 30),
        notice=generate_line(9001, 150),
    )
    return markup, "\n".join([title, *paragraphs])


def extract_content(markup: str, *partners: str) -> tuple:
    partner_hashes = [
        (str(index), line_hashes(parse_html_lines(partner)))
        for index, partner in enumerate(partners)
    ]
    return diff_page(parse_html_lines(markup), partner_hashes)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(*[strategies.lists(strategies.integers(0, 6), max_size=25)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = (left[i] == right[j]) + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_and_preserves_shared_quote(layout):
    (markup, article), (partner, _) = (
        generate_page(layout, seed, generate_line(9002, 30)) for seed in (100, 200)
    )
    assert extract_content(markup, partner)[0] == article


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_without_partner_requires_descriptive_markup(layout):
    markup, article = generate_page(layout, 100)
    assert (extract_content(markup)[0] == article) == (layout in ("semantic", "named"))


def test_preserves_table_cells_shared_between_articles():
    def build_table_page(name: str) -> str:
        return f"<p>Site<div class=a><p>About {name}<table><td>Open<td>Yes</table></div><p>End"

    assert (
        extract_content(build_table_page("Ana"), build_table_page("Bo"))[0]
        == "About Ana\nOpen\nYes"
    )


def test_falls_back_to_next_partner_when_first_is_duplicate():
    markup, article = generate_page("flat", 100)
    assert extract_content(markup, markup, generate_page("flat", 200)[0]) == (
        article,
        "1",
        3,
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a&amp;lt;\n\t<b>b</b>c&nbsp;&#x1F642;<p>d<br>e", "a&lt; bc 🙂\nd\ne"),
        (
            "<p>a <a href=x>link</a><!-- <p>no --><span hidden>no</span></i> b",
            "a link b",
        ),
        ("<p><b>one<p>two</b> more</p></div><p>1 < 2", "one\ntwo more\n1 < 2"),
        ("<p>again</p><p>again</p><svg><title>no</title></svg>", "again\nagain"),
        ("<p>kept<script>never closed", "kept"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
        ("<p>a <svg><g><g><text>no</text></g></g></svg> b<p hidden>no<p>c", "a b\nc"),
        (
            "<div><h2>a</h2><section><p>longest</p></section><p>b</p></div><p>c",
            "a\nlongest\nb",
        ),
        (
            "<div id=content><div class=x>longest</div><div class=y>b</div></div>c",
            "longest\nb",
        ),
        (
            "<div class=with-ads><article><h1>a</h1></article></div><footer>much more</footer>",
            "a",
        ),
    ],
    ids=range(12),
)
def test_handles_html_edge_cases(markup, text):
    assert extract_content(markup)[0] == text


def test_pairs_pages_by_path_within_host_across_partitions(spark):
    paths = [
        f"/{section}/{number:02}"
        for section in ("news", "shop")
        for number in range(10, 30)
    ]
    pages = {
        path: generate_page("flat" if n < 20 else "table", 10 * n)
        for n, path in enumerate(paths)
    }
    rows = [
        (n, f"https://example.org{path}#top", pages[path][0])
        for n, path in enumerate(paths)
    ]
    rows.append((99, "https://example.com/news/15a", "<p>Another host</p>"))
    partners = [paths[n + 1 if n % 10 == 0 else n - 1] for n in range(len(paths))]
    expected = [(pages[path][1], partner) for path, partner in zip(paths, partners)]
    with configured(spark, NO_COALESCE_CONF):
        actual_df = extract_main_text(create_pages_df(spark, rows)).select(
            "text", "partner_path"
        )
        assert_rows(actual_df, [*expected, ("Another host", None)])


def test_handles_edge_case_rows(spark):
    (first_html, first_text), (second_html, second_text) = generate_page(
        "flat", 100
    ), generate_page("flat", 200)
    long_page_lines = [f"Line {n}" for n in range(20_000)]
    cases = [
        (1, "http://example.org/a", first_html, first_text),
        (1, "http://example.org/a", first_html, first_text),
        (None, "https://WWW.example.org/a", first_html, first_text),
        (2, "http://example.org/ab", None, ""),
        (3, "http://example.org/ac", "", ""),
        (4, "http://example.org/b", second_html, second_text),
        (5, None, "<p>No address</p>", "No address"),
        (6, "", "<p>No address</p>", "No address"),
        (
            7,
            "http://example.net/1",
            "<p>Top<p>" + "<p>".join(long_page_lines),
            "\n".join(long_page_lines),
        ),
        (8, "http://example.net/2", "<p>Top<p>Short", "Short"),
    ]
    actual_df = extract_main_text(create_pages_df(spark, [case[:3] for case in cases]))
    assert_rows(
        actual_df.select("page_id", "url", "text"),
        [(*case[:2], case[3]) for case in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, markup in run_sql(sample_dir, "SELECT page_id, html FROM pages")[1]:
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, text, len(text)))
    actual_df = queries.page_texts(spark, sample_dir)
    assert_rows(actual_df.select("page_id", "text", "n_chars"), expected)
