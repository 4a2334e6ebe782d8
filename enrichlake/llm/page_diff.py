"""Extract each web page's main text by diffing it against the nearest URL on the same host.

Pages with adjacent paths usually share a template. Their lines are aligned by longest common
subsequence and the shared lines are removed. The remaining lines locate the article.

Two corrections are applied to the plain diff. Boilerplate that varies between pages, such as ads
and comments, is never shared, so it is removed based on its markup or its position outside the
article. Two articles may also share a paragraph, so a shared line is kept if its markup matches
the article's content.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from os.path import commonprefix
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichlake.llm.alignment import find_lcs_positions
from enrichlake.llm.batches import Rows, map_rows
from enrichlake.llm.columns import text_or_empty, url_host, url_path
from enrichlake.llm.html_lines import HEADING_TAGS, Block, Line, parse_html_lines
from enrichlake.llm.ordering import get_adjacent_values

_MIN_UNIQUE_RATIO = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text from each row of ``page_id``, ``url``, ``html``.

    Returns ``page_id``, ``url``, ``text`` (blocks joined by newlines), ``partner_path`` (the
    reference page used for the diff) and ``n_shared_lines`` (the number of lines aligned with it).

    Of the two adjacent paths in sort order, the reference is the one with the longer common prefix,
    or the earlier one on a tie. Duplicates of the page are skipped. If several pages share a path,
    the one with the smallest array of line hashes represents it. Pages without a reference, such
    as those with a null URL, are extracted from markup alone. Null or empty HTML produces empty
    text, and long pages are not truncated. There is one output row per input row, including
    duplicates and rows with null ids. Empty input produces empty output.

    Only line hashes are sorted, using range partitioning to split large hosts. The HTML is shuffled
    once.
    """

    def fingerprint_pages(rows: Rows) -> Rows:
        return (
            (host, path, line_hashes(parse_html_lines(html)))
            for host, path, html in rows
        )

    def extract_articles(rows: Rows) -> Rows:
        for page_id, url, path, html, *adjacent in rows:
            candidates = [(page["path"], page["hashes"]) for page in adjacent if page]
            candidates.sort(
                key=lambda candidate: -len(commonprefix([path, candidate[0]]))
            )
            yield page_id, url, *diff_page(parse_html_lines(html), candidates)

    url = F.make_valid_utf8("url")
    keyed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        url.alias("url"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        text_or_empty("html"),
    )
    pages_with_host = keyed_pages.where(F.col("host") != "").select(
        "host", "path", "html"
    )
    fingerprints = (
        map_rows(
            pages_with_host,
            fingerprint_pages,
            "host string, path string, hashes array<int>",
        )
        .where(F.size("hashes") > 0)
        .groupBy("host", "path")
        .agg(F.min("hashes").alias("hashes"))
    )
    adjacent = get_adjacent_values(
        fingerprints, "host", "path", F.struct("path", "hashes")
    )
    joined = keyed_pages.join(
        adjacent.hint("shuffle_hash"), ["host", "path"], "left"
    ).select("page_id", "url", "path", "html", "before", "after")
    schema = "page_id bigint, url string, text string, partner_path string, n_shared_lines bigint"
    return map_rows(joined, extract_articles, schema)


def diff_page(
    lines: Sequence[Line], candidates: Iterable[tuple[str, Sequence[int]]]
) -> tuple[str, str | None, int]:
    """Diff a page against the first candidate that is not a duplicate of it.

    Returns the article text, that candidate's path (or None) and the number of shared lines.
    """
    hashes = line_hashes(lines)
    for path, candidate_hashes in candidates:
        shared = set(find_lcs_positions(hashes, candidate_hashes))
        if not _is_duplicate_page(lines, shared):
            return _extract_article(lines, shared), path, len(shared)
    return _extract_article(lines, set()), None, 0


def line_hashes(lines: Sequence[Line]) -> list[int]:
    """Return a signed 32-bit hash of each line's text, which is sufficient for alignment."""
    return [crc32(line.text.encode()) - 2**31 for line in lines]


def _is_duplicate_page(lines: Sequence[Line], shared: set[int]) -> bool:
    """Check whether the page has no unique content, or the same title and little unique content."""
    lengths = {i: len(line.text) for i, line in enumerate(lines) if _is_content(line)}
    n_unique_chars = sum(length for i, length in lengths.items() if i not in shared)
    same_title = any(lines[i].block.tag == "title" for i in shared)
    return n_unique_chars <= (
        _MIN_UNIQUE_RATIO * sum(lengths.values()) if same_title else 0
    )


def _is_content(line: Line) -> bool:
    block = line.block
    if block.is_furniture:
        landmark = block.article or block.main
        return block.tag == "h1" and landmark is not None and not landmark.is_furniture
    return not line.is_links or block.tag == "p" or block.tag in HEADING_TAGS


def _extract_article(lines: Sequence[Line], shared: set[int]) -> str:
    content = {i: line for i, line in enumerate(lines) if _is_content(line)}
    content = _filter_to_landmark(content)
    unique = {i: line for i, line in content.items() if i not in shared} or content
    if not unique:
        return ""
    prose_chars = Counter()
    for line in unique.values():
        is_prose = not line.is_links and line.block.tag != "h1"
        prose_chars[line.block.container] += len(line.text) if is_prose else 0
    body = _find_body_block(prose_chars)
    same_style = [
        body,
        *(container for container in prose_chars if container.style == body.style),
    ]
    sections = [body.article] if body.article else same_style
    article_range = (
        _line_range(body.article)
        if body.article
        else _article_line_range(sections, unique)
    )

    # A container that spans the whole page cannot separate the article from the template.
    visible = [i for i, line in enumerate(lines) if line.block.tag != "title"]
    if not (body.article or body.is_content) and {visible[0], visible[-1]} <= {
        *_line_range(body)
    }:
        body_indices = range(min(unique), max(unique))
    else:
        body_indices = {i for section in sections for i in _line_range(section)}
    name_hashes = {
        body.naming,
        *(line.block.naming for i, line in unique.items() if i in body_indices),
    }

    def matches_article_markup(i: int, block: Block) -> bool:
        return i in body_indices and (block.tag == "h1" or block.naming in name_hashes)

    return "\n".join(
        line.text
        for i, line in content.items()
        if i in article_range and (i in unique or matches_article_markup(i, line.block))
    )


def _find_body_block(prose_chars: Counter) -> Block:
    """Find the block containing the article body.

    Starts at the container with the most prose and expands to its outermost ancestor below
    ``<body>`` that also has prose or is marked as content, if any.
    """
    [(body, _)] = prose_chars.most_common(1)
    ancestor = body.parent
    while ancestor and ancestor.tag not in ("body", "html", ""):
        if ancestor.is_content or prose_chars[ancestor]:
            body = ancestor
        ancestor = ancestor.parent
    return body


def _filter_to_landmark(content: dict[int, Line]) -> dict[int, Line]:
    """Keep lines in articles with a headline, falling back to the main landmark, then all lines."""
    h1_articles = {
        line.block.article for line in content.values() if line.block.tag == "h1"
    } - {None}
    article_lines = {
        i: line for i, line in content.items() if line.block.article in h1_articles
    }
    return (
        article_lines
        or {i: line for i, line in content.items() if line.block.main}
        or content
    )


def _line_range(block: Block) -> range:
    return range(block.first_line, block.end_line)


def _article_line_range(sections: Sequence[Block], unique: dict[int, Line]) -> range:
    """Return the line range from the article's headline, if any, to the end of its last section."""
    start = min(s.first_line for s in sections)
    end = max(s.end_line for s in sections)
    headlines = [i for i, line in unique.items() if line.block.tag == "h1" and i < end]
    return range(min(start, headlines[-1]) if headlines else start, end)
