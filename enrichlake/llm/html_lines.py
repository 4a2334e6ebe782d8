"""Parse a page's visible text into lines, one per block, annotated with markup metadata."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, zip_longest
from typing import NamedTuple

# HTML elements, grouped by their effect on text flow.
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark
    nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr
    """.split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea video
    """.split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = HEADING_TAGS | {
    *"address blockquote dd dl dt figcaption figure li ol p pre ul".split()
}
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav title".split())
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disqus foot footer gdpr header masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply respond search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split()
)
# Exact class names or ids that identify an article's container.
_CONTENT_NAMES = set("article content entry main main-content post story".split())

# Match a comment, raw text element, tag or declaration. Each may be truncated by the end of the
# input, so a match never fails after a long scan.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|textarea)(?=[\s>]).*?(?:</\1[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Block:
    """A block-level HTML element.

    Attributes:
        tag: the tag name.
        parent: the enclosing block.
        style: hash of the tags and classes of this block and its ancestors.
        naming: hash of the classes and ids of this block and its ancestors.
        is_furniture: whether this block or an ancestor is marked as boilerplate.
        is_content: whether this is the main landmark or has an article container's class or id.
        container: the nearest ancestor or self that groups text blocks without being one.
        article: the outermost ancestor or self marked as an article.
        main: the nearest ancestor or self marked as the main landmark.
        first_line, end_line: the half-open range of line indices within this block.
    """

    tag: str
    parent: "Block | None" = None
    style: int = 0
    naming: int = 0
    is_furniture: bool = False
    is_content: bool = False
    container: "Block | None" = None
    article: "Block | None" = None
    main: "Block | None" = None
    first_line: int = 0
    end_line: int = 0


class Line(NamedTuple):
    """A line of text, its innermost block, and whether it is almost entirely link text."""

    text: str
    block: Block
    is_links: bool


def parse_html_lines(html: str) -> list[Line]:
    """Return lines in document order, with character references decoded and whitespace collapsed.

    Malformed HTML is tolerated: unclosed elements are closed with their parents, and unmatched
    end tags are ignored.
    """
    parser = _LineParser()
    parts = _MARKUP_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    for text, slash, tag, raw_attrs in zip_longest(
        *(parts[i::5] for i in (0, 2, 3, 4))
    ):
        if text:
            parser.add_text(text)
        if slash:
            parser.end_element(tag.lower())
        elif tag:
            parser.start_element(tag.lower(), raw_attrs)
    parser.close()
    _propagate_boilerplate(parser.blocks, parser.lines)
    return parser.lines


@dataclass(slots=True)
class _OpenElement:
    tag: str
    block: Block
    is_unseen: bool
    is_link: bool


class _LineParser:
    def __init__(self):
        root = Block("")
        root.container = root
        self.blocks, self.lines = [root], []
        self.open = [_OpenElement("", root, False, False)]
        self.n_open = Counter()
        self.pieces, self.n_link_chars = [], 0

    def start_element(self, tag: str, raw_attrs: str) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        closes_sibling = self.open[-1].tag == tag and (
            tag == "p" or tag in _IMPLIED_END_TAGS
        )
        if closes_sibling or is_block and not self.open[-1].is_unseen:
            self._end_line()
            self._end_implied(tag)
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and raw_attrs.endswith("/"):
            return
        parent = self.open[-1]
        attrs = _parse_attributes(raw_attrs) if raw_attrs else {}
        is_hidden = (
            parent.is_unseen
            or tag in _SKIPPED_TAGS
            or bool(attrs)
            and _is_hidden(attrs)
        )
        block = (
            self._new_block(tag, attrs)
            if is_block and not parent.is_unseen
            else parent.block
        )
        is_link = "href" in attrs if tag == "a" else parent.is_link
        self.open.append(_OpenElement(tag, block, is_hidden, is_link))
        self.n_open[tag] += 1

    def end_element(self, tag: str) -> None:
        # An inline end tag must not cross a block boundary, or it would close paragraphs early.
        if (
            tag in _INLINE_TAGS
            and self.open[-1].tag not in _INLINE_TAGS
            and not self.open[-1].is_unseen
        ):
            return
        if self.n_open[tag]:
            while self._end_innermost() != tag:
                pass

    def add_text(self, escaped_text: str) -> None:
        if not self.open[-1].is_unseen:
            self.pieces.append(unescape(escaped_text))
            if self.open[-1].is_link:
                self.n_link_chars += sum(map(str.isalnum, self.pieces[-1]))

    def close(self) -> None:
        while self.open:
            self._end_innermost()

    def _end_implied(self, tag: str) -> None:
        to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (current := self.open[-1].block.tag) in to_close
            or current == "p"
            and tag != "br"
        ):
            self._end_innermost()

    def _end_innermost(self) -> str:
        element = self.open[-1]
        if len(self.open) == 1 or element.block is not self.open[-2].block:
            self._end_line()
            element.block.end_line = len(self.lines)
        self.n_open[element.tag] -= 1
        return self.open.pop().tag

    def _end_line(self) -> None:
        if not self.pieces:
            return
        text = "".join(self.pieces).strip()
        # ASCII space is the only printable whitespace, so most lines can skip the split.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            n_link_chars = self.n_link_chars
            is_links = n_link_chars > 0 and n_link_chars >= 0.8 * sum(
                map(str.isalnum, text)
            )
            self.lines.append(Line(text, self.open[-1].block, is_links))
        self.pieces, self.n_link_chars = [], 0

    def _new_block(self, tag: str, attrs: dict[str, str]) -> Block:
        parent = self.open[-1].block
        role = attrs.get("role")
        is_named = "class" in attrs or "id" in attrs or role is not None
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or is_named and _has_boilerplate_name(tag, attrs)
        )
        style_hash = hash((parent.style, tag, attrs.get("class")))
        name = attrs.get("class") or tag not in _TEXT_BLOCK_TAGS and attrs.get("id")
        name_hash = hash((parent.naming, name)) if name else parent.naming
        block = Block(tag, parent, style_hash, name_hash, is_boilerplate)
        is_article = "article" in (tag, role) or attrs.get("itemprop") == "articleBody"
        block.container = parent.container if tag in _TEXT_BLOCK_TAGS else block
        block.article = parent.article or (block if is_article else None)
        block.main = block if "main" in (tag, role) else parent.main
        names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
        block.is_content = block.main is block or not _CONTENT_NAMES.isdisjoint(names)
        block.first_line = len(self.lines)
        self.blocks.append(block)
        return block


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }


def _has_boilerplate_name(tag: str, attrs: dict[str, str]) -> bool:
    # Ignore a heading's id, which is usually a slug of its text.
    keys = ["class"] if tag in HEADING_TAGS else ["class", "id", "role"]
    names = (attrs.get(key, "") for key in keys)
    return not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_WORD_PATTERN.findall(" ".join(names)))
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )


def _propagate_boilerplate(blocks: list[Block], lines: list[Line]) -> None:
    """Propagate boilerplate flags to descendants, except from wrappers such as ``has-sidebar``.

    A wrapper contains the headline plus most of the text or the entire article or main landmark.
    """
    cum_chars = [0, *accumulate(len(line.text) for line in lines)]
    cum_headlines = [0, *accumulate(line.block.tag == "h1" for line in lines)]
    landmark_ancestors = set()
    for block in (b.article or b.main for b in blocks if b.tag == "h1"):
        while block and block not in landmark_ancestors:
            landmark_ancestors.add(block)
            block = block.parent

    def is_wrapper(block: Block) -> bool:
        start, end = block.first_line, block.end_line
        has_most_text = 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
        return cum_headlines[end] > cum_headlines[start] and (
            has_most_text or block in landmark_ancestors
        )

    for block in blocks[1:]:
        if block.is_furniture and (
            block.tag == "form" or block.tag not in _BOILERPLATE_TAGS
        ):
            block.is_furniture = block.tag not in ("html", "body") and not is_wrapper(
                block
            )
        block.is_furniture |= block.parent.is_furniture
