"""Parse a web page into text blocks, each with its path of block-level tags from the root."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)
_MARKABLE_INLINE_TAGS = frozenset("a b em i ins small span strong sup time".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in an element's naming attributes that indicate boilerplate rather than article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alertdialog banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination paywall popup promo related replies reply share sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Words after these qualifiers describe a topic or layout, as in "tag-social" or "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TAG_START = re.compile(r"<[a-zA-Z!/?]")
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """A tree node shared by all elements with the same sequence of tags and names from the root."""

    tag: str
    parent: TagPath | None = None
    is_marked: bool = False
    in_article: bool = False
    children: dict[tuple, TagPath] = field(default_factory=dict, repr=False)


class Block(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    is_silent: bool
    is_link: bool


class PageOutline(HTMLParser):
    """HTML parser that collects ``blocks`` in page order and ``paths`` in parent-first order.

    Unclosed and unmatched tags are tolerated. A single ``<br>`` is treated as whitespace; two in a
    row end a block.
    """

    def __init__(self, html: str):
        super().__init__()
        self.paths = [TagPath("")]
        self.blocks: list[Block] = []
        self._open = [_Element("", self.paths[0], False, False)]
        self._open_by_tag: dict[str, list[_Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
        # Drop an unterminated tag, as browsers do. close() would reparse it from every later "<".
        if not _TAG_START.match(self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1].path.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
            self._push(tag, dict(attrs))
        elif tag in _NON_TEXT_TAGS or tag in _MARKABLE_INLINE_TAGS:
            self._push(tag, dict(attrs))
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def handle_endtag(self, tag: str) -> None:
        if not self._open_by_tag.get(tag):
            return
        element = self._open_by_tag[tag][-1]
        is_formatting_only = not (
            tag in _BLOCK_TAGS or element.is_silent or element.is_link
        )
        # As in browsers, closing a formatting tag does not close a block opened inside it.
        if not is_formatting_only or element.path is self._open[-1].path:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_silent:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) if element.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        path, (names, markers) = parent.path, _extract_names_and_markers(
            tag, attributes
        )
        # A header inside an article contains the headline, so it is not boilerplate.
        is_boilerplate = bool(markers - {"header"} if path.in_article else markers)
        skip_text = parent.is_silent or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if tag not in _BLOCK_TAGS:
            # Inside <pre>, names such as "comment" are only used for syntax highlighting.
            skip_text |= is_boilerplate and not self._open_by_tag["pre"]
        elif (tag, names) in path.children:
            path = path.children[tag, names]
        else:
            is_boilerplate &= tag not in ("html", "body", "main")
            path = TagPath(
                tag, path, is_boilerplate, path.in_article or tag == "article"
            )
            parent.path.children[tag, names] = path
            self.paths.append(path)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._open.append(_Element(tag, path, skip_text, is_link))
        self._open_by_tag[tag].append(self._open[-1])

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_by_tag[closed_tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _extract_names_and_markers(
    tag: str, attributes: dict[str, str | None]
) -> tuple[frozenset[str], set[str]]:
    """Return the words in an element's names, and any boilerplate markers among them or its tag."""
    names, markers = set(), {tag} & _BOILERPLATE_TAGS
    for attribute in attributes.keys() & _NAMING_ATTRIBUTES:
        # A heading's id usually repeats its text, so it is not checked for markers.
        check_markers = attribute != "id" or tag not in _HEADINGS
        for name in (attributes[attribute] or "").split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            names.update(words)
            if check_markers:
                unqualified_words = takewhile(
                    lambda word: word not in _QUALIFIERS, words
                )
                markers |= _BOILERPLATE_KEYWORDS.intersection(unqualified_words)
    return frozenset(names), markers


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
