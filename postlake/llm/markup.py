"""A lenient HTML parser that builds a tree of block elements and text nodes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

# HTML tags by category.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Deeper elements are flattened into their ancestor, as in browsers. Their text is preserved.
_MAX_DEPTH = 100

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"<(?:({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")

Attributes = dict[str, str]


@dataclass
class Text:
    """The text between two block boundaries, with the number of characters inside links."""

    value: str
    linked: int


@dataclass(eq=False)
class Element:
    tag: str
    attributes: Attributes
    children: list[Element | Text] = field(default_factory=list)

    def texts(self) -> Iterator[Text]:
        for child in self.children:
            if isinstance(child, Text):
                yield child
            else:
                yield from child.texts()

    def elements(self) -> list[Element]:
        return [child for child in self.children if isinstance(child, Element)]

    def contains(self, tag: str) -> bool:
        return self.tag == tag or any(child.contains(tag) for child in self.elements())


class Page:
    """A parsed HTML page with its ``root`` element, ``title`` and link targets (``links``).

    Character references are decoded and whitespace is collapsed. Text is dropped from scripts,
    styles, comments, hidden elements and inline elements for which ``skip(tag, attributes)`` is
    true. Missing or unmatched end tags and truncated input are tolerated.
    """

    def __init__(
        self, html: str, skip: Callable[[str, Attributes], bool] | None = None
    ):
        self.root = Element("body", {})
        self.title: str | None = None
        self.links: list[str] = []
        self._skip = skip
        # Each open element's tag and the node that receives its content (None if hidden).
        self._stack: list[tuple[str, Element | None]] = [("body", self.root)]
        self._open_counts: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False

        tokens = iter(
            _TOKEN_PATTERN.split("<!>" + html.removeprefix("\N{BYTE ORDER MARK}"))[1:]
        )
        for raw_tag, raw_text, closing_slash, tag, tag_body, text in zip(*[tokens] * 6):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), tag_body)
            elif raw_tag and self.title is None and raw_tag.lower() == "title":
                self.title = " ".join(_unescape_html(raw_text).split())
            if text and self._stack[-1][1]:
                self._pieces.append(_unescape_html(text))
                if self._in_link:
                    self._linked += len(self._pieces[-1])
        self._end_block()

    def _start(self, tag: str, tag_body: str) -> None:
        if tag in _NO_CONTENT_TAGS:
            return
        if tag in _BREAK_TAGS:
            self._end_block()
            return
        attributes = _parse_attributes(tag_body) if tag_body else {}
        hidden = tag in _HIDDEN_TAGS or bool(attributes and _is_hidden(attributes))
        if tag in BLOCK_TAGS:
            self._start_block(Element(tag, attributes), hidden)
            return
        if tag == "a" and "href" in attributes:
            self._in_link = True
            self.links.append(_unescape_html(attributes["href"]))
        if tag_body.endswith("/"):
            return
        if self._skip and not (self._open_counts["pre"] or hidden):
            hidden = self._skip(tag, attributes)
        if hidden or self._open_counts[tag]:
            self._push(tag, None if hidden else self._stack[-1][1])

    def _start_block(self, element: Element, hidden: bool) -> None:
        self._end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(element.tag, ())
        while (
            current_tag := self._stack[-1][0]
        ) == "p" or current_tag in tags_to_close:
            self._pop()
        node = None if hidden else self._stack[-1][1]
        if node and len(self._stack) < _MAX_DEPTH:
            node.children.append(element)
            node = element
        self._push(element.tag, node)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in HEADING_TAGS and self._stack[-1][0] in HEADING_TAGS:
            tag = self._stack[-1][0]
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _push(self, tag: str, node: Element | None) -> None:
        self._stack.append((tag, node))
        self._open_counts[tag] += 1

    def _pop(self) -> str:
        if self._stack[-1][0] in BLOCK_TAGS:
            self._end_block()
            self._in_link = False
        tag, _ = self._stack.pop()
        self._open_counts[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (node := self._stack[-1][1]):
            if value := " ".join("".join(self._pieces).split()):
                node.children.append(Text(value, min(self._linked, len(value))))
            self._pieces, self._linked = [], 0


def _parse_attributes(tag_body: str) -> Attributes:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(tag_body))
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _is_hidden(attributes: Attributes) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
