"""Markup-based detection and removal of boilerplate such as menus, ads, notices and comments.

These elements often vary between pages, so cross-page comparison alone would misclassify them as
content.
"""

from __future__ import annotations

import re

from postlake.llm.markup import HEADING_TAGS, Attributes, Element, Text

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav search".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar
    navigation search""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright footer header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies share sharing sidebar
    signup social sponsor sponsored subscribe""".split()
)
# Classes with these prefixes describe a state or topic, e.g. has-sidebar or tag-cookies.
_QUALIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HASH_LIKE_PATTERN = re.compile(r"[0-9a-f]{6,}")


def is_furniture(tag: str, attributes: Attributes) -> bool:
    return bool(_find_boilerplate_signals(tag, attributes))


def is_article(element: Element) -> bool:
    """Return whether an element is marked up as an article or as the page's main content."""
    labels = {
        element.tag,
        element.attributes.get("role"),
        element.attributes.get("itemprop"),
    }
    return not labels.isdisjoint(("article", "articleBody", "main"))


def remove_boilerplate(root: Element) -> None:
    """Remove boilerplate and any elements left without text from the tree, in place.

    Headings in an article's header are preserved. An element that contains ``<main>``, or an
    ``<h1>`` and most of the text, is kept as a page wrapper regardless of its class, id or role.
    """
    page_length = _text_length(root)

    def is_page_wrapper(element: Element) -> bool:
        if element.tag in _BOILERPLATE_TAGS and element.tag != "form":
            return element.contains("main")
        return (
            element.contains("main")
            or element.contains("h1")
            and _text_length(element) > page_length / 2
        )

    def prune(parent: Element, in_article: bool) -> None:
        retained_children = []
        for child in parent.children:
            if isinstance(child, Element):
                signals = _find_boilerplate_signals(child.tag, child.attributes)
                if signals and not is_page_wrapper(child):
                    child.children = (
                        _find_headings(child)
                        if in_article and signals == {"header"}
                        else []
                    )
                prune(child, in_article or is_article(child))
            if isinstance(child, Text) or child.children:
                retained_children.append(child)
        parent.children = retained_children

    prune(root, in_article=False)


def _find_boilerplate_signals(tag: str, attributes: Attributes) -> set[str]:
    signals = {tag} & _BOILERPLATE_TAGS
    if attributes:
        names = attributes.get("class", "").split()
        # Heading and section ids are often slugs of the title, e.g. related-work.
        element_id = attributes.get("id", "")
        if (
            element_id in _BOILERPLATE_KEYWORDS
            and tag not in HEADING_TAGS
            or tag not in (*HEADING_TAGS, "section")
        ):
            names.append(element_id)
        for name in names:
            if not name.startswith(_QUALIFIER_PREFIXES):
                signals |= {
                    word.lower()
                    for word in _WORD_PATTERN.findall(_HASH_LIKE_PATTERN.sub("", name))
                } & _BOILERPLATE_KEYWORDS
        signals |= {attributes.get("role", "").lower()} & _BOILERPLATE_ROLES
    return signals


def _text_length(element: Element) -> int:
    return sum(len(text.value) for text in element.texts())


def _find_headings(element: Element) -> list[Element]:
    headings_by_child = (
        ([child] if child.tag in HEADING_TAGS else _find_headings(child))
        for child in element.elements()
    )
    return [heading for headings in headings_by_child for heading in headings]
