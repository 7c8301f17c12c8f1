"""Wrapper induction: infer the template shared by a site's pages and identify its variable parts.

Each page's DOM tree is aligned with the wrapper by simple tree matching (Yang, "Identifying
syntactic differences between two programs", 1991), and unmatched nodes are added to the wrapper.
Siblings with the same shape, such as an article's paragraphs, share a slot. Text that appears in a
slot on nearly every page is boilerplate; the rest varies and is candidate content.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from operator import itemgetter

from xxhash import xxh3_64_intdigest

from postlake.llm.markup import Element, Text

# An element's label, followed by the distinct shapes of its children.
Shape = tuple[str, tuple["Shape", ...]]

# Matches the page-specific part of a class or id such as post-1234.
_NUMERIC_ID_PATTERN = re.compile(r"[-_]\d+|\d{3,}")


@dataclass(eq=False)
class Slot:
    """A wrapper node that counts the distinct pages containing it and each of its texts."""

    label: str
    children: list[Slot] = field(default_factory=list)
    pages: int = 0
    # Keyed by text hash so that the wrapper does not keep page text in memory.
    texts: Counter[int] = field(default_factory=Counter)

    def pages_with(self, text: str) -> int:
        return self.texts[hash(text)]


@dataclass(frozen=True)
class Alignment:
    """The slots of a page's elements in document order, and whether it duplicates an earlier page."""

    slots: list[Slot]
    is_copy: bool

    def slots_of(self, root: Element) -> dict[Element, Slot]:
        return dict(zip(_iter_preorder(root), self.slots, strict=True))


class Wrapper:
    """A wrapper induced from pages, with their ``alignments``. Holds one DOM tree at a time."""

    def __init__(self, roots: Iterable[Element]):
        self.root = Slot("body")
        self.alignments: list[Alignment] = []
        self._slots: dict[Element, Slot] = {}
        self._shapes: dict[Element, Shape] = {}
        seen = set()
        for root in roots:
            # Align duplicate pages but do not count them, or their content would look like boilerplate.
            is_duplicate = (text_hash := hash_page_text(root)) in seen
            seen.add(text_hash)
            self._note_shapes(root)
            self._align(self.root, [root], counts=not is_duplicate)
            self.alignments.append(
                Alignment(
                    list(map(self._slots.pop, _iter_preorder(root))), is_duplicate
                )
            )
            self._shapes.clear()

    def _note_shapes(self, element: Element) -> Shape:
        child_shapes = dict.fromkeys(map(self._note_shapes, element.elements()))
        self._shapes[element] = get_element_label(element), tuple(child_shapes)
        return self._shapes[element]

    def _align(self, slot: Slot, elements: Sequence[Element], counts: bool) -> None:
        """Assign a page's same-shaped elements to a slot and recursively align their children."""
        by_shape: dict[Shape, list[Element]] = defaultdict(list)
        text_hashes = set()
        for element in elements:
            self._slots[element] = slot
            for child in element.children:
                if isinstance(child, Text):
                    text_hashes.add(hash(child.value))
                else:
                    by_shape[self._shapes[child]].append(child)
        if counts:
            slot.pages += 1
            slot.texts.update(text_hashes)

        matches = match_trees(slot.children, list(by_shape))[1] if by_shape else {}
        num_inserted, slot_index = 0, -1
        for shape_index, (shape, children) in enumerate(by_shape.items()):
            if shape_index in matches:
                slot_index = matches[shape_index] + num_inserted
            else:
                num_inserted = num_inserted + 1
                slot_index = slot_index + 1
                slot.children.insert(slot_index, Slot(shape[0]))
            self._align(slot.children[slot_index], children, counts)


def _iter_preorder(element: Element) -> Iterator[Element]:
    yield element
    for child in element.elements():
        yield from _iter_preorder(child)


def hash_page_text(root: Element) -> int:
    """Return a 63-bit hash of a page's text. Pages with equal hashes are treated as duplicates."""
    page_text = "\n".join(text.value for text in root.texts())
    return xxh3_64_intdigest(page_text.encode(errors="surrogatepass")) >> 1


def get_element_label(element: Element) -> str:
    """Return the label used to match elements: the tag plus the first class, or else the id."""
    names = (
        element.attributes.get("class") or element.attributes.get("id") or ""
    ).split()
    return (
        f"{element.tag}.{_NUMERIC_ID_PATTERN.sub('', names[0])}"
        if names
        else element.tag
    )


def match_trees(
    slots: Sequence[Slot], shapes: Sequence[Shape]
) -> tuple[int, dict[int, int]]:
    """Return the size of two forests' maximum ordered matching and its shape-to-slot index map.

    Two nodes can match only if their labels are equal and their parents match, so only those cells
    of the dynamic programming table are visited.
    """
    by_label = defaultdict(list)
    for shape_index, (label, _) in enumerate(shapes):
        by_label[label].append(shape_index)
    # best[n] holds the largest matching size so far for the first n shapes, and its backpointer.
    best: list[tuple[int, tuple | None]] = [(0, None)] * (len(shapes) + 1)
    for slot_index, slot in enumerate(slots):
        for shape_index in reversed(by_label.get(slot.label, ())):
            size, prev = best[shape_index]
            child_shapes = shapes[shape_index][1]
            size += 1 + (
                match_trees(slot.children, child_shapes)[0]
                if slot.children and child_shapes
                else 0
            )
            end = bisect_left(best, size, shape_index + 1, key=itemgetter(0))
            best[shape_index + 1 : end] = [(size, (shape_index, slot_index, prev))] * (
                end - shape_index - 1
            )
    (size, backpointer), matches = best[-1], {}
    while backpointer:
        shape_index, matches[shape_index], backpointer = backpointer
    return size, matches
