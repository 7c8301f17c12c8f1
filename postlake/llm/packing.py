"""Serialise texts and DOM trees to compressed bytes to reduce shuffle size."""

from __future__ import annotations

import json

import pyarrow as pa

from postlake.llm.markup import Element, Text

# Attributes needed to distinguish elements after boilerplate removal.
_RETAINED_ATTRIBUTES = ("class", "id", "itemprop", "role")
_SIZE_PREFIX_BYTES = 4


def pack_text(text: str) -> bytes:
    encoded = text.encode()
    return len(encoded).to_bytes(_SIZE_PREFIX_BYTES) + pa.compress(
        encoded, "zstd", asbytes=True
    )


def unpack_text(packed: bytes) -> str:
    size = int.from_bytes(packed[:_SIZE_PREFIX_BYTES])
    return pa.decompress(
        packed[_SIZE_PREFIX_BYTES:], size, "zstd", asbytes=True
    ).decode()


def tree_to_json(root: Element) -> str:
    """Serialise a tree to canonical JSON, ignoring attributes not in ``_RETAINED_ATTRIBUTES``."""
    return json.dumps(_tree_to_lists(root), ensure_ascii=False, separators=(",", ":"))


def unpack_tree(packed: bytes) -> Element:
    """Deserialise a tree from the packed output of :func:`tree_to_json`."""
    return _tree_from_lists(json.loads(unpack_text(packed)))


def _tree_to_lists(node: Element | Text) -> list:
    if isinstance(node, Text):
        return [node.value, node.linked]
    attributes = {
        name: node.attributes[name]
        for name in _RETAINED_ATTRIBUTES
        if name in node.attributes
    }
    return [node.tag, attributes, [_tree_to_lists(child) for child in node.children]]


def _tree_from_lists(node: list) -> Element | Text:
    if len(node) == 2:
        return Text(*node)
    tag, attributes, children = node
    return Element(tag, attributes, [_tree_from_lists(child) for child in children])
