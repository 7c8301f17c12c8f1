"""Byte-level BPE encoding and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of that pair's bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
Each prefix of a text therefore has exactly one valid last token: the token ending there that is
compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds the tokens
ending at each position, and backtracking through the last tokens recovers the IDs. No merges are
replayed, so encoding takes linear time even for a megabyte of text without whitespace.
"""

from __future__ import annotations

import json
import math
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Regex, pre_tokenizers

from postlake.llm.arrays import sizes_to_offsets
from postlake.llm.batches import (
    make_arrow_udf,
    to_python_strings,
    with_computed_columns,
)
from postlake.llm.columns import quoted_column

_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile(f"[^\0-{chr(_MAX_BMP_CODE_POINT)}]")
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHE_KEY_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer definition. Its size depends on the tokenizer file, not the corpus."""

    tokens: list[bytes]
    # Maps each merged token ID to (merge rank, left ID, right ID).
    merges: dict[int, tuple[int, int, int]]
    added_tokens: dict[str, int]
    # Pre-tokenization patterns: a faster one for BMP-only text, and one for full Unicode.
    patterns: tuple[str, str]


def read_vocabulary(path: str) -> Vocabulary:
    """Load a Hugging Face ``tokenizers`` JSON file. The file is only needed on the driver."""
    config = json.loads(Path(path).read_text("utf-8"))
    _validate_byte_level_bpe(config)
    token_to_id = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    tokens = [b""] * (max([*token_to_id.values(), *added_tokens.values()]) + 1)
    for token, token_id in (token_to_id | added_tokens).items():
        in_alphabet = all(character in alphabet for character in token)
        tokens[token_id] = (
            bytes(map(alphabet.get, token)) if in_alphabet else token.encode()
        )
    merges = {}
    for rank, merge in enumerate(config["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if token_to_id[left + right] in merges:
            raise ValueError(f"two merges make the token {left + right!r}")
        merges[token_to_id[left + right]] = (
            rank,
            token_to_id[left],
            token_to_id[right],
        )
    patterns = (
        _build_split_pattern(_MAX_BMP_CODE_POINT),
        _build_split_pattern(sys.maxunicode),
    )
    return Vocabulary(tokens, merges, added_tokens, patterns)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as token IDs without truncation.

    Null or empty text produces an empty array. Added tokens map to their own IDs.
    """
    return make_arrow_udf(_Encoder(vocabulary), "array<int>")(text)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to text, including added tokens.

    A null array decodes to an empty string, and null or unknown IDs are skipped. Invalid UTF-8,
    such as a truncated character, is replaced with U+FFFD.
    """
    return make_arrow_udf(_Decoder(vocabulary), "string")(token_ids)


def with_round_trip(
    df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded_text`` columns, as computed by :func:`encode` and :func:`decode`.

    A single UDF computes both, so each task needs one Python worker instead of two. Existing
    columns with these names are replaced; all rows and other columns are preserved.
    """
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = encoder(texts)
        return {"token_ids": ids, "decoded_text": decoder(ids)}

    schema = "token_ids array<int>, decoded_text string"
    return with_computed_columns(
        df, encode_and_decode, [quoted_column(text_column)], schema
    )


class _BoundedCache(dict):
    """Memoize a function's results for short keys, clearing the cache when it is full."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class _MergeOrder:
    """Lookup tables for each token's merge rank and the pair it was merged from."""

    def __init__(self, vocabulary: Vocabulary):
        self._made = [
            vocabulary.merges.get(n, (-1, n, n)) for n in range(len(vocabulary.tokens))
        ]
        self._ranks = {
            (left, right): rank for rank, left, right in vocabulary.merges.values()
        }

    def stay_apart(self, pair: tuple[int, int], rank_limit: float = math.inf) -> bool:
        """Return whether BPE produces two adjacent tokens without merging across their boundary.

        Merges are undone in reverse rank order. At each step, the two subtokens at the boundary
        must not merge with each other before either is merged into a larger token. Rank ties are
        resolved leftmost first.
        """
        left, right = pair
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_edge = self._made[left]
            right_rank, right_edge, _ = self._made[right]
            if left_rank > right_rank:
                left, rank_limit = left_edge, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_edge, right_rank + 1
            else:
                return True
        return False


class PrefixTable:
    """Encode a pre-token by finding the last token of each of its prefixes.

    The table has no reference cycles, so a worker frees its tens of megabytes as soon as a task ends.
    """

    def __init__(self, vocabulary: Vocabulary):
        merge_order = _MergeOrder(vocabulary)
        self._sizes = [len(token) for token in vocabulary.tokens]
        self._compatible = _BoundedCache(merge_order.stay_apart)

        added_ids = set(vocabulary.added_tokens.values())
        reachable_ids = {
            token_id for token_id, size in enumerate(self._sizes) if size == 1
        } - added_ids
        for token_id, (rank, left, right) in vocabulary.merges.items():
            if (
                left in reachable_ids
                and right in reachable_ids
                and merge_order.stay_apart((left, right), rank)
            ):
                reachable_ids.add(token_id)
        self._suffixes = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_id in reachable_ids:
            self._suffixes.add_word(
                vocabulary.tokens[token_id].decode("latin-1"), token_id
            )
        self._suffixes.make_automaton()

    def encode(self, pretoken: str) -> array:
        data = pretoken.encode().decode("latin-1")
        sizes = self._sizes
        compatible = self._compatible
        last_tokens = [-1] * len(data)
        for end, token_id in self._suffixes.iter(data):
            if last_tokens[end] < 0:
                prev_end = end - sizes[token_id]
                if prev_end < 0 or compatible[last_tokens[prev_end], token_id]:
                    last_tokens[end] = token_id
        ids, end = array("i"), len(data) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end -= sizes[last_tokens[end]]
        ids.reverse()
        return ids


class _Encoder:
    """Pre-tokenize and encode texts, caching by pre-token. Initialized lazily inside the task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._patterns = [re.compile(pattern) for pattern in vocabulary.patterns]
        longest_first = sorted(vocabulary.added_tokens, key=len, reverse=True)
        self._added = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        self._packed_ids: _BoundedCache | None = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._packed_ids is None:
            table = PrefixTable(self._vocabulary)
            self._packed_ids = _BoundedCache(
                lambda pretoken: table.encode(pretoken).tobytes()
            )
        buffers = [b"".join(self._encode(text)) for text in to_python_strings(texts)]
        ids = np.frombuffer(b"".join(buffers), np.int32)
        offsets = sizes_to_offsets([len(buffer) // ids.itemsize for buffer in buffers])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode(self, text: str) -> Iterator[bytes]:
        pattern = self._patterns[bool(_NON_BMP_PATTERN.search(text))]
        for index, segment in enumerate(self._added.split(text)):
            if index % 2:
                yield array("i", [self._vocabulary.added_tokens[segment]]).tobytes()
            else:
                yield b"".join(
                    map(self._packed_ids.__getitem__, pattern.findall(segment))
                )


class _Decoder:
    """Decode each list of token IDs by concatenating the tokens' bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        token_bytes = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(offsets, token_bytes)
        return pa.array(
            to_python_strings(pc.binary_join(token_lists, self._tokens[unknown_id])),
            pa.string(),
        )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Visible bytes keep their code points; others start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


@cache
def _build_split_pattern(last_code_point: int) -> str:
    """Build the byte-level pre-tokenization regex for characters up to ``last_code_point``.

    Character classes vary between Unicode versions, so they are expanded into explicit ranges that
    match the ``tokenizers`` library's definitions.
    """
    characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, last_code_point + 1)])
    )

    def expand_character_class(character_class: str) -> str:
        splitter = pre_tokenizers.Split(Regex(f"[^{character_class}]+"), "removed")
        runs = (run for run, _ in splitter.pre_tokenize_str(characters))
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)

    letter, number, space = map(expand_character_class, (r"\p{L}", r"\p{N}", r"\s"))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )
