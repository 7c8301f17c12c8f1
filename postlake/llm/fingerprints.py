"""Fingerprints for detecting paragraph-level changes between two versions of a document.

A fingerprint is an invertible Bloom lookup table (IBLT) of the digests of a text's distinct
paragraphs. Subtracting two tables cancels all shared paragraphs. The remainder is decoded by
peeling: a pure cell (one holding a single entry) yields its digest, and removing that entry from
its other cells exposes more pure cells (Eppstein, Goodrich, Uyeda and Varghese, "What's the
difference?", 2011). A table can decode about two differences per three cells.

A paragraph is a non-empty line after stripping whitespace. Its digest matches Spark's ``xxhash64``,
so decoded digests can be joined back to the paragraphs. Each entry also stores the paragraph's
length and a short MinHash signature of its word shingles. Peeling recovers these too, which
distinguishes a lightly edited paragraph from a replaced one.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from postlake.llm.arrays import mix64, sizes_to_offsets
from postlake.llm.batches import (
    make_arrow_udf,
    arrow_schema,
    iter_slices,
    to_python_strings,
    with_computed_columns,
)
from postlake.llm.columns import quoted_column
from postlake.llm.words import TokenizedTexts

# Each digest is hashed to one cell in each of three sections.
SECTIONS = 3
DEFAULT_CELL_COUNT = 36
DIFFERENCE_TYPE = (
    "struct<removed: array<bigint>, added: array<bigint>, similarity: double, likeness: double, "
    "cells: int>"
)

_MINHASH_SAMPLES = 8
_MINHASH_PERMUTATIONS = mix64(np.arange(_MINHASH_SAMPLES, dtype=np.uint64)) | np.uint64(
    1
)
_SHINGLE_WORDS = 5
# A cell aggregates its entries by summing the first two fields and XORing the rest. MinHash
# samples are 16 bits each, packed four per uint64.
_SUM_FIELDS = [("count", "<i4"), ("length", "<i4")]
_XOR_FIELDS = [
    ("digest", "<u8"),
    ("check", "<u4"),
    ("samples", ("<u8", _MINHASH_SAMPLES // 4)),
]
_CELL_DTYPE = np.dtype(_SUM_FIELDS + _XOR_FIELDS)
_SPARK_HASH_SEED = 42


def fingerprint(text: Column, cells: int = DEFAULT_CELL_COUNT) -> Column:
    """Return a deterministic, Base64-encoded IBLT for each text. Null is treated as empty."""
    width = _section_width(cells)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _encode_base64(
                _tables(_build_paragraph_entries(to_python_strings(texts)), width)
            ),
            pa.string(),
        )

    return make_arrow_udf(fingerprint_batch, "string")(text)


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Compute the difference between two fingerprints without the original texts.

    The result contains the sorted ``removed`` and ``added`` digests, the number of ``cells`` used
    to decode them and the exact Jaccard ``similarity`` of the two paragraph sets. ``likeness``
    weights paragraphs by length and includes the estimated overlap between removed and added text.
    Both scores are 1 for two empty texts. The result is null if the tables are too small to decode
    the change, differ in size, or are null or malformed.
    """
    result_type = arrow_schema(f"difference {DIFFERENCE_TYPE}")[0].type

    def diff_pair(old_fingerprint: str, new_fingerprint: str) -> dict | None:
        try:
            tables = [
                np.frombuffer(b64decode(encoded, validate=True), _CELL_DTYPE).reshape(
                    1, SECTIONS, -1
                )
                for encoded in (old_fingerprint, new_fingerprint)
            ]
        except ValueError:
            return None
        return (
            _decode_differences(*tables)[0]
            if 0 < tables[0].size == tables[1].size
            else None
        )

    def diff_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(diff_pair, to_python_strings(old_batch), to_python_strings(new_batch)),
            result_type,
        )

    return make_arrow_udf(diff_batch, DIFFERENCE_TYPE)(old, new)


def compare_versions(
    documents: DataFrame,
    versions: Mapping[str, Column],
    cells: int = DEFAULT_CELL_COUNT,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``fingerprint`` column and compare the text with each named version.

    Each version adds ``<name>_fingerprint`` and ``<name>_difference``. The latter is as in
    :func:`fingerprint_difference` but never null: if decoding fails, both tables are rebuilt with
    twice as many cells. Null texts are treated as empty. All input rows and columns are preserved,
    except that existing columns with these names are replaced.
    """
    width = _section_width(cells)
    names = list(versions)

    def compare_batch(*text_arrays: pa.Array) -> dict:
        entries = _build_paragraph_entries(
            [text for texts in text_arrays for text in to_python_strings(texts)]
        )
        num_rows = len(text_arrays[0])
        old_entries, *version_entries = (
            entries[start : start + num_rows]
            for start in range(0, len(entries), num_rows)
        )
        old_tables = _tables(old_entries, width)
        columns = {"fingerprint": _encode_base64(old_tables)}
        for name, new_entries in zip(names, version_entries):
            new_tables = _tables(new_entries, width)
            columns[f"{name}_fingerprint"] = _encode_base64(new_tables)
            columns[f"{name}_difference"] = _resolve_differences(
                old_entries, new_entries, old_tables, new_tables
            )
        return columns

    version_fields = (
        f"{name}_fingerprint string, {name}_difference {DIFFERENCE_TYPE}"
        for name in names
    )
    schema = ", ".join(["fingerprint string", *version_fields])
    return with_computed_columns(
        documents,
        compare_batch,
        [quoted_column(text_column), *versions.values()],
        schema,
    )


def _section_width(cells: int) -> int:
    if cells < SECTIONS or cells % SECTIONS:
        raise ValueError(f"cells must be a positive multiple of {SECTIONS}")
    return cells // SECTIONS


def _build_paragraph_entries(texts: Sequence[str]) -> list[np.ndarray]:
    """Build an array of IBLT entries for each text, with one entry per distinct paragraph.

    Paragraphs are deduplicated across texts so that each is hashed only once.
    """
    paragraph_sets = [set(map(str.strip, text.split("\n"))) - {""} for text in texts]
    paragraph_ids: dict[str, int] = {}
    entry_indices = [
        paragraph_ids.setdefault(paragraph, len(paragraph_ids))
        for paragraph_set in paragraph_sets
        for paragraph in paragraph_set
    ]
    paragraphs = list(paragraph_ids)
    entries = np.ones(len(paragraphs), _CELL_DTYPE)
    entries["length"] = list(map(len, paragraphs))
    entries["digest"] = [
        xxh64_intdigest(paragraph.encode(), _SPARK_HASH_SEED)
        for paragraph in paragraphs
    ]
    entries["check"] = _compute_checksums(entries["digest"])
    for chunk in iter_slices(pa.array(paragraphs, pa.large_string())):
        entries["samples"][chunk] = _compute_minhashes(
            paragraphs[chunk], entries["digest"][chunk]
        )
    return np.split(
        entries[entry_indices], sizes_to_offsets(list(map(len, paragraph_sets)))[1:-1]
    )


def _compute_minhashes(paragraphs: Sequence[str], digests: np.ndarray) -> np.ndarray:
    """Compute each paragraph's MinHash signature, using its digest if it has no words."""
    shingles, counts = TokenizedTexts(paragraphs).flat_shingles(_SHINGLE_WORDS)
    has_words = counts > 0
    starts = sizes_to_offsets(counts)[:-1]
    minhashes = digests[:, None] * _MINHASH_PERMUTATIONS
    for i, permutation in enumerate(_MINHASH_PERMUTATIONS):
        minhashes[has_words, i] = np.minimum.reduceat(
            shingles * permutation, starts[has_words]
        )
    # Half-precision floats preserve ordering and can distinguish the tiny minima of long texts.
    return (minhashes * 2.0**-49).astype("<f2").view("<u8")


def _encode_base64(tables: np.ndarray) -> list[str]:
    return [b64encode(table.tobytes()).decode() for table in tables]


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests, seed=-2).astype(np.uint32)


def _negate_cells(cells: np.ndarray) -> np.ndarray:
    negated = cells.copy()
    for name, _ in _SUM_FIELDS:
        negated[name] *= -1
    return negated


def _insert_entries(
    tables: np.ndarray, table_indices: np.ndarray, entries: np.ndarray
) -> None:
    """Insert entries in place; negated entries act as deletes. Hash seeds depend on the width."""
    width, cells = tables.shape[2], tables.reshape(-1)
    for section in range(SECTIONS):
        buckets = mix64(entries["digest"], seed=width * SECTIONS + section) % np.uint64(
            width
        )
        cell_indices = (table_indices * SECTIONS + section) * width + buckets.astype(
            np.intp
        )
        for name, _ in _SUM_FIELDS:
            np.add.at(cells[name], cell_indices, entries[name])
        for name, _ in _XOR_FIELDS:
            np.bitwise_xor.at(cells[name], cell_indices, entries[name])


def _tables(entries: Sequence[np.ndarray], width: int) -> np.ndarray:
    tables = np.zeros((len(entries), SECTIONS, width), _CELL_DTYPE)
    table_indices = np.repeat(np.arange(len(tables)), list(map(len, entries)))
    _insert_entries(tables, table_indices, np.concatenate(entries, dtype=_CELL_DTYPE))
    return tables


def _subtract_tables(old_tables: np.ndarray, new_tables: np.ndarray) -> np.ndarray:
    diff_tables = old_tables.copy()
    for name, _ in _SUM_FIELDS:
        diff_tables[name] -= new_tables[name]
    for name, _ in _XOR_FIELDS:
        diff_tables[name] ^= new_tables[name]
    return diff_tables


def _peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Peel pure cells in place and return the table indices and signed entries recovered."""
    decoded_indices, decoded_entries = [], []
    # Each pass permanently empties a cell, unless the table is not a valid set difference.
    for _ in range(tables[0].size):
        for section in range(SECTIONS):
            table_indices, buckets = np.nonzero(
                np.abs(tables["count"][:, section]) == 1
            )
            cells = tables[table_indices, section, buckets]
            is_pure = cells["check"] == _compute_checksums(cells["digest"])
            _insert_entries(
                tables, table_indices[is_pure], _negate_cells(cells[is_pure])
            )
            decoded_indices.append(table_indices[is_pure])
            decoded_entries.append(cells[is_pure])
        if not any(map(len, decoded_indices[-SECTIONS:])):
            break
    return np.concatenate(decoded_indices), np.concatenate(
        decoded_entries, dtype=_CELL_DTYPE
    )


def _estimate_char_similarity(
    old_lengths: np.ndarray, group_indices: tuple, entries: np.ndarray
) -> np.ndarray:
    """Estimate each version pair's length-weighted Jaccard similarity from its changed entries."""
    lengths = np.zeros((2, len(old_lengths)))
    minhashes = np.full(
        (*lengths.shape, _MINHASH_SAMPLES), np.iinfo(np.uint16).max, np.uint16
    )
    np.add.at(lengths, group_indices, np.abs(entries["length"]))
    np.minimum.at(minhashes, group_indices, entries["samples"].copy().view("<u2"))
    (removed, added), jaccard = lengths, (minhashes[0] == minhashes[1]).mean(axis=1)
    overlap = np.minimum(
        (removed + added) * jaccard / (1 + jaccard), lengths.min(axis=0)
    )
    intersection = old_lengths - removed + overlap
    union = old_lengths + added - overlap
    return np.divide(
        intersection, union, out=np.ones(len(intersection)), where=union > 0
    )


def _decode_differences(
    old_tables: np.ndarray, new_tables: np.ndarray
) -> list[dict | None]:
    """Decode the difference for each pair of tables, returning None where decoding fails."""
    diff_tables = _subtract_tables(old_tables, new_tables)
    table_indices, entries = _peel(diff_tables)
    decode_failed = diff_tables.view(np.uint8).reshape(len(diff_tables), -1).any(axis=1)
    is_added = (entries["count"] < 0).astype(np.intp)
    char_similarities = _estimate_char_similarity(
        old_tables["length"][:, 0].sum(axis=1), (is_added, table_indices), entries
    ).tolist()
    digests = [([], []) for _ in diff_tables]
    signed_digests = entries["digest"].astype(np.int64).tolist()
    for table_index, side, digest in zip(
        table_indices.tolist(), is_added.tolist(), signed_digests
    ):
        digests[table_index][side].append(digest)

    def build_difference(
        changes: tuple[list[int], list[int]], old_count: int, char_similarity: float
    ) -> dict:
        removed, added = map(sorted, changes)
        union_size = old_count + len(added)
        return {
            "removed": removed,
            "added": added,
            "similarity": (
                (old_count - len(removed)) / union_size if union_size else 1.0
            ),
            "likeness": char_similarity,
            "cells": old_tables[0].size,
        }

    rows = zip(
        decode_failed,
        digests,
        old_tables["count"][:, 0].sum(axis=1).tolist(),
        char_similarities,
    )
    return [None if failed else build_difference(*values) for failed, *values in rows]


def _resolve_differences(
    old_entries: list[np.ndarray],
    new_entries: list[np.ndarray],
    old_tables: np.ndarray,
    new_tables: np.ndarray,
) -> list[dict]:
    differences, width = (
        _decode_differences(old_tables, new_tables),
        old_tables.shape[2],
    )
    while failed_rows := [
        row for row, difference in enumerate(differences) if difference is None
    ]:
        width *= 2
        resized_tables = (
            _tables([entries[row] for row in failed_rows], width)
            for entries in (old_entries, new_entries)
        )
        for row, difference in zip(failed_rows, _decode_differences(*resized_tables)):
            differences[row] = difference
    return differences
