"""Vectorized normalization and word tokenization of text batches, stored as flat arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Mapping, Sequence

import numpy as np

from postlake.llm.arrays import RollingHasher, concatenated_ranges, sizes_to_offsets

# Maps a character to its normalized form, or to TEXT_SEPARATOR if it is a word delimiter.
Normalizer = Callable[[str], str]
TEXT_SEPARATOR = "\0"


def fold_word_character(character: str) -> str:
    """Lowercase letters, digits and combining marks; map anything else to the separator."""
    return (
        character.lower()[0]
        if unicodedata.category(character)[0] in "LMN"
        else TEXT_SEPARATOR
    )


def to_normalized_code_points(
    texts: Sequence[str], normalize: Normalizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return all normalized code points, with a zero around each text, and the text start offsets."""
    joined = TEXT_SEPARATOR.join(["", *texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(distinct_codes[-1] + 1, np.uint64)
    lookup[distinct_codes] = [ord(normalize(chr(code))) for code in distinct_codes]
    return lookup[codes], sizes_to_offsets([len(text) + 1 for text in texts]) + 1


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word ``w`` is ``codes[starts[w]:ends[w]]``, and text ``t`` contains the words from ``first[t]``
    up to but excluding ``first[t + 1]``.
    """

    def __init__(
        self, texts: Sequence[str], normalize: Normalizer = fold_word_character
    ):
        self.codes, self._text_starts = to_normalized_code_points(texts, normalize)
        boundaries = np.flatnonzero(np.diff(self.codes != 0)) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.first)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hash_characters = RollingHasher(self.codes)
        self.hashes = self.hash_characters(self.starts, self.ends)

    def shingles(self, size: int) -> list[np.ndarray]:
        """Return each text's ``size``-word shingle hashes.

        A text with at least one word but fewer than ``size`` produces a single shingle.
        """
        hashes, counts = self.flat_shingles(size)
        return np.split(hashes, np.cumsum(counts))[:-1]

    def flat_shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes from :meth:`shingles` as a flat array, and the count per text."""
        counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        starts = concatenated_ranges(self.first[:-1], counts)
        ends = starts + np.repeat(np.minimum(self.counts, size), counts)
        return RollingHasher(self.hashes)(starts, ends), counts

    def spell(self, start: int, end: int) -> list[str]:
        """Return the normalized words in the index range ``[start, end)`` as strings."""
        if start == end:
            return []
        codes = self.codes[self.starts[start] : self.ends[end - 1]].astype("<u4")
        return list(
            filter(None, codes.tobytes().decode("utf-32-le").split(TEXT_SEPARATOR))
        )

    def offsets(self, start: int, end: int) -> tuple[int, int]:
        """Return the code point offsets of words ``[start, end)`` within their source text."""
        text_start = self._text_starts[self.owners[start]]
        return int(self.starts[start] - text_start), int(
            self.ends[end - 1] - text_start
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of maximal runs of selected words within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.first] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def touching(self, spans: Sequence[Sequence[Mapping[str, int]]]) -> np.ndarray:
        """Return a mask of the words that overlap any ``start``/``end`` span of their text."""
        mask = np.zeros(len(self.starts), bool)
        for text_spans, text_start, text_end in zip(
            spans, self._text_starts, self._text_starts[1:]
        ):
            for span in filter(None, text_spans):
                start, end = np.clip(
                    text_start + [span["start"] or 0, span["end"] or 0],
                    text_start,
                    text_end,
                )
                first_word = self.ends.searchsorted(start, "right")
                mask[first_word : self.starts.searchsorted(end)] = True
        return mask
