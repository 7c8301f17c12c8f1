"""Language identification with hyperdimensional profiles.

Each letter maps to a random bipolar (+1/-1) vector. A trigram vector binds its three letter
vectors, each permuted by position. A profile is the sum of a text's trigram vectors, and a language
prototype is the sum over all its training texts (Joshi, Halseth and Kanerva, "Language geometry
using random indexing", 2016). Trigrams are weighted by the square root of their count so that a few
repeated words do not dominate. Weights are rounded to integers to make the sums independent of row
order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from postlake.llm.arrays import mix64
from postlake.llm.batches import iter_slices, to_python_strings, with_computed_columns
from postlake.llm.columns import quoted_column
from postlake.llm.words import TEXT_SEPARATOR, to_normalized_code_points

UNDETERMINED = "und"
# Limits the size of the model sent to tasks. More labels than this suggests the wrong column.
MAX_LANGUAGES = 2048

_CODE_POINT_BITS = 21
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def nearest(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        text_indices, trigrams, counts = _count_trigrams(texts)
        profiles = sum_trigram_vectors(
            text_indices, trigrams, counts, len(texts), self.prototypes.shape[1]
        )
        norms = np.linalg.norm(profiles, axis=1)
        similarities = (
            profiles @ self.prototypes.T / np.maximum(norms, 1)[:, None]
        ).round(9)
        predictions = [
            self.languages[best_index] if norm else UNDETERMINED
            for best_index, norm in zip(similarities.argmax(axis=1), norms)
        ]
        return predictions, similarities.max(axis=1).clip(0, 1)


def train_language_profiles(
    documents: DataFrame,
    dimensions: int = 4096,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Train one prototype per language by summing the trigram vectors of its documents.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Trigram counts are pre-aggregated before the shuffle, so a dominant language is not a hot key.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and 256 at least")
    language = quoted_column(language_column).cast("string")
    language_rows = (
        documents.filter(language.isNotNull())
        .select(language.alias("language"), quoted_column(text_column).alias("text"))
        .mapInArrow(_count_by_language, "language string, trigram bigint, count bigint")
        .groupBy("language", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_sum_vectors_by_language, dimensions=dimensions),
            "language string, dimension bigint, value double",
        )
        .groupBy("language", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("language")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("language")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has more than {MAX_LANGUAGES} different values"
        )
    vectors = np.array([row.vector for row in language_rows]).reshape(-1, dimensions)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles(tuple(row.language for row in language_rows), unit_vectors)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its cosine similarity ``lang_score`` (0 to 1).

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles``
    is empty. Ties are broken alphabetically. All input rows and columns are preserved, except that
    existing columns with these two names are replaced.
    """

    def predict_batch(texts: pa.Array) -> dict:
        predictions, scores = profiles.nearest(to_python_strings(texts))
        return {"lang_pred": predictions, "lang_score": scores}

    schema = "lang_pred string, lang_score double"
    return with_computed_columns(
        documents, predict_batch, [quoted_column(text_column)], schema
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = 0.05,
    text_column: str = "text",
) -> DataFrame:
    """Run :func:`identify_languages` and filter to ``languages`` (default: all trained languages).

    Unrelated profiles have a cosine similarity of about ``1 / sqrt(dimensions)``. The default
    ``min_score`` is three times that, which rejects scripts not seen in training.
    """
    is_target_language = col("lang_pred").isin(
        *(profiles.languages if languages is None else languages)
    )
    predictions_df = identify_languages(documents, profiles, text_column)
    return predictions_df.filter(is_target_language & (col("lang_score") >= min_score))


def encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors. A set bit means -1, so XOR is element-wise multiplication."""
    blocks = np.arange(dimensions // 64, dtype=np.uint64)
    packed_vectors = np.zeros((len(trigrams), len(blocks)), "<u8")
    for position in range(3):
        letters = (trigrams >> (position * _CODE_POINT_BITS)) % (1 << _CODE_POINT_BITS)
        letter_vectors = mix64(mix64(letters.astype(np.uint64))[:, None] + blocks)
        packed_vectors ^= np.roll(letter_vectors, position, axis=1)
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def sum_trigram_vectors(
    group_indices: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Return each group's weighted sum of trigram vectors. Trigrams must be unique per group."""
    order = np.argsort(trigrams)
    group_indices = group_indices[order]
    weights = np.sqrt(counts[order]).round()
    unique_trigrams, sizes = np.unique(trigrams, return_counts=True)
    trigram_indices = np.repeat(np.arange(len(unique_trigrams)), sizes)
    negative_sums = np.zeros((num_groups, dimensions), np.float32)
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        bits = encode_trigrams(
            unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE], dimensions
        )
        chunk = slice(*np.searchsorted(trigram_indices, [start, start + len(bits)]))
        weight_matrix = np.zeros((num_groups, len(bits)), np.float32)
        weight_matrix[group_indices[chunk], trigram_indices[chunk] - start] = weights[
            chunk
        ]
        negative_sums += weight_matrix @ bits.astype(np.float32)
    return np.bincount(group_indices, weights, num_groups)[:, None] - 2 * negative_sums


def _normalise_letter(character: str) -> str:
    return character.lower()[0] if character.isalpha() else TEXT_SEPARATOR


def _count_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's letter-centred trigrams, treating word boundaries as characters."""
    code_points, starts = to_normalized_code_points(texts, _normalise_letter)
    code_points = code_points.view(np.int64)
    is_letter = code_points[1:-1] != 0
    packed = (
        (code_points[:-2] << 2 * _CODE_POINT_BITS)
        | (code_points[1:-1] << _CODE_POINT_BITS)
        | code_points[2:]
    )
    counts_by_text = [
        np.unique(packed[start:end][is_letter[start:end]], return_counts=True)
        for start, end in zip(starts[:-1] - 1, starts[1:] - 1)
    ]
    trigrams, counts = map(np.concatenate, zip(*counts_by_text))
    return (
        np.repeat(
            np.arange(len(texts)),
            [len(text_trigrams) for text_trigrams, _ in counts_by_text],
        ),
        trigrams,
        counts,
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            texts_by_language: dict[str, list[str]] = {}
            for language, text in zip(
                *(to_python_strings(column[chunk]) for column in batch.columns)
            ):
                texts_by_language.setdefault(language, []).append(text)
            language_indices, trigrams, counts = _count_trigrams(
                [" ".join(texts) for texts in texts_by_language.values()]
            )
            languages = pa.array(list(texts_by_language)).take(language_indices)
            yield pa.record_batch(
                {"language": languages, "trigram": trigrams, "count": counts}
            )


def _sum_vectors_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["language"].dictionary_encode()
        columns = (languages.indices, batch["trigram"], batch["count"])
        sums = sum_trigram_vectors(
            *(column.to_numpy() for column in columns),
            len(languages.dictionary),
            dimensions,
        )
        language_indices, dimension_indices = np.indices(sums.shape).reshape(2, -1)
        labels = languages.dictionary.take(language_indices)
        yield pa.record_batch(
            {"language": labels, "dimension": dimension_indices, "value": sums.ravel()}
        )
