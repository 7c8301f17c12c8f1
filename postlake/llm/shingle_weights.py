"""TF-IDF weights of word shingles, with document frequencies counted over the whole corpus.

Texts are hash-partitioned into blocks of a few megabytes in a single shuffle that is read twice:
first to count each block's shingles, then to weight them by the aggregated document frequencies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from postlake.llm.arrays import pack, pack_sorted
from postlake.llm.batches import (
    arrow_schema,
    iter_slices,
    to_python_strings,
    to_arrow_table,
)
from postlake.llm.frequencies import ButterflyTopology, FeatureTotals, count_features
from postlake.llm.words import TokenizedTexts

# Weights are fixed-point multiples of 1/1024, so their sums do not depend on summation order.
WEIGHT_UNIT = 1024

_VECTOR_SCHEMA = (
    "digest binary, shingles binary, weights binary, shared bigint, total bigint"
)


@dataclass(frozen=True)
class TfIdfWeighting:
    """Shingle weighting of ``(1 + ln tf) * (ln(1 + N / df) + idf_floor * ln(1 + N))`` for N texts.

    Shingles in a large near-duplicate cluster are frequent only because of the cluster's size, so
    plain IDF (a floor of 0) would split the cluster. With a floor of 1, a shingle that appears in
    every text has more than half the weight of a unique one.
    """

    shingle_words: int = 5
    idf_floor: float = 1.0

    def weights(
        self, term_freq: np.ndarray, doc_freq: np.ndarray, text_count: int
    ) -> np.ndarray:
        idf = np.log1p(text_count / doc_freq) + self.idf_floor * math.log1p(text_count)
        return ((1 + np.log(term_freq)) * idf * WEIGHT_UNIT).round().astype(np.int64)


def compute_shingle_vectors(
    texts: DataFrame,
    text_count: int,
    topology: ButterflyTopology,
    weighting: TfIdfWeighting,
    min_shared: float,
) -> DataFrame:
    """Compute a TF-IDF vector for each distinct text, given ``text`` and ``digest`` columns.

    A vector holds the ``shingles`` that also occur in another text, their ``weights`` and the sum
    of those weights, ``shared``. Unique shingles contribute only to ``total``. A text is dropped if
    it has no words or if ``shared / total``, an upper bound on its similarity to any other text, is
    below ``min_shared``.
    """
    schema = arrow_schema(_VECTOR_SCHEMA)

    def extract_shingles(block: pa.Table) -> np.ndarray:
        term_frequencies = _term_frequencies(block, weighting.shingle_words)
        return np.concatenate([shingles for _, shingles, _ in term_frequencies])

    def vectorize_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        rows = _compute_block_weights(
            block, FeatureTotals(totals), text_count, weighting, min_shared
        )
        return to_arrow_table(rows, schema)

    is_first_occurrence = arrow_udf(
        _first_occurrence_mask, "boolean"
    ).asNondeterministic()
    block_id = pmod(xxhash64("digest"), lit(topology.blocks)).cast("int")
    by_block = (
        texts.filter(is_first_occurrence("digest"))
        .select(block_id.alias("block"), "*")
        .groupBy("block")
    )
    frequencies = count_features(by_block, extract_shingles, topology)
    return by_block.cogroup(frequencies).applyInArrow(vectorize_block, _VECTOR_SCHEMA)


def _first_occurrence_mask(digests: pa.Array) -> pa.Array:
    """Flag each digest's first occurrence. Deduplicating batches before a shuffle reduces skew."""
    mask = np.zeros(len(digests), bool)
    mask[np.unique(digests.dictionary_encode().indices, return_index=True)[1]] = True
    return pa.array(mask)


def _term_frequencies(block: pa.Table, shingle_words: int):
    """Yield the digest, sorted distinct shingles and shingle counts of each distinct text."""
    block = block.filter(_first_occurrence_mask(block["digest"].combine_chunks()))
    for batch in block.to_batches():
        for row_slice in iter_slices(batch["text"]):
            shingles = TokenizedTexts(
                to_python_strings(batch["text"][row_slice])
            ).shingles(shingle_words)
            for digest, text_shingles in zip(
                batch["digest"][row_slice].to_pylist(), shingles
            ):
                yield digest, *np.unique(text_shingles, return_counts=True)


def _compute_block_weights(
    block: pa.Table,
    frequencies: FeatureTotals,
    text_count: int,
    weighting: TfIdfWeighting,
    min_shared: float,
):
    for digest, shingles, term_freq in _term_frequencies(
        block, weighting.shingle_words
    ):
        doc_freq = frequencies.of(shingles)
        weights = weighting.weights(term_freq, doc_freq, text_count)
        is_shared = doc_freq > 1
        shared = int(weights[is_shared].sum())
        total = int(weights.sum())
        if shared and shared / total >= min_shared:
            yield digest, pack_sorted(shingles[is_shared]), pack(
                weights[is_shared]
            ), shared, total
