"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word using its identity, prefixes, suffixes and neighbouring tags, and is trained
on word-level labels. When only document labels are available, word labels are inferred by weak
supervision: a word in a toxic document is positive if one of its features is far more frequent in
toxic documents than in clean ones. Logistic calibration maps the sum of a document's squared
marginals to its score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64

from postlake.llm.batches import iter_slices, to_python_strings, with_computed_columns
from postlake.llm.chain import compute_marginals, minimise_rprop
from postlake.llm.columns import quoted_column
from postlake.llm.words import TokenizedTexts
from postlake.sources.scratch import ScratchTables

SPANS_TYPE = "array<struct<start: bigint, end: bigint, probability: double>>"

_PREFIX_LENGTHS = (3, 4, 5, 6)
_SUFFIX_LENGTHS = (3, 4)
_FEATURES_PER_WORD = 1 + len(_PREFIX_LENGTHS) + len(_SUFFIX_LENGTHS)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the tagger.

    Training runs on the driver, on a bounded sample. For each of the two labels, whole documents
    are taken in id-hash order until ``documents_per_label`` or ``characters_per_label`` is reached.
    Without labelled spans, a feature indicates toxicity if it is at least ``min_lift`` times more
    frequent in toxic documents and the difference is statistically significant. ``penalty`` is the
    L2 regularization strength.
    """

    documents_per_label: int = 5_000
    characters_per_label: int = 3_000_000
    min_lift: float = 10.0
    penalty: float = 0.3
    steps: int = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, CRF feature, bias and transition weights, and calibration weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float
    curve: np.ndarray

    def word_marginals(self, words: TokenizedTexts) -> np.ndarray:
        features, vocab_ids = _extract_word_features(words)
        weights = np.append(self.weights, 0)[_lookup_indices(features, self.features)]
        emissions = self.bias + weights.sum(axis=1)[vocab_ids]
        return compute_marginals(
            emissions, self.transition, np.diff(words.owners) == 0
        )[0]


def train_tagger(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train the tagger on documents whose ``toxic`` value in ``labels`` is 0 or 1.

    If ``labels`` also has ``spans`` (arrays of ``start`` and ``end`` code point offsets), words that
    overlap a span are labelled toxic; a null array falls back to inferred word labels. Rows with a
    null id, label or text are ignored, and an id with both labels is treated as toxic. If there are
    no toxic words to train on, the model tags nothing and scores every text 0.
    """
    examples = _sample_training_examples(
        documents, labels, config, id_column, text_column
    )
    corpus = _TrainingCorpus(_deduplicate_examples(examples), config.min_lift)
    if not corpus.tags.any():
        return ToxicityModel(
            np.zeros(0, np.uint64), np.zeros(0), -np.inf, 0, np.r_[-np.inf, 0, 0]
        )

    same_document = np.diff(corpus.owners) == 0
    toxic_pair_count = (corpus.tags[:-1] & corpus.tags[1:] & same_document).sum()

    def predict(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = np.append(parameters[2:], 0)[corpus.columns].sum(axis=1)
        return compute_marginals(
            parameters[0] + scores[corpus.kinds], parameters[1], same_document
        )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        unary, pairwise = predict(parameters)
        residuals = np.bincount(corpus.kinds, unary - corpus.tags)
        feature_grads = np.bincount(
            corpus.columns.ravel(), residuals.repeat(_FEATURES_PER_WORD)
        )
        grads = np.r_[
            pairwise.sum() - toxic_pair_count, feature_grads[: len(corpus.features)]
        ]
        return np.r_[residuals.sum(), grads + config.penalty * parameters[1:]]

    initial_params = np.r_[
        math.log(corpus.tags.mean()), 0, np.zeros(len(corpus.features))
    ]
    fitted = minimise_rprop(compute_gradient, initial_params, config.steps)
    doc_features = _compute_document_features(
        predict(fitted)[0], corpus.owners, len(corpus.toxic)
    )
    calibration = _fit_calibration_curve(doc_features, corpus.toxic)
    return ToxicityModel(corpus.features, fitted[2:], fitted[0], fitted[1], calibration)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    span_threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a document-level ``toxicity`` score from 0 to 1 and a ``toxic_spans`` column.

    A span is a run of words with marginals of at least ``span_threshold``. It holds zero-based
    ``start`` and ``end`` code point offsets and the maximum word ``probability``. Null texts and
    texts without words get the lowest score and no spans. All rows and columns are preserved, except
    that existing columns with the output names are replaced.
    """

    def score_batch(texts: pa.Array) -> dict:
        words = TokenizedTexts(to_python_strings(texts))
        marginals = model.word_marginals(words)
        spans = [[] for _ in range(len(texts))]
        for start, end in zip(*words.runs(marginals >= span_threshold)):
            span = (*words.offsets(start, end), marginals[start:end].max())
            spans[words.owners[start]].append(span)
        scores = _sigmoid(
            _compute_document_features(marginals, words.owners, len(texts))
            @ model.curve
        )
        return {"toxicity": scores.round(12), "toxic_spans": spans}

    schema = f"toxicity double, toxic_spans {SPANS_TYPE}"
    return with_computed_columns(
        documents, score_batch, [quoted_column(text_column)], schema
    )


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    id_column: str,
    text_column: str,
) -> list[Row]:
    """Collect ``toxic``, ``spans`` and ``text`` for the training sample, in deterministic order."""
    spans = col("spans") if "spans" in labels.columns else lit(None).cast(SPANS_TYPE)
    valid_labels = (
        labels.select(quoted_column(id_column), col("toxic").cast("int"), spans)
        .toDF("id", "toxic", "spans")
        .filter(col("id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"), F.max("spans").alias("spans"))
        .withColumn("draw", xxhash64("id"))
    )
    clean_labels, toxic_labels = (
        valid_labels.filter(col("toxic") == label)
        .orderBy("draw")
        .limit(config.documents_per_label)
        for label in (0, 1)
    )
    scratch = ScratchTables()
    sample_df = scratch.store(
        documents.select(
            quoted_column(id_column).alias("id"),
            quoted_column(text_column).alias("text"),
        )
        .filter(col("text").isNotNull())
        .join(broadcast(clean_labels.union(toxic_labels)), "id")
        .groupBy("toxic", "draw")
        .agg(F.max("spans").alias("spans"), F.max("text").alias("text"))
    )
    char_counts, max_hashes = [0, 0], [None, None]
    for label, id_hash, length in sorted(
        sample_df.select("toxic", "draw", F.length("text")).collect()
    ):
        if char_counts[label] < config.characters_per_label:
            char_counts[label], max_hashes[label] = char_counts[label] + length, id_hash
    cutoff = when(col("toxic") == 0, lit(max_hashes[0])).otherwise(lit(max_hashes[1]))
    examples = sample_df.filter(col("draw") <= cutoff).collect()
    scratch.keep_only()
    return sorted(examples, key=lambda example: example.draw)


def _iter_example_batches(examples: Sequence[Row]):
    for batch_slice in iter_slices(
        pa.array([example.text for example in examples], pa.large_string())
    ):
        yield examples[batch_slice], TokenizedTexts(
            [example.text for example in examples[batch_slice]]
        )


def _deduplicate_examples(examples: Sequence[Row]) -> list[Row]:
    """Drop near-duplicates, whose repeated rare words would otherwise look predictive of a label.

    Examples with the same label are near-duplicates if they share one of their smallest shingle
    hashes.
    """
    deduplicated, seen = [], set()
    for batch, words in _iter_example_batches(examples):
        for example, shingles in zip(batch, words.shingles(5)):
            dedup_keys = {
                (example.toxic, shingle) for shingle in np.sort(shingles)[:3].tolist()
            }
            if seen.isdisjoint(dedup_keys):
                deduplicated.append(example)
                seen |= dedup_keys
    return deduplicated


class _TrainingCorpus:
    """The training documents flattened into one tagged word sequence.

    For each word, ``owners`` holds its document index, ``tags`` its tag and ``kinds`` its vocabulary
    id. ``columns`` has one row per vocabulary entry, holding indices into ``features``. Features
    that occur only once map to the sentinel index ``len(features)``.
    """

    def __init__(self, examples: Sequence[Row], min_lift: float):
        tables = [np.zeros((0, _FEATURES_PER_WORD), np.uint64)]
        vocab_ids = [np.zeros(0, np.intp)]
        span_masks, word_counts = [np.zeros(0, bool)], []
        for batch, words in _iter_example_batches(examples):
            table, batch_vocab_ids = _extract_word_features(words)
            vocab_ids.append(batch_vocab_ids + sum(map(len, tables)))
            tables.append(table)
            span_masks.append(
                words.touching([example.spans or () for example in batch])
            )
            word_counts.extend(words.counts)
        table = np.concatenate(tables)
        _, first_indices, inverse = np.unique(
            table[:, 0], return_index=True, return_inverse=True
        )
        table = table[first_indices]
        self.kinds = inverse[np.concatenate(vocab_ids)]
        self.owners = np.repeat(np.arange(len(examples)), word_counts)
        self.toxic = np.array([example.toxic for example in examples], bool)

        features, feature_ids = np.unique(table.ravel(), return_inverse=True)
        frequencies = np.bincount(
            feature_ids, np.bincount(self.kinds).repeat(_FEATURES_PER_WORD)
        )
        self.features = features[frequencies > 1]
        self.columns = _lookup_indices(table, self.features)

        needs_tags = self.toxic & np.array(
            [example.spans is None for example in examples], bool
        )
        inferred_tags = (
            needs_tags[self.owners] & self._telling_kinds(min_lift)[self.kinds]
        )
        self.tags = np.concatenate(span_masks) | inferred_tags

    def _telling_kinds(self, min_lift: float) -> np.ndarray:
        """Return a mask of the vocabulary entries that have a feature predictive of toxicity.

        Each word is counted once per document. A feature's log-likelihood ratio must exceed the log
        of the number of features, so that only about one false positive is expected.
        """
        vocab_size = len(self.columns)
        feature_count = len(self.features)
        doc_indices, vocab_ids = np.divmod(
            np.unique(self.owners * vocab_size + self.kinds), vocab_size or 1
        )
        toxic_counts, clean_counts = (
            np.bincount(
                self.columns[vocab_ids[mask]].ravel(), minlength=feature_count + 1
            )
            for mask in (self.toxic[doc_indices], ~self.toxic[doc_indices])
        )
        if not (toxic_counts.any() and clean_counts.any()):
            return np.zeros(vocab_size, bool)
        pooled_rate = (toxic_counts + clean_counts) / (
            toxic_counts.sum() + clean_counts.sum()
        )
        log_likelihood_ratio = sum(
            counts
            * np.log(
                np.maximum(counts, 1) / np.maximum(pooled_rate * counts.sum(), 1e-9)
            )
            for counts in (toxic_counts, clean_counts)
        )
        lift = (toxic_counts / toxic_counts.sum()) / (
            (clean_counts + 0.5) / clean_counts.sum()
        )
        is_predictive = (lift >= min_lift) & (
            log_likelihood_ratio > math.log1p(feature_count)
        )
        return np.append(is_predictive[:feature_count], False)[self.columns].any(axis=1)


def _extract_word_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of feature hashes per distinct word, and the row index of every word.

    Each row holds the hash of the whole word, followed by its prefix and suffix hashes.
    """
    hashes, vocab_ids = np.unique(words.hashes, return_inverse=True)
    word_indices = np.zeros(len(hashes), np.intp)
    word_indices[vocab_ids] = np.arange(len(vocab_ids))
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    hasher = words.hash_characters
    prefixes = [
        hasher(starts, np.minimum(starts + n, ends), n) for n in _PREFIX_LENGTHS
    ]
    suffixes = [hasher(np.maximum(ends - n, starts), ends, -n) for n in _SUFFIX_LENGTHS]
    return np.stack([hashes, *prefixes, *suffixes], axis=1), vocab_ids


def _lookup_indices(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each value's index in the sorted array ``keys``, or ``len(keys)`` if it is missing."""
    distinct, inverse = np.unique(values, return_inverse=True)
    indices = np.searchsorted(keys, distinct)
    return np.where(
        np.append(keys, np.uint64(0))[indices] == distinct, indices, len(keys)
    )[inverse]


def _compute_document_features(
    marginals: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return each document's intercept term and log toxic mass, in total and per hundred words.

    The mass is the sum of squared marginals. Squaring stops the many low probabilities in a very
    long text from adding up to a high score.
    """
    mass = np.bincount(doc_indices, marginals**2, num_docs)
    length_norm = np.maximum(np.bincount(doc_indices, minlength=num_docs) / 100, 1)
    return np.stack(
        [np.ones(num_docs), np.log1p(mass), np.log1p(mass / length_norm)], axis=1
    )


def _fit_calibration_curve(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with balanced class weights."""
    priors = np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            features.T @ ((_sigmoid(features @ weights) - is_toxic) / (2 * priors))
            + weights
        )

    return minimise_rprop(compute_gradient, np.zeros(features.shape[1]), steps=200)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
