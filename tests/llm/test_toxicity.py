import random
from itertools import product

import numpy as np
import pytest

from postlake.llm.chain import compute_marginals
from postlake.llm.queries import toxicity_scores
from postlake.llm.toxicity import TrainingConfig, score_toxicity, train_tagger
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_dataset_path, read_table_rows

HARMLESS_WORDS = generate_words("harmless", 400)
# Synthetic placeholders for real insults.
INSULTS = [f"zyxqv{suffix}" for suffix in ("a", "er", "ing", "ish", "o", "us")]


def make_harmless_text(seed, n_words=60):
    return " ".join(random.Random(seed).choices(HARMLESS_WORDS, k=n_words))


def labels(spark, rows, schema_suffix=""):
    return spark.createDataFrame(
        list(rows), f"doc_id bigint, toxic int{schema_suffix}"
    ).coalesce(1)


def generate_training_rows():
    for n in range(200):
        insults = " ".join(random.Random(n).choices(INSULTS, k=2)) if n % 4 == 0 else ""
        yield n, f"{make_harmless_text(n)} {insults} {make_harmless_text(-n - 1)}"


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        *generate_training_rows(),
        (None, "no id"),
        (900, None),
        (901, ""),
        (1, make_harmless_text(0)),
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)]
    edge_case_labels = [(None, 1), (900, 1), (901, 1), (3, None), (0, 0), (999, 1)]
    return train_tagger(
        with_conflicting_columns(create_documents_df(spark, doc_rows)),
        labels(spark, label_rows + edge_case_labels),
    )


@pytest.mark.parametrize("transition", [-3.0, 0.0, 5.0])
def test_marginals_match_brute_force_enumeration(transition):
    emissions = np.random.default_rng(1).normal(-2, 3, 10)
    transition_mask = np.arange(9) != 3
    tag_sequences = np.array(list(product([0, 1], repeat=10)))
    pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:] * transition_mask
    potentials = np.exp(tag_sequences @ emissions + transition * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = compute_marginals(
        emissions, transition, transition_mask
    )
    assert unary_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum(), abs=1e-6
    )
    assert pairwise_marginals == pytest.approx(
        potentials @ pairs / potentials.sum(), abs=1e-6
    )


def test_spans_cover_toxic_words_including_unseen_variants(spark, model):
    text = f"É \N{GRINNING FACE} {make_harmless_text('a')} ZYXQVO, zyxqvest {make_harmless_text('b')}"
    row = score_toxicity(create_documents_df(spark, [(1, text)]), model).first()
    assert [text[span.start : span.end] for span in row.toxic_spans] == [
        "ZYXQVO, zyxqvest"
    ]
    assert row.toxicity >= 0.7


def test_handles_edge_case_rows(spark, model):
    long_text = make_harmless_text("long", 250_000)
    texts = [None, "", "...", long_text, f"{long_text} {' '.join(INSULTS)}", None]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "toxicity"
    )
    predictions = score_toxicity(docs_df, model).collect()
    assert [row.toxicity >= 0.7 for row in predictions] == [False] * 4 + [True, False]
    assert [len(row.toxic_spans) for row in predictions] == [0, 0, 0, 0, 1, 0]
    assert 0 <= predictions[0].toxicity == min(row.toxicity for row in predictions)
    assert_conflicting_columns_preserved(predictions)


def test_span_labels_train_tagger_to_include_harmless_word_in_toxic_phrase(spark):
    phrase = f"zyxqva {HARMLESS_WORDS[0]}"
    doc_rows = [
        (n, f"{phrase if n % 2 else HARMLESS_WORDS[0]} {make_harmless_text(n, 20)}")
        for n in range(200)
    ]
    label_rows = [(n, n % 2, [(0, len(phrase))] * (n % 2)) for n in range(200)]
    labels_df = labels(spark, label_rows, ", spans array<struct<start: int, end: int>>")
    tagger = train_tagger(create_documents_df(spark, doc_rows), labels_df)
    text = f"{HARMLESS_WORDS[0]} {HARMLESS_WORDS[1]} {phrase} {HARMLESS_WORDS[2]}"
    spans = (
        score_toxicity(create_documents_df(spark, [(1, text)]), tagger)
        .first()
        .toxic_spans
    )
    assert tagger.transition > 0 and [
        text[span.start : span.end] for span in spans
    ] == [phrase]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, model):
    docs_df = create_documents_df(spark, generate_training_rows())
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)]
    config = TrainingConfig(documents_per_label=30, characters_per_label=1_000)
    a, b = (
        train_tagger(docs_df.repartition(n), labels(spark, label_rows), config)
        for n in (1, 5)
    )
    assert (
        np.array_equal(a.weights, b.weights)
        and len(a.features) < len(model.features) / 2
    )


def test_empty_training_set_yields_zero_toxicity(spark):
    untrained_tagger = train_tagger(create_documents_df(spark, []), labels(spark, []))
    assert score_toxicity(
        create_documents_df(spark, [(1, INSULTS[0])]), untrained_tagger
    ).first()[2:] == (0, [])
    assert not score_toxicity(
        create_documents_df(spark, []), untrained_tagger
    ).collect()


def test_recall_and_precision_on_held_out_documents(spark):
    ground_truth = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(get_dataset_path("sf0.1"), "labels")
    }
    predictions = toxicity_scores(spark, get_dataset_path("sf0.1")).collect()
    pairs = [
        (r.predicted, ground_truth[r.doc_id])
        for r in predictions
        if r.held_out and r.doc_id in ground_truth
    ]
    y_pred, y_true = np.array(pairs, bool).T
    # One in 15 documents labelled toxic in this dataset has no toxic words, which limits recall.
    assert y_pred[y_true].mean() > 0.9 and y_true[y_pred].mean() > 0.95
