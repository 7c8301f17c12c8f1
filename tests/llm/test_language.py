import numpy as np
import pytest

from postlake.llm.language import (
    encode_trigrams,
    sum_trigram_vectors,
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from postlake.llm.queries import language_predictions
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_dataset_path, read_table_rows

ALPHABETS = {"aa": "aeklmnst", "bb": "aeioprsu", "cc": "αβγδεικλ"}
SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (lang, generate_text(n, 200, letters=alphabet))
    for lang, alphabet in ALPHABETS.items()
    for n in range(9)
]


@pytest.fixture(scope="module")
def profiles(spark):
    edge_case_rows = [
        (None, "zzz zzz"),
        ("dd", None),
        ("ee", "12 34"),
        TRAINING_ROWS[0],
    ]
    return train_language_profiles(
        spark.createDataFrame(TRAINING_ROWS + edge_case_rows, SCHEMA)
    )


def encode_trigram(trigram):
    return ord(trigram[0]) << 42 | ord(trigram[1]) << 21 | ord(trigram[2])


def test_trigram_vectors_are_nearly_orthogonal_even_with_shared_letters():
    vectors = 1 - 2.0 * encode_trigrams(
        np.array([encode_trigram(trigram) for trigram in ("abc", "cba", "abd", "aab")]),
        4096,
    )
    assert np.abs(vectors @ vectors.T / 4096 - np.eye(4)).max() < 0.07


def test_sum_trigram_vectors_returns_weighted_sum_per_group():
    trigrams = np.arange(1500) * 7919
    counts = np.arange(1500) % 20 + 1
    group_ids = np.arange(1500) % 2
    weighted_vectors = np.sqrt(counts).round()[:, None] * (
        1 - 2.0 * encode_trigrams(trigrams, 256)
    )
    expected = [
        weighted_vectors[group_ids == group_id].sum(axis=0) for group_id in range(3)
    ]
    assert np.array_equal(
        sum_trigram_vectors(group_ids, trigrams, counts, 3, 256), expected
    )


def test_handles_edge_case_rows(spark, profiles):
    mixed_language_text = generate_text(
        1, 2_000, letters=ALPHABETS["aa"]
    ) + generate_text(2, 250_000, letters="αβγδεικλ")
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 34 !", "und"),
        (generate_text("x", 12, letters=ALPHABETS["bb"]).upper(), "bb"),
        (mixed_language_text, "cc"),
    ]
    docs_df = create_documents_df(spark, [(None, text) for text, _ in cases * 2])
    predictions = identify_languages(
        with_conflicting_columns(docs_df, "lang_pred"), profiles
    ).collect()
    assert profiles.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases * 2]
    assert all((row.lang_score == 0) == (row.lang_pred == "und") for row in predictions)
    assert_conflicting_columns_preserved(predictions)


def test_filters_out_unknown_scripts_and_unselected_languages(spark, profiles):
    texts = [
        generate_text(7, 80, letters=alphabet)
        for alphabet in ("жзийклмн", *ALPHABETS.values())
    ]
    docs_df = create_documents_df(spark, enumerate([None, *texts]))
    assert [row.doc_id for row in filter_by_language(docs_df, profiles).collect()] == [
        2,
        3,
        4,
    ]
    assert [
        row.doc_id for row in filter_by_language(docs_df, profiles, ["bb"]).collect()
    ] == [3]


def test_ties_break_alphabetically_and_training_is_order_independent(spark):
    training_df = spark.createDataFrame(
        [(lang, text) for lang in "ba" for _, text in TRAINING_ROWS], SCHEMA
    )
    tied_profiles = train_language_profiles(training_df)
    assert tied_profiles.nearest([TRAINING_ROWS[0][1]])[0] == ["a"]
    assert np.array_equal(
        tied_profiles.prototypes,
        train_language_profiles(training_df.repartition(5)).prototypes,
    )


def test_empty_training_set_yields_undetermined_language(spark):
    empty_profiles = train_language_profiles(spark.createDataFrame([], SCHEMA))
    assert (
        identify_languages(create_documents_df(spark, [(1, "word")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert not filter_by_language(
        create_documents_df(spark, []), empty_profiles
    ).collect()


def test_accuracy_on_held_out_documents(spark):
    ground_truth = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(get_dataset_path("sf0.01"), "documents")
    }
    predictions = language_predictions(spark, get_dataset_path("sf0.01")).collect()
    assert len(predictions) == len(ground_truth) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
