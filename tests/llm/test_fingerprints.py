import random
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    sort_array,
    split,
    transform,
    xxhash64,
)

from postlake.llm.fingerprints import (
    compare_versions,
    fingerprint,
    fingerprint_difference,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)


def create_text_pairs_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "text string, new string").coalesce(2)


def paragraphs(numbers):
    return "\n".join(f"Paragraph {number} é" for number in numbers)


def hash_exclusive_lines(text_col, other_col):
    lines, other_lines = (
        array_remove(split(col, "\n"), "") for col in (text_col, other_col)
    )
    return sort_array(
        transform(array_except(lines, other_lines), lambda line: xxhash64(line))
    )


def test_peeling_recovers_exact_paragraph_diff_with_retries(spark):
    rng = random.Random(1)
    set_pairs = [
        [set(rng.sample(range(2 * size), size)) for _ in "ab"]
        for size in [*range(1, 40), *range(1, 40), 300, 5_000]
    ]
    pairs_df = create_text_pairs_df(
        spark, [tuple(map(paragraphs, pair)) for pair in set_pairs]
    )
    actual = compare_versions(pairs_df, {"new": F.col("new")}).select(
        *(
            f"new_difference.{field}"
            for field in ("removed", "added", "similarity", "cells")
        ),
        hash_exclusive_lines("text", "new"),
        hash_exclusive_lines("new", "text"),
    )
    actual = actual.collect()
    for (old, new), (removed, added, similarity, _, *expected) in zip(
        set_pairs, actual, strict=True
    ):
        assert [removed, added] == expected
        assert similarity == len(old & new) / len(old | new)
    assert actual[3].cells == 36 and actual[-1].cells > 5_000


def test_recovers_small_diff_in_long_text_from_fingerprints_alone(spark):
    long_text = paragraphs(range(100_000))
    pairs_df = create_text_pairs_df(
        spark,
        [(long_text, paragraphs(range(2, 100_003))), (long_text, paragraphs(range(9)))],
    )
    fingerprints = pairs_df.select(
        fingerprint("text").alias("a"), fingerprint("new").alias("b")
    ).collect()
    assert len(fingerprints[0].a) == 1728
    invalid_pairs = [
        (None, fingerprints[0].a),
        ("not Base64", "AAAA"),
        (fingerprints[0].a, "A" * 144),
        ("", ""),
    ]
    fingerprints_df = create_text_pairs_df(
        spark, [*map(tuple, fingerprints), *invalid_pairs]
    )
    diff_rows = fingerprints_df.select(fingerprint_difference("text", "new")).collect()
    small_diff, *other_diffs = [row[0] for row in diff_rows]
    assert (len(small_diff.removed), len(small_diff.added)) == (2, 3)
    assert other_diffs == [None] * 5


def compute_similarities(spark, pairs):
    comparison_df = compare_versions(
        create_text_pairs_df(spark, pairs), {"new": F.col("new")}
    )
    return [
        row.likeness
        for row in comparison_df.select("new_difference.likeness").collect()
    ]


@pytest.mark.parametrize("kept_words", [0, 100, 200, 290])
def test_likeness_approximates_shingle_jaccard_for_edited_paragraph(spark, kept_words):
    pairs = [
        tuple(
            f"{generate_text(n, kept_words)} {generate_text((n, side), 300 - kept_words)}"
            for side in "ab"
        )
        for n in range(300)
    ]
    shared_shingles = max(kept_words - 4, 0)
    assert mean(compute_similarities(spark, pairs)) == pytest.approx(
        shared_shingles / (2 * 296 - shared_shingles), abs=0.03
    )


def test_likeness_weights_paragraphs_by_length_and_tolerates_rewrapping(spark):
    body = generate_text("body", 500)
    parts = [generate_text(n, 400) for n in range(5)]
    footnoted, rewrapped, unrelated, punctuation_only = compute_similarities(
        spark,
        [
            (body, f"{body}\nnote"),
            ("\n".join(parts), " ".join(parts)),
            (generate_text("one", 100_000), generate_text("other", 100_000)),
            ("***\n?!", "---\n?!"),
        ],
    )
    assert footnoted == len(body) / (len(body) + len("note"))
    assert rewrapped > 0.8 and unrelated == 0 and punctuation_only == 2 / 8


def test_handles_edge_case_rows(spark):
    cases = [
        (None, "", 1.0),
        (" \n\n", None, 1.0),
        (None, "a", 0.0),
        ("a\nb", " b\r\n\na\na", 1.0),
        ("a\nb", "a\nc", 1 / 3),
    ] * 2
    pairs_df = with_conflicting_columns(
        create_text_pairs_df(spark, [case[:2] for case in cases]), "fingerprint"
    )
    actual = compare_versions(pairs_df, {"new": F.col("new")}).collect()
    for row, (_, _, similarity) in zip(actual, cases, strict=True):
        assert (
            row.new_difference.similarity == row.new_difference.likeness == similarity
        )
        assert (row.fingerprint == row.new_fingerprint) == (similarity == 1)
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input_and_rejects_invalid_cell_count(spark):
    assert not compare_versions(
        create_text_pairs_df(spark, []), {"new": F.col("new")}
    ).collect()
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint("text", cells=10)
