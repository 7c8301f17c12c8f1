import random

import pytest

from postlake.llm.queries import deduplicated_lines
from postlake.llm.repeated_lines import remove_repeated_windows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_dataset_path, get_physical_plan


def deduplicate_lines_sequentially(texts, window_size):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            *(non_blank_indices[offset:] for offset in range(window_size))
        ):
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, "\n".join(remaining_lines), len(removed_indices)


@pytest.mark.parametrize("size", [1, 3])
def test_matches_sequential_deduplication_on_random_documents(spark, size):
    rng = random.Random(size)
    lines = ["", " ", "a\r", " a", *"abcdefgh"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(120)]
    result_df = remove_repeated_windows(
        create_documents_df(spark, reversed(list(enumerate(texts)))), size
    )
    assert_same_rows(result_df, deduplicate_lines_sequentially(texts, size))


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(60_000))
    partial_duplicate = "\n".join(
        f"line {n}" if n % 4 else f"own {n}" for n in range(60_000)
    )
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "a\nb", "a\nb", 0),
        (4, "a\nb\nc", "a\nb\nc", 0),
        (4, "a\nb\nc", "a\nb\nc", 0),
        (5, "x\n\na\n\nb\nc\n\ny", "x\n\n\ny", 4),
        (None, "a\nb\nc", "", 3),
        (6, long_text, long_text, 0),
        (
            7,
            partial_duplicate,
            "\n".join(f"own {n}" for n in range(0, 60_000, 4)),
            45_000,
        ),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]), "n_removed_lines"
    )
    actual = remove_repeated_windows(docs_df).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed_lines) for row in actual],
        [(doc_id, *expected) for doc_id, _, *expected in cases],
    )
    assert_conflicting_columns_preserved(actual)


def test_deduplicates_shared_passage_across_documents_with_same_id(spark):
    docs_df = create_documents_df(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    assert sorted(
        row.n_removed_lines for row in remove_repeated_windows(docs_df).collect()
    ) == [0, 3]


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_windows(create_documents_df(spark, [])).collect()


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark):
    result_df = deduplicated_lines(spark, get_dataset_path("sf0.01"))
    assert_same_rows(
        result_df, run_reference_sql(get_dataset_path("sf0.01"), "deduplicated_lines")
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
