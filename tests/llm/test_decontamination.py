import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.decontamination import decontaminate, find_overlaps
from postlake.llm.queries import benchmark_overlaps
from postlake.llm.suffix_automaton import WindowAutomaton
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_dataset_path, read_table_rows

BENCHMARK_ITEM = generate_text("item", 15)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string").coalesce(1)


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(texts, items, window_size):
    """Yield the word count, matched word count and sorted matching item IDs for each text."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window_size + 1, min(len(words), 1))):
            item_ids_by_window[words[start : start + window_size]].add(str(item_id))
    lengths = set(map(len, item_ids_by_window))
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(matched_ids)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(items, text):
    automaton = WindowAutomaton([(frozenset(), item) for item in items], window_words=4)
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected


@pytest.mark.parametrize(
    "shortest, automaton_bytes", [(0, 1 << 20), (2, 1 << 20), (4, 250)]
)
def test_overlaps_match_brute_force_in_single_and_multiple_passes(
    spark, shortest, automaton_bytes
):
    rng = random.Random(shortest)

    def make_random_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "b", "é", "É"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words)

    items = [(i % 25, make_random_text(shortest, 12)) for i in range(30)]
    texts = [make_random_text(0, 60) for _ in range(150)]
    overlaps_df = find_overlaps(
        create_documents_df(spark, enumerate(texts)),
        benchmark(spark, items),
        6,
        0.05,
        automaton_bytes,
    )
    actual = (
        overlaps_df.orderBy("doc_id").select("n_words", "n_hit", "item_ids").collect()
    )
    assert list(map(tuple, actual)) == list(brute_force_contamination(texts, items, 6))


def test_removes_matched_spans_and_drops_documents_at_coverage_threshold(spark):
    prefix = generate_text(1, 200)
    suffix = generate_text(2, 85)
    long_text = generate_text(3, 300_000)
    texts = [
        None,
        "",
        f"{prefix} {BENCHMARK_ITEM} {suffix}",
        f"{prefix} é ({BENCHMARK_ITEM.upper()}) {suffix}",
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (None, f"{long_text} {BENCHMARK_ITEM}"), (1, "")]
    )
    benchmark_df = benchmark(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (8, None),
            (9, "..."),
        ],
    )
    actual = decontaminate(
        with_conflicting_columns(docs_df, "n_hit"), benchmark_df
    ).collect()
    assert [row.text for row in actual] == [
        None,
        "",
        f"{prefix} é () {suffix}",
        f"{long_text} ",
        "",
    ]
    assert (actual[2].n_hit, actual[2].longest_match, actual[2].item_ids) == (
        15,
        15,
        ["7"],
    )
    [span] = actual[2].hit_spans
    assert (
        span.first_word == 201
        and texts[3][span.start : span.end] == BENCHMARK_ITEM.upper()
    )
    assert_conflicting_columns_preserved(actual)


def test_windows_do_not_cross_document_boundaries(spark):
    halves = list(
        enumerate(
            [" ".join(BENCHMARK_ITEM.split()[:7]), " ".join(BENCHMARK_ITEM.split()[7:])]
        )
    )
    overlaps_df = find_overlaps(
        create_documents_df(spark, halves).coalesce(1),
        benchmark(spark, [(1, BENCHMARK_ITEM)]),
    )
    assert [row.n_hit for row in overlaps_df.collect()] == [0, 0]


def test_handles_empty_documents_or_benchmark(spark):
    assert not find_overlaps(
        create_documents_df(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).collect()
    row = find_overlaps(
        create_documents_df(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        15,
        0,
        [],
        False,
    )


def test_query_matches_brute_force(spark):
    data_dir = get_dataset_path("sf0.01")
    rows = read_table_rows(data_dir, "documents")
    items = [tuple(item.values()) for item in read_table_rows(data_dir, "benchmark")]
    reference_overlaps = brute_force_contamination(
        [row["text"] for row in rows], items, 13
    )
    expected = [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for row, (n_words, n_hit, item_ids) in zip(rows, reference_overlaps)
        for digest in [hashlib.sha256(",".join(item_ids).encode()).hexdigest()]
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlaps(spark, data_dir), expected)
