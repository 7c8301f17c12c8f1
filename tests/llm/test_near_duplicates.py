import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from postlake.llm import near_duplicates as near_duplicate_module
from postlake.llm.arrays import mix64
from postlake.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from postlake.llm.queries import near_duplicates
from postlake.llm.weighted_minhash import compute_weighted_minhash
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_dataset_path, read_table_rows


def brute_force_clusters(rows):
    """Return each document's ID and cluster ID using all-pairs weighted Jaccard similarity."""
    min_id_by_text, shingle_counts = {}, {}
    for doc_id, text in sorted(rows):
        if min_id_by_text.setdefault(text, doc_id) == doc_id:
            words = re.findall(r"[^\W_]+", text.lower())
            starts = range(max(len(words) - 4, min(len(words), 1)))
            shingle_counts[doc_id] = Counter(
                tuple(words[start : start + 5]) for start in starts
            )
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_counts.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)

    total_weights, overlaps = Counter(), Counter()
    for shingle, doc_ids in inverted_index.items():
        idf = math.log(1 + len(shingle_counts) / len(doc_ids)) + math.log(
            1 + len(shingle_counts)
        )
        weights = {
            n: round((1 + math.log(shingle_counts[n][shingle])) * idf * 1024)
            for n in doc_ids
        }
        total_weights.update(weights)
        overlaps.update(
            {(a, b): min(weights[a], weights[b]) for a, b in combinations(doc_ids, 2)}
        )
    clusters = {doc_id: {doc_id} for doc_id in shingle_counts}
    for (a, b), overlap in overlaps.items():
        if overlap / (total_weights[a] + total_weights[b] - overlap) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[min_id_by_text[text]])) for doc_id, text in rows]


def make_near_duplicate_chain(seed, size):
    """Generate long near-duplicate chains by repeatedly changing a few words of an earlier text."""
    rng = random.Random(seed)
    variants = [generate_words(seed, 90)]
    for _ in range(size - 1):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = rng.choice(["the", "of"])
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize("features", [3, 2_000])
def test_minhash_collision_rate_approximates_weighted_jaccard(features):
    hashes = mix64(np.arange(features, dtype=np.uint64))
    rng = np.random.default_rng(features)
    a = rng.integers(1_000, 50_000, features)
    b = (a * rng.uniform(0.4, 1.8, features)).astype(int)
    collision_rate = np.mean(
        compute_weighted_minhash(hashes, a, 4_000)
        == compute_weighted_minhash(hashes, b, 4_000)
    )
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


@pytest.mark.parametrize(
    "matching",
    [
        MatchingConfig(),
        MatchingConfig(block_bytes=9_000, chunk_bytes=30_000),
        MatchingConfig(block_bytes=4_000, max_partners=3),
    ],
)
def test_clusters_match_brute_force_regardless_of_partitioning(spark, matching):
    texts = [
        *make_near_duplicate_chain(1, 120),
        *make_near_duplicate_chain(2, 30),
        *(generate_text(n, 60) for n in range(40)),
    ]
    rows = list(enumerate(random.Random(0).choices(texts, k=400)))
    expected = brute_force_clusters(rows)
    assert 50 < len({class_id for _, class_id in expected}) < 150
    clusters_df = cluster_near_duplicates(create_documents_df(spark, rows), matching)
    assert_same_rows(clusters_df.select("doc_id", "class_id"), expected)


def test_large_clusters_in_skewed_data_are_not_split(spark):
    words = generate_words("family", 150)
    variants = [
        " ".join([*words[: n % 150], f"w{n}", *words[n % 150 + 1 :]])
        for n in range(1_000)
    ]
    texts = [
        *variants,
        *[generate_text("copied", 50)] * 1_000,
        *(generate_text(n, 50) for n in range(1_000)),
    ]
    actual = cluster_near_duplicates(
        create_documents_df(spark, enumerate(texts))
    ).collect()
    assert {row.doc_id: (row.class_id, row.class_size) for row in actual} == {
        n: (n // 1_000 * 1_000, 1_000) if n < 2_000 else (n, 1) for n in range(3_000)
    }


@pytest.mark.parametrize("own_words", [2, 9])
def test_verification_cost_is_linear_for_pages_sharing_template(
    spark, monkeypatch, own_words
):
    original_verify = near_duplicate_module._verify
    tile_row_counts = []

    def verify_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicate_module, "_verify", verify_spy)
    template = generate_words("template", 100)
    texts = [
        " ".join([*template, *(f"own{n}x{k}" for k in range(own_words))])
        for n in range(300)
    ]
    if own_words == 2:
        # The excerpt has no unique text, so it becomes a pivot despite matching none of the pages.
        texts.append(" ".join(template[:78]))
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), MatchingConfig(chunk_bytes=80_000)
    )
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"), brute_force_clusters(rows)
    )
    assert tile_row_counts[0] < 10 * len(rows) and tile_row_counts[1] == 0


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    cases = [
        (1, None, 1),
        (2, "", 1),
        (3, "?!", 3),
        (4, "Two words", 4),
        (5, "two, WORDS.", 4),
        (5, "two, WORDS.", 4),
        (5, "another text under one id", 5),
        (None, "two words", 4),
        (None, "nameless and alone", None),
        (6, long_text, 6),
        (7, f"a new start {long_text}", 6),
        (8, long_text[:100_000] + generate_text("other", 100_000), 8),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]), "class_id"
    )
    actual = cluster_near_duplicates(docs_df).collect()
    assert_same_rows([(row.doc_id, row.text, row.class_id) for row in actual], cases)
    assert_conflicting_columns_preserved(actual)

    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(n,) for n in (1, 3, 4, 5, None, 6, 8)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not cluster_near_duplicates(create_documents_df(spark, [])).collect()


def test_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(get_dataset_path("sf0.01"), "documents")
    ]
    clusters_df = near_duplicates(spark, get_dataset_path("sf0.01")).drop("class_size")
    assert_same_rows(clusters_df, brute_force_clusters(rows))
