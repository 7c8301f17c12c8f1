"""Find and remove benchmark passages in training documents.

Benchmark items are compiled into a suffix automaton that is sent to the executors, so the corpus
is read once and never shuffled. A benchmark too large for one automaton is sharded, with one pass
per shard. Only the hits are stored between passes, and they are joined to the documents once,
before the final pass.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    try_divide,
    unhex,
    xxhash64,
)

from postlake.llm.arrays import RollingHasher
from postlake.llm.batches import to_python_strings, with_computed_columns
from postlake.llm.columns import with_lookup_columns, quoted_column, unique_column_name
from postlake.llm.suffix_automaton import WindowAutomaton
from postlake.llm.words import TEXT_SEPARATOR, TokenizedTexts
from postlake.operators.combining import union_all
from postlake.sources.scratch import ScratchTables

_HIT_FIELDS = (
    "longest_match: bigint, item_ids: array<string>, "
    "hit_spans: array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_OVERLAP_TYPE = f"struct<n_hit: bigint, remainder: string, {_HIT_FIELDS}>"
_PROBE_WORDS = 3
_PROBE_CELLS_PER_WORD = 16


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_coverage: float = 0.05,
    automaton_bytes: int = 8 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document
    word counts as a hit if it falls within an occurrence of a window. The added columns are:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``longest_match``: the most consecutive words shared with one item, or 0 if there are no hits;
    - ``item_ids``: the distinct non-null ids of the matched items, sorted as strings;
    - ``hit_spans``: each run of matched words, with zero-based word and code point offsets;
    - ``clean_text``: the text with those spans removed;
    - ``contaminated``: whether there are hits covering at least ``max_coverage`` of the words.

    Null and empty texts have no words, in either input. All rows and columns are preserved, except
    that existing columns with these names are replaced. Only about ``automaton_bytes`` of item text
    are collected and sent to the executors at a time; a larger benchmark takes several passes and
    gives the same result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_shards = math.ceil(
        (items_df.agg(F.sum(item_bytes)).first()[0] or 1) / automaton_bytes
    )

    overlap_column = unique_column_name(documents, "overlap")
    text = quoted_column(text_column)
    overlap = col(overlap_column)

    def scan_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        scanner = _OverlapScanner(shard_df.collect(), window_words, overlap_column)
        schema = f"n_words bigint, {overlap_column} {_OVERLAP_TYPE}"
        return with_computed_columns(df, scanner, [text, overlap], schema)

    df = documents.withColumn(overlap_column, lit(None).cast(f"struct<{_HIT_FIELDS}>"))
    if num_shards > 1:
        digest = unhex(sha2(text, 256))
        prior_hits_df = _aggregate_hits(
            (scan_shard(df, shard) for shard in range(1, num_shards)), digest, overlap
        )
        df = with_lookup_columns(
            documents, digest, prior_hits_df, lambda hits: {overlap_column: hits}
        )

    is_contaminated = try_divide(overlap["n_hit"], "n_words") >= max_coverage
    return (
        scan_shard(df, 0)
        .withColumns(
            {
                "n_hit": coalesce(overlap["n_hit"], lit(0)),
                "longest_match": coalesce(overlap["longest_match"], lit(0)),
                "item_ids": coalesce(overlap["item_ids"], array()),
                "hit_spans": coalesce(overlap["hit_spans"], array()),
                "clean_text": coalesce(overlap["remainder"], text),
                "contaminated": coalesce(is_contaminated, lit(False)),
            }
        )
        .drop(overlap_column)
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    **overlap_options: float,
) -> DataFrame:
    """Drop contaminated documents and remove the matched spans from the remaining ones.

    See :func:`find_overlaps` for the options, added columns and handling of null or empty text.
    """
    overlaps_df = find_overlaps(
        documents, benchmark, text_column=text_column, **overlap_options
    )
    uncontaminated_df = overlaps_df.filter(~col("contaminated"))
    return uncontaminated_df.withColumn(text_column, col("clean_text")).drop(
        "clean_text", "contaminated"
    )


def _aggregate_hits(
    scanned_dfs: Iterable[DataFrame], digest: Column, overlap: Column
) -> DataFrame:
    """Aggregate hits from all passes by text digest, deduplicating first to keep groups small."""
    scratch = ScratchTables()
    hits_df = union_all(
        scratch.store(
            scanned_df.filter(overlap.isNotNull())
            .select(
                digest.alias("digest"), overlap.dropFields("remainder").alias("hits")
            )
            .distinct()
        )
        for scanned_df in scanned_dfs
    )
    array_aggs = (
        flatten(collect_list(f"hits.{field}")).alias(field)
        for field in ("item_ids", "hit_spans")
    )
    merged_hits = struct(
        F.max("hits.longest_match").alias("longest_match"), *array_aggs
    )
    return scratch.advance(hits_df.groupBy("digest").agg(merged_hits.alias("hits")))


def _normalise_character(character: str) -> str:
    if not character.isascii():
        return character
    return character.lower() if character.isalnum() else TEXT_SEPARATOR


class _OverlapScanner:
    """Matches texts against one benchmark shard and merges in the hits from previous passes."""

    def __init__(self, items: Sequence[Row], window_words: int, output: str):
        words = TokenizedTexts(
            [item.text or "" for item in items], _normalise_character
        )
        tokenized_items = [
            (frozenset({item.item_id} - {None}), words.spell(start, end))
            for item, start, end in zip(items, words.first, words.first[1:])
        ]
        self._automaton = WindowAutomaton(tokenized_items, window_words)
        self._shortest = int(words.counts[words.counts > 0].min(initial=window_words))
        self._probe_words = min(self._shortest, _PROBE_WORDS)
        self._probe_bits = (_PROBE_CELLS_PER_WORD * len(words.hashes) + 1).bit_length()
        self._known_probes = np.zeros(1 << self._probe_bits, bool)
        self._known_probes[self._probes(words)] = True
        self._output = output

    def __call__(self, texts: pa.Array, prior_hits: pa.Array) -> dict:
        texts = to_python_strings(texts)
        words = TokenizedTexts(texts, _normalise_character)
        hits_by_text = defaultdict(list)
        for first, last in self._stretches(words):
            for start, end, length, ids in self._automaton.occurrences(
                words.spell(first, last)
            ):
                hits_by_text[words.owners[first]].append(
                    (first + start, first + end, length, ids)
                )
        for text_idx, prior in enumerate(prior_hits.to_pylist()):
            if prior:
                length = prior["longest_match"]
                ids = frozenset(prior["item_ids"])
                for span in prior["hit_spans"]:
                    start = int(words.first[text_idx]) + span["first_word"]
                    hits_by_text[text_idx].append(
                        (start, start + span["n_words"], length, ids)
                    )
        overlaps = [None] * len(texts)
        for text_idx, hits in hits_by_text.items():
            overlaps[text_idx] = _summarize_overlap(
                texts[text_idx], words, int(words.first[text_idx]), hits
            )
        return {"n_words": words.counts, self._output: overlaps}

    def _probes(self, words: TokenizedTexts) -> np.ndarray:
        """Return a truncated hash of the n-gram starting at each word."""
        starts = np.arange(len(words.hashes))
        ends = np.minimum(starts + self._probe_words, len(starts))
        return RollingHasher(words.hashes)(starts, ends) >> np.uint64(
            64 - self._probe_bits
        )

    def _stretches(self, words: TokenizedTexts) -> Iterable[tuple[int, int]]:
        """Return the candidate word ranges that could contain a full window match.

        A match cannot span an n-gram that appears in no item, so the automaton would only follow
        suffix links there. This vectorised prefilter leaves it little text to scan.
        """
        starts, ends = words.runs(self._known_probes[self._probes(words)])
        ends = np.minimum(
            ends + self._probe_words - 1, words.first[words.owners[starts] + 1]
        )
        long_enough = ends - starts >= self._shortest
        return zip(starts[long_enough].tolist(), ends[long_enough].tolist())


def _summarize_overlap(
    text: str, words: TokenizedTexts, word_offset: int, hits: list[tuple]
) -> dict:
    """Merge a text's hits into an overlap record. ``word_offset`` is its first word's index."""
    starts, ends, lengths, id_sets = zip(*hits)
    merged: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    spans = [
        (start - word_offset, end - start, *words.offsets(start, end))
        for start, end in merged
    ]
    bounds = [0, *(offset for span in spans for offset in span[2:]), len(text)]
    return {
        "n_hit": sum(end - start for start, end in merged),
        "longest_match": max(lengths),
        "item_ids": sorted(set().union(*set(id_sets))),
        "remainder": "".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ),
        "hit_spans": [
            dict(zip(("first_word", "n_words", "start", "end"), span)) for span in spans
        ],
    }
