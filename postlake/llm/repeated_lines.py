"""Deduplicate passages across a corpus using sliding windows of lines.

Uses only built-in column functions. Duplicate detection shuffles only hashes and line numbers; the
texts are shuffled once, to join them with the spans to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from postlake.llm.columns import with_lookup_columns, quoted_column, let
from postlake.operators.combining import join_lookup
from postlake.sources.scratch import ScratchTables

# Use two independent 64-bit hashes, since a single hash would have collisions at 10^11 windows.
_HASH_COLUMNS = ("high", "low")
_TRIM_CHARS = " \t\r"


def remove_repeated_windows(
    documents: DataFrame,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the lines in all but the first occurrence of each window, and add ``n_removed_lines``.

    A window is ``window_lines`` consecutive lines, compared after trimming spaces, tabs and
    carriage returns. Blank lines are skipped, and are removed only inside a removed window.
    Occurrences are ordered by id and then by position, so repeats within a document also count.

    All rows and other columns are preserved. Null texts, empty texts and texts shorter than a
    window are unchanged; a text with all its lines removed becomes empty. Null ids sort last. Rows
    with the same id and text are treated as one document and get the same result, while different
    texts with the same id are ordered by hash.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    doc_id = quoted_column(id_column)
    text = quoted_column(text_column)
    document_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text).alias("text"),
    )
    # Project the key first: in the generator's select, the text would be rehashed for every window.
    texts = documents.select(document_key.alias("document"), text.alias("text"))
    steps = ScratchTables()
    windows = steps.store(
        texts.select("document", inline(_windows(col("text"), window_lines)))
    )
    duplicate_spans = steps.advance(
        _find_duplicate_windows(windows)
        .groupBy("document")
        .agg(
            let(sort_array(collect_set(struct("start", "end"))), _merge_windows).alias(
                "spans"
            )
        )
    )

    def build_output_columns(spans: Column) -> dict[str, Column]:
        removed_count = aggregate(
            spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return {
            text_column: when(spans.isNull(), text).otherwise(
                _remove_line_spans(text, spans)
            ),
            "n_removed_lines": coalesce(removed_count, lit(0)).cast("bigint"),
        }

    # The spans grow with the corpus, so avoid a broadcast join even when their files are small.
    return with_lookup_columns(
        documents, document_key, duplicate_spans.hint("merge"), build_output_columns
    )


def _windows(text: Column, window_lines: int) -> Column:
    """Return each window's hashes and its line range from ``start`` to ``end`` (exclusive)."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = (xxhash64(lit(name), line).alias(name) for name in _HASH_COLUMNS)
        return when(line != "", struct(line_number.alias("number"), *hashes))

    def build_windows(lines: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            window = [get(lines, index + offset) for offset in range(window_lines)]
            return struct(
                *(
                    xxhash64(*(line[name] for line in window)).alias(name)
                    for name in _HASH_COLUMNS
                ),
                window[0]["number"].alias("start"),
                (window[-1]["number"] + 1).alias("end"),
            )

        num_windows = greatest(size(lines) - window_lines + 1, lit(0))
        return transform(F.slice(lines, 1, num_windows), hash_window)

    trimmed_lines = transform(
        split(text, "\n"), lambda line: btrim(line, lit(_TRIM_CHARS))
    )
    return let(array_compact(transform(trimmed_lines, hash_line)), build_windows)


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = struct("document", "start")
    duplicate_hashes = (
        windows.groupBy(*_HASH_COLUMNS)
        .agg(F.min(position).alias("first_place"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return join_lookup(windows, duplicate_hashes, *_HASH_COLUMNS).filter(
        position != col("first_place")
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. The input must be sorted."""
    start_windows = F.filter(
        windows,
        lambda window, i: coalesce(
            window["start"] > get(windows, i - 1)["end"], lit(True)
        ),
    )
    end_windows = F.filter(
        windows,
        lambda window, i: coalesce(
            window["end"] < get(windows, i + 1)["start"], lit(True)
        ),
    )
    return zip_with(
        start_windows,
        end_windows,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        gap_starts = array_prepend(spans["end"], 0)
        gap_ends = array_append(spans["start"], size(lines))
        gaps = zip_with(
            gap_starts, gap_ends, lambda a, b: when(a < b, sequence(a, b - 1))
        )
        remaining_lines = transform(
            flatten(array_compact(gaps)), lambda index: get(lines, index)
        )
        return array_join(remaining_lines, "\n")

    return let(split(text, "\n"), join_remaining_lines)
