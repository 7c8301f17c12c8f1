"""Topic offset sets stored as bitmaps. Each row is a 64-bit word for 64 offsets of a partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    btrim,
    col,
    count_if,
    expr,
    greatest,
    lag,
    length,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    zeroifnull,
)

PARTITION_KEYS = ["topic", "partition_id"]
BITMAP_WORD_KEYS = [*PARTITION_KEYS, "word"]

# Merge offset ranges hierarchically, with at most 2**20 ranges per group at each level.
_WORD_SHIFTS = (18, 38)


def build_offset_bitmaps(lines_df: DataFrame) -> DataFrame:
    """Aggregate offsets into ``bits`` and ``line_count`` per topic partition and ``word``."""
    return merge_words(
        lines_df.withColumns(
            {"word": _word_index(), "bits": _bit_mask(), "line_count": lit(1)}
        )
    )


def merge_words(words: DataFrame) -> DataFrame:
    """Union offset bitmaps with a bitwise OR and sum their line counts."""
    return words.groupBy(*BITMAP_WORD_KEYS).agg(
        bit_or("bits").alias("bits"), F.sum("line_count").alias("line_count")
    )


def exclude_offsets(lines_df: DataFrame, words: DataFrame) -> DataFrame:
    """Return the lines whose offset is not set in the bitmap."""
    joined_df = lines_df.withColumn("word", _word_index()).join(
        words, BITMAP_WORD_KEYS, "left"
    )
    return joined_df.filter(zeroifnull("bits").bitwiseAND(_bit_mask()) == 0).select(
        *lines_df.columns
    )


def find_offset_gaps(words: DataFrame) -> DataFrame:
    """Summarize each topic partition's line count, distinct ``offsets``, offset range and gaps."""
    base_offset = shiftleft("word", 6)
    bit_string = F.bin("bits")
    inner_gaps = regexp_extract_all(btrim(bit_string, lit("0")), lit("0+"), 0)
    last_offset = base_offset + (length(bit_string) - 1)
    ranges_df = words.select(
        *BITMAP_WORD_KEYS,
        "line_count",
        bit_count("bits").alias("offsets"),
        (last_offset - (length(btrim(bit_string, lit("0"))) - 1)).alias("first_offset"),
        last_offset.alias("last_offset"),
        size(inner_gaps).alias("gap_count"),
        zeroifnull(length(array_max(inner_gaps))).alias("longest_gap"),
    )
    for shift in _WORD_SHIFTS:
        bucketed_df = ranges_df.withColumn("span", shiftright("word", shift))
        ranges_df = _merge_offset_ranges(bucketed_df, "span")
    return _merge_offset_ranges(ranges_df).drop("word")


def _merge_offset_ranges(ranges_df: DataFrame, *extra_keys: str) -> DataFrame:
    window = Window.partitionBy(*PARTITION_KEYS, *extra_keys).orderBy("word")
    gap = col("first_offset") - 1 - lag("last_offset").over(window)
    return (
        ranges_df.withColumn("gap", gap)
        .groupBy(*PARTITION_KEYS, *extra_keys)
        .agg(
            F.min("word").alias("word"),
            F.sum("line_count").alias("line_count"),
            F.sum("offsets").alias("offsets"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gap_count") + count_if(col("gap") > 0)).alias("gap_count"),
            F.max(greatest("longest_gap", "gap")).alias("longest_gap"),
        )
    )


def _word_index() -> Column:
    return shiftright("line_offset", 6)


def _bit_mask() -> Column:
    return expr("shiftleft(1L, int(line_offset & 63))")
