"""Compact the small files created by frequent appends into fewer, larger files.

New files are published only after their row counts and checksums match the original data, so an
interrupted or failed compaction leaves the table unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from postlake.functions.values import row_hash
from postlake.jobs.checks import require_equal
from postlake.operators.cleaning import with_dimensions
from postlake.sources.files import FileSystemClient
from postlake.sources.store import TableStore

TARGET_FILE_BYTES = 256 << 20


def compact_table(
    spark: SparkSession,
    folder: str,
    table: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact table parts whose average file size is under half the target, and return the table.

    Large files from earlier compactions are skipped, so the cost scales with newly appended data.
    The schema and streaming progress are preserved, so a stream can keep appending. If it publishes
    a batch concurrently, whichever commit comes second fails safely and can be retried.
    """
    store = TableStore(spark, folder)
    fs = FileSystemClient(spark, folder)
    part_stats = {part: fs.measure(part) for part in store.folders(table)}
    # Exclude each part's completion marker from its file count.
    small_parts = {
        part: (size, count - 1)
        for part, (size, count) in part_stats.items()
        if size < (count - 1) * target_file_bytes / 2
    }
    target_file_count = math.ceil(
        sum(size for size, _ in small_parts.values()) / target_file_bytes
    )
    if sum(count for _, count in small_parts.values()) > target_file_count:
        expected_checksums = _compute_group_checksums(
            store.read(table, folders=small_parts)
        )
        compacted_df = store.rewrite(
            table, lambda df: df.repartition(target_file_count), folders=small_parts
        )
        require_equal(
            f"rows of {table}",
            expected_checksums,
            _compute_group_checksums(compacted_df),
        )
        store.publish()
    return store.read(table)


def compact_locations(
    spark: SparkSession,
    folder: str,
    table: str = "locations",
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite a clean locations table into files near the target size, partitioned by post year."""
    store = TableStore(spark, folder)
    if "stream_id" in store.progress:
        raise ValueError(
            "a stream could not append to a table by post year; use compact_table"
        )
    source_df = with_dimensions(store.read(table))
    year_stats = _compute_group_checksums(source_df, "post_year")
    stored_bytes = sum(
        FileSystemClient(spark, folder).measure(part)[0]
        for part in store.folders(table)
    )
    files_per_row = (
        stored_bytes
        / target_file_bytes
        / max(sum(stats.rows for stats in year_stats), 1)
    )
    file_counts = {
        stats.post_year: math.ceil(stats.rows * files_per_row) for stats in year_stats
    }
    compacted_df = store.replace(
        table,
        _repartition_by_output_file(source_df, file_counts),
        partition_by=["post_year"],
    )
    require_equal(
        f"rows of {table}",
        year_stats,
        _compute_group_checksums(compacted_df, "post_year"),
    )
    store.publish()
    return compacted_df


def _repartition_by_output_file(
    df: DataFrame, file_counts: Mapping[int | None, int]
) -> DataFrame:
    """Repartition each post year into one partition per output file, each sorted by timestamp."""
    # Salt by scan position so that even heavily duplicated rows are evenly distributed.
    salt = xxhash64(monotonically_increasing_id())
    partition_id = when(lit(False), 0)
    num_partitions = 0
    for year, count in file_counts.items():
        in_year = col("post_year").eqNullSafe(year)
        partition_id = partition_id.when(
            in_year, num_partitions + pmod("place", lit(count))
        )
        num_partitions += count
    return (
        df.withColumn("place", salt)
        .repartitionById(max(num_partitions, 1), partition_id.cast("int"))
        .drop("place")
        .sortWithinPartitions("post_year", "timestamp")
    )


def _compute_group_checksums(df: DataFrame, *group_columns: str) -> set[Row]:
    """Collect the row count and an order-independent checksum per group. Assumes few groups."""
    digest = row_hash(*map(col, df.columns)).cast("decimal(28,0)")
    totals_df = df.groupBy(*group_columns).agg(
        F.count("*").alias("rows"), F.sum(digest).alias("checksum")
    )
    return set(totals_df.collect())
