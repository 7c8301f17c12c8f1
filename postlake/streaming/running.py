"""Helpers for running streaming queries and updating tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlake.operators.combining import join_lookup
from postlake.sources.store import TableStore

# A batch's keys are grouped into about 2**12 buckets, then merged into at most _MAX_SCAN_RANGES
# range predicates to push down to the scan.
_KEY_BUCKET_BITS = 12
_MAX_SCAN_RANGES = 64


@dataclass(frozen=True)
class Target:
    """Output location and trigger settings for a streaming job.

    With an ``interval`` such as ``"1 minute"`` the job runs until stopped. Without one it processes
    all available data and stops; restarting it resumes from the checkpoint.
    """

    folder: str
    checkpoint_dir: str | None = None
    interval: str | None = None

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_dir or self.table('_checkpoints')}/{name}"


def append_to_table(
    stream_df: DataFrame, target: Target, table_name: str, table_format: str = "parquet"
) -> StreamingQuery:
    """Append a stream to ``target.table(table_name)`` exactly once, using the sink's commit log."""
    writer = stream_df.writeStream.format(table_format).option(
        "path", target.table(table_name)
    )
    return _start(writer, target, table_name)


def start_table_updates(
    stream_df: DataFrame,
    target: Target,
    checkpoint_name: str,
    process_batch: Callable[[TableStore, DataFrame], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Update the target's tables with ``process_batch``, applying each micro-batch exactly once.

    Changes are committed together with the batch ID, so a batch that Spark replays after a restart
    is either skipped or applied to the table state that preceded it.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Reopen the store for each batch to pick up any compaction or deletion since the last one.
        store = TableStore(spark, target.folder)
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if store.progress.get("stream_id", stream_id) != stream_id:
            raise ValueError(
                f"the tables under {target.folder} belong to another checkpoint"
            )
        if batch_id > store.progress.get("batch_id", -1):
            process_batch(store, batch_df)
            store.publish(stream_id=stream_id, batch_id=batch_id)
        else:
            # Stateful operators only commit their state once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return _start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        target,
        checkpoint_name,
    )


def near_keys(stored_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter stored rows to ranges covering the batch's integer keys, for predicate pushdown.

    The ranges exclude the largest gaps between keys, so a late record adds only a narrow range to
    the scan. The batch should be cached or otherwise materialized.
    """
    batch_df = batch_df.filter(col(key).isNotNull())
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return stored_df.filter(lit(False))
    shift = max((max_key - min_key).bit_length() - _KEY_BUCKET_BITS, 0)
    buckets = (
        batch_df.groupBy(shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    )
    gaps = [(left[2], right[1]) for left, right in pairwise(sorted(buckets))]
    largest_gaps = sorted(
        nlargest(_MAX_SCAN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [min_key, *chain.from_iterable(largest_gaps), max_key]
    predicates = (
        f"{key} >= {low}L AND {key} <= {high}L"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return stored_df.filter(" OR ".join(predicates))


def read_matching_rows(
    store: TableStore, table_name: str, batch_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Read the table's unmerged rows that match the batch on ``join_keys``.

    The first join key must be the integer column by which the table's files are sorted.
    """
    candidates_df = near_keys(store.read(table_name), batch_df, join_keys[0])
    return join_lookup(
        candidates_df,
        batch_df.select(*join_keys).distinct(),
        *join_keys,
        how="left_semi",
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _start(
    writer: DataStreamWriter, target: Target, checkpoint_name: str
) -> StreamingQuery:
    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", target.checkpoint(checkpoint_name))
        .trigger(**trigger)
        .start()
    )
