"""Streaming ingestion: source tables to streams, topics to files, streams to clean tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from postlake.entities import ENTITIES, LINE_POSITION_COLUMNS, TOPICS, Entity
from postlake.functions.json_text import decode_utf8
from postlake.operators.cleaning import clean
from postlake.operators.decoding import decode
from postlake.operators.envelopes import STREAM_PREFIX, build_stream_envelopes
from postlake.operators.offsets import (
    PARTITION_KEYS,
    merge_words,
    build_offset_bitmaps,
    exclude_offsets,
)
from postlake.session import cached, run_concurrently
from postlake.sources.landing import land_lines
from postlake.sources.store import TableStore
from postlake.streaming.running import (
    Target,
    append_to_table,
    start_table_updates,
    read_matching_rows,
)

CLEAN_TABLES = "clean_tables"
LANDED_OFFSETS = "landed_offsets"
FILE_FORMATS = ("parquet", "orc")


def start_publishing(
    sources: Mapping[Entity, DataFrame],
    target: Target,
    table_format: str = "parquet",
    spread_keys: bool = False,
) -> list[StreamingQuery]:
    """Write streamed source rows as stream envelopes, with one sink per stream."""
    return [
        append_to_table(
            build_stream_envelopes(source_df, entity, spread_keys),
            target,
            STREAM_PREFIX + entity.topic,
            table_format,
        )
        for entity, source_df in sources.items()
    ]


def clean_stream(records: DataFrame, entity: Entity) -> DataFrame:
    """Decode and clean each record in the entity's stream. Malformed records yield all-null rows."""
    entity_df = records.filter(col("stream_name") == entity.topic)
    return clean(decode(entity_df, decode_utf8(col("data")), entity.raw_fields), entity)


def start_cleaning(
    records: DataFrame,
    target: Target,
    table_format: str = "parquet",
    entities: Sequence[Entity] = ENTITIES,
) -> list[StreamingQuery]:
    """Apply the batch cleaning rules to each stream and append the result to its table.

    Parquet and ORC tables are published by name from a single read of the source, and support the
    same analysis, compaction and deletion as the batch job's tables. Other formats, such as Delta,
    have their own commit log, so each table is written to its directory by a separate query.
    """
    if table_format not in FILE_FORMATS:
        return [
            append_to_table(
                clean_stream(records, entity), target, entity.name, table_format
            )
            for entity in entities
        ]

    target_store = TableStore(records.sparkSession, target.folder)
    if not target_store.table_names():
        for entity in entities:
            target_store.declare(
                entity.name, clean_stream(records, entity).schema, (), table_format
            )
        target_store.publish()
    elif target_store.table_names() != sorted(entity.name for entity in entities):
        # The tables share a checkpoint, so one added later or omitted from a run would miss records.
        raise ValueError(
            f"{target.folder} holds other tables: {target_store.table_names()}"
        )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        with cached(batch_df) if len(entities) > 1 else nullcontext():
            run_concurrently(
                lambda e: store.append(e.name, clean_stream(batch_df, e)), entities
            )

    filtered_df = records.filter(
        col("stream_name").isin([entity.topic for entity in entities])
    )
    return [
        start_table_updates(
            filtered_df.select("stream_name", "data"),
            target,
            CLEAN_TABLES,
            process_batch,
        )
    ]


def start_landing(lines: DataFrame, landing_dir: str, target: Target) -> StreamingQuery:
    """Write streamed topic lines to landing files for the batch job, deduplicated by offset.

    The target tracks landed offsets in bitmaps, one bit per line. These are small enough to retain
    indefinitely, so duplicates are detected no matter how late they arrive.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        with cached(build_offset_bitmaps(batch_df)) as bitmaps:
            new_lines = batch_df.dropDuplicates(LINE_POSITION_COLUMNS)
            if LANDED_OFFSETS in store:
                landed_bitmaps = read_matching_rows(
                    store, LANDED_OFFSETS, bitmaps, "word", *PARTITION_KEYS
                )
                new_lines = exclude_offsets(new_lines, merge_words(landed_bitmaps))
            # The version only advances when the batch is published, so a replay reuses the same ID.
            delivery_id = f"{uuid5(NAMESPACE_URL, store.folder).hex}-{store.version}"
            land_lines(new_lines, landing_dir, delivery_id)
            store.merge(LANDED_OFFSETS, bitmaps, merge_words, sort_by="word")

    filtered_df = lines.filter(col("topic").isin(*TOPICS)).select(
        *LINE_POSITION_COLUMNS, "line"
    )
    return start_table_updates(filtered_df, target, LANDED_OFFSETS, process_batch)
