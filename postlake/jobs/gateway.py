"""Route gateway requests to landing files and streams, then update each route's clean tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from postlake.entities import TOPICS
from postlake.jobs.analysis import load_tables
from postlake.operators.envelopes import unwrap_stream_records, unwrap_topic_records
from postlake.session import run_concurrently
from postlake.sources.files import FileSystemClient, escape_glob
from postlake.sources.handover import hand_over
from postlake.sources.landing import land_lines
from postlake.sources.scratch import ScratchTables
from postlake.sources.store import TableStore, unchanged
from postlake.sources.streams import StreamSource
from postlake.streaming.running import Target, await_queries, near_keys
from postlake.streaming.transport import start_cleaning

HANDLED_REQUESTS = "handled_requests"
REJECTED_REQUESTS = "rejected_requests"
OUTBOX = "outbox"


@dataclass(frozen=True)
class GatewayFolders:
    """Output paths for the gateway job. ``ledger`` tracks handled and rejected requests."""

    ledger: str
    landing: str
    streams: str
    batch_tables: str
    stream_tables: str

    @classmethod
    def under(cls, base_dir: str) -> GatewayFolders:
        return cls(*(f"{base_dir}/{name}" for name in cls.__dataclass_fields__))


def process_requests(
    requests_df: DataFrame, folders: GatewayFolders, partitions: int = 4
) -> None:
    """Deliver the records from unprocessed requests and update the clean tables.

    Topic records land as JSON lines, and stream records go to the stream named in the request path.
    Requests with no records are stored unchanged in ``rejected_requests``.

    Records are committed to a transactional outbox with their request IDs before delivery, and the
    next run completes any interrupted delivery. Each record is therefore delivered exactly once,
    regardless of how requests are batched or replayed.
    """
    spark = requests_df.sparkSession
    scratch = ScratchTables()
    ledger = TableStore(spark, folders.ledger)
    if OUTBOX in ledger:
        _flush_outbox(ledger, folders, partitions)
        handled_df = near_keys(ledger.read(HANDLED_REQUESTS), requests_df, "request_id")
        requests_df = scratch.store(
            requests_df.join(handled_df, "request_id", "left_anti")
        )
    accepted_ids_df = (
        ledger.replace(OUTBOX, _extract_records(requests_df))
        .select("request_id")
        .distinct()
    )
    ledger.merge(
        REJECTED_REQUESTS,
        requests_df.join(accepted_ids_df, "request_id", "left_anti"),
        unchanged,
    )
    ledger.merge(
        HANDLED_REQUESTS,
        requests_df.select("request_id"),
        unchanged,
        sort_by="request_id",
    )
    ledger.publish()
    scratch.keep_only()
    _flush_outbox(ledger, folders, partitions)

    for topic in TOPICS:
        FileSystemClient(spark, folders.streams).make_folder(
            f"{folders.streams}/{topic}"
        )
    source = StreamSource(path=f"{escape_glob(folders.streams)}/{{{','.join(TOPICS)}}}")
    records_df = source.stream_records(spark)
    routes = (
        lambda: load_tables(spark, folders.landing, folders.batch_tables),
        lambda: await_queries(
            *start_cleaning(records_df, Target(folders.stream_tables))
        ),
    )
    run_concurrently(lambda route: route(), routes)


def _extract_records(requests_df: DataFrame) -> DataFrame:
    """Extract and union topic records (null ``stream_name``) and stream records (null ``topic``)."""
    topic_df = unwrap_topic_records(requests_df).select(
        "request_id", "topic", "record_json"
    )
    stream_df = unwrap_stream_records(requests_df).drop("ind", "field_count")
    return topic_df.unionByName(stream_df, allowMissingColumns=True)


def _flush_outbox(ledger: TableStore, folders: GatewayFolders, partitions: int) -> None:
    delivery_id, records_df = ledger.newest_part(OUTBOX)
    partition_id = pmod(xxhash64("request_id"), lit(partitions)).alias("partition_id")
    lines_df = records_df.select(
        "topic", partition_id, col("record_json").alias("line")
    )
    land_lines(lines_df, folders.landing, delivery_id)

    # A stream request contains one record, so its ID can serve as the sequence number.
    stream_df = records_df.filter(col("stream_name").isNotNull()).select(
        col("request_id").alias("sequence_number"),
        "stream_name",
        concat("stream_name", lit("-data")).alias("partition_key"),
        col("received_at").alias("arrived_at"),
        col("record_json").cast("binary").alias("data"),
        col("stream_name").alias("stream"),
    )
    write_parquet = stream_df.write.partitionBy("stream").parquet
    hand_over(
        ledger.spark,
        folders.streams,
        delivery_id,
        write_parquet,
        renaming=("^stream=", ""),
    )
