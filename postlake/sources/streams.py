"""Stream sources. Jobs take a streaming DataFrame, so any source with these schemas works."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lpad,
    substring_index,
    unix_micros,
)

from postlake.entities import STREAM_RECORD_SCHEMA, TOPIC_LINE_SCHEMA

KINESIS_FORMATS = ("kinesis", "aws-kinesis")
KINESIS_SEQUENCE_DIGITS = 129


@dataclass(frozen=True)
class StreamSource:
    """A streaming source: Kafka, Kinesis, or files with the expected schema."""

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def topic_lines(self, spark: SparkSession) -> DataFrame:
        """Read the stream as lines with their topic and partition."""
        if self.format == "kafka":
            return kafka_topic_lines(self._load(spark))
        return self._load(spark, TOPIC_LINE_SCHEMA)

    def stream_records(self, spark: SparkSession) -> DataFrame:
        """Read the stream as records with sequence numbers."""
        if self.format == "kafka":
            return kafka_stream_records(self._load(spark))
        if self.format in KINESIS_FORMATS:
            return kinesis_stream_records(self._load(spark))
        return self._load(spark, STREAM_RECORD_SCHEMA)

    def _load(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return spark.readStream.load(self.path, self.format, schema, **self.options)


def kafka_topic_lines(messages: DataFrame) -> DataFrame:
    """Map Kafka source columns to the topic line schema."""
    return messages.select(
        normalize_topic_name(col("topic")).alias("topic"),
        col("partition").alias("partition_id"),
        col("offset").alias("line_offset"),
        _to_utc_timestamp_ntz().alias("produced_at"),
        col("value").cast("string").alias("line"),
    )


def kafka_stream_records(
    messages: DataFrame, max_partitions: int = 1 << 16
) -> DataFrame:
    """Map Kafka source columns to stream records; sequence numbers preserve per-partition order."""
    return messages.select(
        (col("offset") * max_partitions + col("partition")).alias("sequence_number"),
        normalize_topic_name(col("topic")).alias("stream_name"),
        col("key").cast("string").alias("partition_key"),
        _to_utc_timestamp_ntz().alias("arrived_at"),
        coalesce("value", lit(b"")).alias("data"),
    )


def kinesis_stream_records(records: DataFrame) -> DataFrame:
    """Map Kinesis source columns to stream records.

    Sequence numbers overflow every numeric type, so they stay strings, zero-padded for sorting.
    """
    return records.select(
        lpad("sequenceNumber", KINESIS_SEQUENCE_DIGITS, "0").alias("sequence_number"),
        normalize_topic_name(col("streamName")).alias("stream_name"),
        col("partitionKey").alias("partition_key"),
        _to_utc_timestamp_ntz("approximateArrivalTimestamp").alias("arrived_at"),
        "data",
    )


def normalize_topic_name(name: Column) -> Column:
    """``pin`` for ``pin``, ``team.pin`` and ``streaming-team-pin`` alike."""
    return substring_index(substring_index(name, ".", -1), "-", -1)


def _to_utc_timestamp_ntz(timestamp_column: str = "timestamp") -> Column:
    since_epoch = unix_micros(timestamp_column) * expr("INTERVAL 1 MICROSECOND")
    return lit("1970-01-01").cast("timestamp_ntz") + since_epoch
