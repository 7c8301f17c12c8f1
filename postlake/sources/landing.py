"""The landing folder: JSON lines under ``topics/<topic>/partition=<n>/*.json``.

Readers also accept prefixed topic folders, such as ``team.pin`` for ``pin``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim, split_part, translate, when

from postlake.entities import TOPICS, Entity
from postlake.operators.cleaning import clean
from postlake.operators.combining import union_all
from postlake.operators.decoding import decode, with_column_computed_once
from postlake.sources.files import FileSystemClient, escape_glob
from postlake.sources.handover import hand_over
from postlake.sources.streams import normalize_topic_name

_STAGED_TO_LANDED = (r"^topic=(.*)\.txt$", "topics/$1.json")


def is_blank(line: Column) -> Column:
    """Return whether a line is null, empty or only spaces."""
    return line.isNull() | (ltrim(line) == "")


def land_lines(lines: DataFrame, landing_dir: str, delivery_id: str) -> None:
    """Idempotently write rows of ``topic``, ``partition_id`` and ``line`` as landing files.

    Embedded line breaks become spaces; blank lines and unknown topics are dropped. Readers never
    see a partial file, and retrying with the same ``delivery_id`` only completes that delivery.
    """
    write_fn = partial(_write_line_files, lines)
    hand_over(lines.sparkSession, landing_dir, delivery_id, write_fn, _STAGED_TO_LANDED)


def read_lines(spark: SparkSession, landing_dir: str, topic: str) -> DataFrame:
    """Read a topic's files as ``partition_id`` and ``line``; return no rows if none have landed."""
    folders = FileSystemClient(spark, landing_dir).matching(
        landing_dir, f"topics/{_folder_pattern(topic)}"
    )
    schema = "value string, partition int"
    folder_dfs = [
        spark.read.schema(schema).text(escape_glob(folder), pathGlobFilter="*.json")
        for folder in folders
    ]
    text_df = union_all(folder_dfs) if folder_dfs else spark.createDataFrame([], schema)
    lines = text_df.select(
        col("partition").alias("partition_id"), col("value").alias("line")
    )
    return lines.filter(~is_blank(col("line")))


def read_topic(spark: SparkSession, landing_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's landed records as raw strings; a malformed line yields a row of nulls."""
    lines = read_lines(spark, landing_dir, entity.topic)
    return decode(lines, col("line"), entity.raw_fields).drop("line")


def load_topic(spark: SparkSession, landing_dir: str, entity: Entity) -> DataFrame:
    """Read and clean an entity's landed records."""
    return clean(read_topic(spark, landing_dir, entity), entity)


def stream_lines(spark: SparkSession, landing_dir: str, topics: list[str]) -> DataFrame:
    """Stream landing files as ``topic`` and ``line``, ingesting each file once."""
    pattern = f"{escape_glob(landing_dir)}/topics/{_folder_pattern(*topics)}/partition=*/*.json"
    # Moving a file into place preserves its modification time, so never skip files as too old.
    text_df = spark.readStream.option("maxFileAge", "36500d").text(pattern)
    topic = normalize_topic_name(
        split_part(col("_metadata.file_path"), lit("/"), lit(-3))
    )
    return text_df.select(topic.alias("topic"), col("value").alias("line"))


def _folder_pattern(*topics: str) -> str:
    return "{" + ",".join(f"{topic},*.{topic}" for topic in topics) + "}"


def _write_line_files(lines: DataFrame, folder: str) -> None:
    line = col("line")
    has_line_break = line.contains("\n") | line.contains("\r")
    single_line = when(has_line_break, translate(line, "\r\n", "  ")).otherwise(line)
    (
        with_column_computed_once(
            lines.filter(col("topic").isin(*TOPICS)), "one_line", single_line
        )
        .filter(~is_blank(col("one_line")))
        .select("topic", col("partition_id").alias("partition"), "one_line")
        # Rebalancing coalesces small partitions into few files and splits skewed ones across many.
        .hint("rebalance", "topic", "partition")
        .write.partitionBy("topic", "partition")
        .text(folder, compression="none")
    )
