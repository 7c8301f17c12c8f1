"""Validate raw records and quarantine invalid lines before they reach the clean tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_count,
    coalesce,
    col,
    json_object_keys,
    lit,
    size,
    when,
)

from postlake.entities import ENTITIES, LINE_POSITION_COLUMNS, TOPICS, Entity
from postlake.jobs.checks import require_equal
from postlake.operators.decoding import (
    KEY_FIELDS,
    parse_record,
    record_number,
    with_column_computed_once,
)
from postlake.operators.offsets import build_offset_bitmaps
from postlake.plans.quality import find_rule_violations
from postlake.sources.landing import is_blank
from postlake.sources.store import TableStore, publish_table

QUARANTINE = "quarantine"
ACCEPTED = "accepted"


def publish_validation_findings(
    raw_tables: Mapping[Entity, DataFrame], output_dir: str
) -> DataFrame:
    """Publish data quality rule violations in the raw records to the ``findings`` table."""
    return publish_table(find_rule_violations(raw_tables), output_dir, "findings")


def with_rejection_reason(lines_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each topic line's first failed check, or null if it is valid."""
    topic, line = col("topic"), col("line")
    required_fields = coalesce(
        *(
            when(topic == entity.topic, lit(list(entity.raw_fields)))
            for entity in ENTITIES
        )
    )
    reason = (
        when(is_blank(line), "blank")
        .when(col("keys").isNull(), "malformed")
        .when(record_number(topic, col("keys")).isNull(), "bad_key")
        .when(
            size(array_except(required_fields, json_object_keys(line))) > 0,
            "missing_field",
        )
    )
    parsed_df = with_column_computed_once(
        lines_df, "keys", parse_record(line, KEY_FIELDS)
    )
    return with_column_computed_once(parsed_df, "reason", reason).drop("keys")


def quarantine_lines(lines_df: DataFrame, output_dir: str) -> TableStore:
    """Split topic lines into ``accepted`` (partitioned by topic) and ``quarantine`` (with reasons).

    Redelivered lines are deduplicated. Nothing is published unless the two row counts add up to the
    number of distinct input lines.
    """
    store = TableStore(lines_df.sparkSession, output_dir)
    lines_df = lines_df.filter(col("topic").isin(*TOPICS))
    invalid_df = with_rejection_reason(lines_df).filter(col("reason").isNotNull())
    quarantined_df = store.replace(
        QUARANTINE,
        invalid_df.select(*LINE_POSITION_COLUMNS, "reason", "line").distinct(),
    )
    # Joining on line position avoids a second parse and reuses the deduplication shuffle.
    valid_df = (
        lines_df.dropDuplicates(LINE_POSITION_COLUMNS)
        .join(quarantined_df.drop("line"), LINE_POSITION_COLUMNS, "left")
        .filter(col("reason").isNull())
        .drop("reason")
    )
    accepted_df = store.replace(ACCEPTED, valid_df, partition_by=["topic"])

    distinct_count = (
        build_offset_bitmaps(lines_df).agg(F.sum(bit_count("bits"))).first()[0] or 0
    )
    require_equal(
        "distinct lines", distinct_count, accepted_df.count() + quarantined_df.count()
    )
    store.publish()
    return store
