"""Build and parse the two envelope formats used to send records through the gateway.

Topic format: ``{"records": [{"value": RECORD}]}``.
Stream format: ``{"StreamName": ..., "Data": RECORD, "PartitionKey": ...}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    json_object_keys,
    length,
    lit,
    map_keys,
    pmod,
    posexplode,
    size,
    split_part,
    struct,
    substring,
    xxhash64,
)

from postlake.entities import TOPICS, Entity
from postlake.functions.json_text import (
    STRING_MARKER,
    add_type_markers,
    parse_object,
    to_wire_json,
    remove_type_markers,
)
from postlake.operators.decoding import (
    KEY_FIELDS,
    parse_record,
    record_number,
    with_column_computed_once,
)

STREAM_PREFIX = "streaming-"
# JSON prefix and suffix around the record in topic envelopes built by this module.
_TOPIC_OPENING = '{"records":[{"value":'
_TOPIC_CLOSING = "}]}"


def build_topic_envelopes(
    source_df: DataFrame, entity: Entity, num_partitions: int
) -> DataFrame:
    """Build one topic envelope per source row. Records with the same key share a partition ID."""
    record_json = to_wire_json(_record_struct(entity))
    return source_df.select(
        lit(entity.topic).alias("topic"),
        col(entity.key).alias("ind"),
        pmod(xxhash64(entity.key), lit(num_partitions))
        .cast("int")
        .alias("partition_id"),
        wrap_record(record_json).alias("envelope"),
    )


def wrap_record(record_json: Column) -> Column:
    """Wrap a record's JSON string in a topic envelope."""
    return concat(lit(_TOPIC_OPENING), record_json, lit(_TOPIC_CLOSING))


def unwrap_record(envelope: Column) -> Column:
    """Extract the record from a :func:`build_topic_envelopes` envelope without parsing it."""
    record_length = length(envelope) - len(_TOPIC_OPENING + _TOPIC_CLOSING)
    return substring(envelope, len(_TOPIC_OPENING) + 1, record_length)


def build_stream_envelopes(
    source_df: DataFrame, entity: Entity, partition_by_record: bool = False
) -> DataFrame:
    """Build one stream envelope per source row, addressed to the entity's stream.

    By default, all records in a stream share one partition key, which preserves ordering but sends
    them to a single shard. Set ``partition_by_record`` to use the record number as the key instead.
    """
    stream_name = lit(STREAM_PREFIX + entity.topic)
    partition_key = (
        col(entity.key).cast("string")
        if partition_by_record
        else lit(f"{entity.topic}-data")
    )
    body = struct(
        stream_name.alias("StreamName"),
        _record_struct(entity).alias("Data"),
        partition_key.alias("PartitionKey"),
    )
    return source_df.select(
        stream_name.alias("stream_name"),
        col(entity.key).alias("ind"),
        partition_key.alias("partition_key"),
        to_wire_json(body).alias("envelope"),
    )


def describe_record(fields: Column) -> list[Column]:
    """Return the ordered ``field_names`` and optional ``time_text`` of a record parsed as a map."""
    return [
        array_join(map_keys(fields), ",").alias("field_names"),
        coalesce(fields["timestamp"], fields["date_joined"]).alias("time_text"),
    ]


def filter_topic_requests(requests: DataFrame) -> DataFrame:
    """Keep gateway POST requests to known topics and add a ``topic`` column."""
    return _route_requests(requests, "POST", "/topics/{}")


def filter_stream_requests(requests: DataFrame) -> DataFrame:
    """Keep gateway requests that PUT a record on a known stream and add a ``topic`` column."""
    return _route_requests(requests, "PUT", "/streams/{}/record")


def unwrap_topic_records(requests: DataFrame) -> DataFrame:
    """Explode posted topic envelopes into one row per record, with its position in the envelope.

    Malformed bodies and elements whose value is not a JSON object are dropped.
    """
    elements = _parse_marked_field(
        add_type_markers(col("body")), "records", "array<string>"
    )
    exploded_df = filter_topic_requests(requests).select(
        "request_id", posexplode(elements).alias("record_position", "wrapper"), "topic"
    )
    return _with_record(exploded_df, _parse_marked_field(col("wrapper"), "value")).drop(
        "wrapper"
    )


def unwrap_stream_records(requests: DataFrame) -> DataFrame:
    """Extract one row per stream record. The stream name comes from the URL path, not the body."""
    record = _parse_marked_field(add_type_markers(col("body")), "Data")
    routed_df = filter_stream_requests(requests).select(
        "request_id", "received_at", "topic", "body"
    )
    return (
        _with_record(routed_df, record)
        .drop("body")
        .withColumnRenamed("topic", "stream_name")
    )


def _record_struct(entity: Entity) -> Column:
    return struct(*entity.raw_fields)


def _route_requests(requests: DataFrame, method: str, path_template: str) -> DataFrame:
    is_known_path = col("url_path").isin(
        [path_template.format(topic) for topic in TOPICS]
    )
    topic = split_part("url_path", lit("/"), lit(3))
    return requests.filter((col("http_method") == method) & is_known_path).withColumn(
        "topic", topic
    )


def _parse_marked_field(
    marked_json: Column, field_name: str, field_type: str = "string"
) -> Column:
    marked_name = STRING_MARKER + field_name
    return parse_object(marked_json, f"struct<`{marked_name}`: {field_type}>")[
        marked_name
    ]


def _with_record(df: DataFrame, marked_value: Column) -> DataFrame:
    marked_json = col("marked")
    record_json = col("record_json")
    objects_df = with_column_computed_once(df, "marked", marked_value).filter(
        marked_json.startswith("{")
    )
    records_df = objects_df.withColumn("record_json", remove_type_markers(marked_json))
    return with_column_computed_once(
        records_df, "keys", parse_record(record_json, KEY_FIELDS)
    ).select(
        *df.columns,
        record_number(col("topic"), col("keys")).alias("ind"),
        size(array_distinct(json_object_keys(record_json))).alias("field_count"),
        record_json,
    )
