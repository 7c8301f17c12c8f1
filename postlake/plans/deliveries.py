"""Record delivery audits: schemas, offsets, routing and batch/stream reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_and,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    map_entries,
    map_keys,
    reverse,
    sequence,
    size,
    struct,
    substr,
    when,
)

from postlake.entities import ENTITIES, LOCATIONS, POSTS, USERS
from postlake.functions.json_text import STRING_MARKER, add_string_markers, parse_object
from postlake.functions.values import (
    epoch_seconds,
    interval,
    null_if_any,
    parse_integer,
    row_hash,
)
from postlake.operators.combining import join_lookup
from postlake.operators.decoding import (
    decode,
    decode_valid_lines,
    decode_valid_records,
    with_column_computed_once,
)
from postlake.operators.envelopes import STREAM_PREFIX, filter_stream_requests
from postlake.operators.offsets import find_offset_gaps, build_offset_bitmaps
from postlake.sources.scratch import materialize

DELAY_THRESHOLDS_SECONDS = (1, 10, 60, 600, 3600, 6 * 3600, 24 * 3600)

_PARTNER_TOPICS = (LOCATIONS.topic, USERS.topic)
_JSON_TYPES = ("bigint", "double", "boolean", "struct", "array", "string")
_JSON_TYPE_BITS = {json_type: 1 << index for index, json_type in enumerate(_JSON_TYPES)}


def infer_fields(lines_df: DataFrame) -> DataFrame:
    """Infer the top-level JSON fields of each topic, with their types and occurrence counts.

    Unlike the JSON reader's schema inference, this is a query that covers all topics in one pass
    and also returns counts, exposing rare new fields and type drift.
    """
    fields = parse_object(add_string_markers(F.col("line")), "map<string, string>")
    profile_df = (
        with_column_computed_once(lines_df, "fields", fields)
        .select(
            "topic", explode(_deduplicate_map_entries(F.col("fields"))).alias("field")
        )
        .groupBy("topic", "field.key")
        .agg(
            bit_or(_json_type_bit(F.col("field.value"))).alias("kinds"),
            count("*").alias("present_count"),
            count_if(F.col("field.value").isNull()).alias("null_count"),
        )
    )
    inferred_type = when(
        F.col("kinds") == _JSON_TYPE_BITS["bigint"] + _JSON_TYPE_BITS["double"],
        "double",
    )
    for json_type, bit in _JSON_TYPE_BITS.items():
        inferred_type = inferred_type.when(F.col("kinds") == bit, json_type)
    return profile_df.select(
        "topic",
        substr("key", lit(len(STRING_MARKER) + 1)).alias("field_name"),
        inferred_type.otherwise("string").alias("inferred_type"),
        "present_count",
        "null_count",
    )


def _deduplicate_map_entries(fields: Column) -> Column:
    """Return map entries, keeping the last value of a duplicate key, as record loading does."""
    entries = map_entries(fields)
    keys = map_keys(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(fields) - index

    has_duplicates = size(array_distinct(keys)) < size(fields)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _json_type_bit(marked_value: Column) -> Column:
    return (
        when(marked_value.startswith(STRING_MARKER), _JSON_TYPE_BITS["string"])
        .when(marked_value.startswith("{"), _JSON_TYPE_BITS["struct"])
        .when(marked_value.startswith("["), _JSON_TYPE_BITS["array"])
        .when(marked_value.isin("true", "false"), _JSON_TYPE_BITS["boolean"])
        .when(parse_integer(marked_value).isNotNull(), _JSON_TYPE_BITS["bigint"])
        .when(marked_value.isNotNull(), _JSON_TYPE_BITS["double"])
    )


def audit_offsets(lines_df: DataFrame) -> DataFrame:
    """Report missing offsets and duplicate lines per topic partition."""
    first_offset, last_offset, offset_count = map(
        F.col, ("first_offset", "last_offset", "offsets")
    )
    return find_offset_gaps(build_offset_bitmaps(lines_df)).select(
        "topic",
        "partition_id",
        "line_count",
        (F.col("line_count") - offset_count).alias("repeated_lines"),
        first_offset,
        last_offset,
        (last_offset - first_offset - (offset_count - 1)).alias("missing_offsets"),
        "gap_count",
        "longest_gap",
    )


def audit_routes(requests_df: DataFrame) -> DataFrame:
    """Count stream requests by path, stream name and partition key, flagging name mismatches."""
    routes_df = (
        decode(
            filter_stream_requests(requests_df),
            F.col("body"),
            ["StreamName", "PartitionKey"],
        )
        .groupBy("topic", "StreamName", "PartitionKey")
        .count()
        .toDF("path_stream", "named_stream", "partition_key", "request_count")
    )
    # Safe to broadcast: one row for each of the three known paths.
    totals_df = routes_df.groupBy("path_stream").agg(
        F.sum("request_count").alias("total")
    )
    expected_name = concat(lit(STREAM_PREFIX), "path_stream")
    return routes_df.join(broadcast(totals_df), "path_stream").select(
        *routes_df.columns,
        (F.col("request_count") / F.col("total")).alias("load_share"),
        (F.col("named_stream") != expected_name).alias("misnamed"),
    )


def profile_partner_delays(
    records_df: DataFrame, thresholds: Sequence[int] = DELAY_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count streamed posts matched within each threshold (seconds), for locations and for users.

    Each post delivery is compared with the nearest matching delivery, earlier or later, as in the
    stream-stream join jobs. Use the result to choose the time tolerance for those joins.
    """
    if min(thresholds) < 1:
        raise ValueError("waits are whole seconds, from 1")
    arrivals_df = materialize(
        decode_valid_records(records_df, ENTITIES).select(
            "ind",
            "stream_name",
            "arrived_at",
            epoch_seconds(F.col("arrived_at")).alias("second"),
        )
    )

    def count_matches_within(topic: str, seconds: int) -> Column:
        time_diffs = (
            F.col(f"{topic}_{side}") - F.col("arrived_at")
            for side in ("before", "after")
        )
        delay = least(*map(F.abs, time_diffs))
        return struct(
            lit(topic).alias("partner_stream"),
            lit(seconds).alias("wait_seconds"),
            count_if(delay <= interval(timedelta(seconds=seconds))).alias(
                "linked_posts"
            ),
        )

    posts_df = arrivals_df.filter(F.col("stream_name") == POSTS.topic)
    match_counts = (
        count_matches_within(topic, seconds)
        for topic in _PARTNER_TOPICS
        for seconds in thresholds
    )
    return (
        join_lookup(
            posts_df,
            _find_nearest_partners(arrivals_df, max(thresholds)),
            "ind",
            "second",
        )
        .select(inline(array(*match_counts)), count("*").alias("posts"))
        .filter(F.col("posts") > 0)
        .withColumn("linked_share", F.col("linked_posts") / F.col("posts"))
        .drop("posts")
    )


def _find_nearest_partners(arrivals_df: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Find each partner's previous and next arrival (inclusive) per record number and second.

    Arrivals are aggregated per second before the shuffle and sorted within windows of three times
    ``max_delay_seconds``, so a constantly redelivered record number does not cause skew.
    """
    second = F.col("second")
    nearest_exprs = {}
    agg_exprs = []
    bucket_window = Window.partitionBy("ind", "stretch")
    time_bucket = floor(second / max_delay_seconds)
    for topic in _PARTNER_TOPICS:
        arrival_time = when(F.col("stream_name") == topic, F.col("arrived_at"))
        for side, agg_fn, order_by in (
            ("before", F.max, second),
            ("after", F.min, second.desc()),
        ):
            col_name = f"{topic}_{side}"
            agg_exprs.append(agg_fn(arrival_time).alias(col_name))
            nearest_exprs[col_name] = agg_fn(col_name).over(
                bucket_window.orderBy(order_by)
            )
    return (
        arrivals_df.groupBy("ind", second)
        .agg(*agg_exprs)
        .withColumn("stretch", explode(sequence(time_bucket - 1, time_bucket + 1)))
        .withColumns(nearest_exprs)
        .filter(F.col("stretch") == time_bucket)
    )


def reconcile_with_source(
    source_posts_df: DataFrame, raw_posts_df: DataFrame
) -> DataFrame:
    """Find posts that are undelivered, missing from the source or delivered with different values.

    Rows are hashed so their full contents are not shuffled. Nulls and empty strings compare equal.
    """
    compare_cols = [
        field for field in POSTS.raw_fields if field not in (POSTS.key, "downloaded")
    ]
    digest = row_hash(*(null_if_any(F.col(field)) for field in compare_cols))

    def hash_rows(posts_df: DataFrame, is_delivered: bool) -> DataFrame:
        return posts_df.filter(F.col(POSTS.key).isNotNull()).select(
            F.col(POSTS.key).alias("ind"),
            digest.alias("digest"),
            lit(is_delivered).alias("delivered"),
        )

    post_stats_df = (
        hash_rows(source_posts_df, False)
        .union(hash_rows(raw_posts_df, True))
        .groupBy("ind", "digest")
        .agg(
            count_if("delivered").alias("copies"),
            bool_or(~F.col("delivered")).alias("in_source"),
        )
        .groupBy("ind")
        .agg(
            bool_or("in_source").alias("in_source"),
            F.sum("copies").alias("deliveries"),
            F.sum(when(F.col("in_source"), 0).otherwise(F.col("copies"))).alias(
                "other_copies"
            ),
        )
    )
    status = (
        when(~F.col("in_source"), "not_in_source")
        .when(F.col("deliveries") == 0, "undelivered")
        .when(F.col("other_copies") > 0, "changed")
    )
    mismatch_count = when(F.col("in_source"), F.col("other_copies")).otherwise(0)
    return post_stats_df.filter(status.isNotNull()).select(
        "ind", status.alias("status"), "deliveries", mismatch_count.alias("differing")
    )


def reconcile_paths(lines_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Compare cleaned batch and stream record versions, counting keys per entity and status."""
    columns = [name for entity in ENTITIES for name in entity.clean_columns]
    batch_bit, stream_bit, both_bits = 1, 2, 3

    def hash_rows(df: DataFrame, topic: Column, path_bit: int) -> DataFrame:
        digest = coalesce(
            *(
                when(
                    topic == entity.topic,
                    row_hash(*_flatten_columns(entity.clean_columns)),
                )
                for entity in ENTITIES
            )
        )
        return df.select(topic, "ind", digest, lit(path_bit)).toDF(
            "entity", "ind", "digest", "paths"
        )

    status = (
        when(bit_or("paths") == batch_bit, "batch_only")
        .when(bit_or("paths") == stream_bit, "stream_only")
        .when(bit_and("paths") == both_bits, "same")
        .otherwise("different")
    )
    return (
        hash_rows(
            decode_valid_lines(lines_df, ENTITIES, columns), F.col("topic"), batch_bit
        )
        .union(
            hash_rows(
                decode_valid_records(records_df, ENTITIES, columns),
                F.col("stream_name"),
                stream_bit,
            )
        )
        .groupBy("entity", "ind", "digest")
        .agg(bit_or("paths").alias("paths"))
        .groupBy("entity", "ind")
        .agg(status.alias("status"))
        .groupBy("entity", "status")
        .agg(count("*").alias("key_count"))
    )


def _flatten_columns(names: tuple[str, ...]) -> list[Column]:
    """Return the columns with ``coordinates`` split in two, preserving the position of any null."""
    coords = [get("coordinates", 0), get("coordinates", 1)]
    return [
        col
        for name in names
        for col in (coords if name == "coordinates" else [F.col(name)])
    ]
