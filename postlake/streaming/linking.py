"""Interval joins, on arrival time, between posts and their location and user records (partners).

Time is bucketed into slots as long as a post's full join window, so each window spans two slots.
Posts are assigned to the first, and partners to both slots whose posts could match them. This turns
the range join into an equi-join and spreads a hot record ID across slots.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from postlake.entities import ENTITIES, LOCATIONS, POSTS, USERS
from postlake.functions.values import interval, time_bucket
from postlake.operators.combining import join_lookup
from postlake.operators.decoding import decode_valid_records
from postlake.operators.salting import salted_join
from postlake.session import cached
from postlake.sources.scratch import ScratchTables
from postlake.sources.store import TableStore, unchanged
from postlake.streaming.running import (
    Target,
    start_table_updates,
    near_keys,
    read_matching_rows,
)

ARRIVALS = "arrivals"
LINKED = "linked_records"
PARTNER_TIMES = "partner_times"
WAITING = "waiting_posts"

TOLERANCE = timedelta(minutes=10)
_PARTNERS = {"location": LOCATIONS, "user": USERS}
_OUTPUT_FIELDS_BY_ROLE = {
    "post": (POSTS.topic, "category"),
    "location": (LOCATIONS.topic, "country"),
    "user": (USERS.topic, "user_name"),
}
_POST_COLUMNS = ["sequence_number", "ind", "arrived_at"]


def start_linking(
    records: DataFrame, target: Target, tolerance: timedelta = TOLERANCE
) -> StreamingQuery:
    """Append every combination of a post with a location and a user within the tolerance.

    Arrivals are stored in a table sorted by slot, and each batch reads only the affected slots.
    This allows arbitrarily late records, for which a stream-stream join would need unbounded state.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        stored_arrivals = store.read(ARRIVALS) if ARRIVALS in store else None
        new_arrivals = store.merge(ARRIVALS, batch_df, unchanged, sort_by="slot")
        candidates = _explode_join_slots(new_arrivals).withColumn("is_new", lit(True))
        if stored_arrivals is not None:
            affected_keys = candidates.select("ind", "slot").distinct()
            slots_to_scan = affected_keys.select(
                explode(array("slot", col("slot") + 1)).alias("slot")
            )
            nearby_arrivals = _explode_join_slots(
                near_keys(stored_arrivals, slots_to_scan, "slot")
            )
            stored_candidates = join_lookup(
                nearby_arrivals, affected_keys, "ind", "slot", how="left_semi"
            )
            candidates = candidates.unionByName(
                stored_candidates.withColumn("is_new", lit(False))
            )
        scratch = ScratchTables()
        store.merge(
            LINKED,
            _find_new_links(scratch.store(candidates), tolerance, scratch),
            unchanged,
        )
        scratch.keep_only()

    is_post = col("stream_name") == POSTS.topic
    arrival_slot = time_bucket(col("arrived_at"), 2 * tolerance)
    output_values = (
        when(col("stream_name") == topic, col(name))
        for topic, name in _OUTPUT_FIELDS_BY_ROLE.values()
    )
    arrivals = decode_valid_records(
        records, ENTITIES, [name for _, name in _OUTPUT_FIELDS_BY_ROLE.values()]
    ).select(
        when(is_post, _post_slot(tolerance)).otherwise(arrival_slot).alias("slot"),
        "stream_name",
        *_POST_COLUMNS,
        coalesce(*output_values).alias("shown"),
    )
    return start_table_updates(arrivals, target, LINKED, process_batch)


def read_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Read the joined rows appended by :func:`start_linking`."""
    return TableStore(spark, folder).read(LINKED)


def _explode_join_slots(arrivals: DataFrame) -> DataFrame:
    slot = col("slot")
    first_slot = when(col("stream_name") == POSTS.topic, slot).otherwise(slot - 1)
    return arrivals.withColumn("slot", explode(sequence(first_slot, slot)))


def _find_new_links(
    candidates: DataFrame, tolerance: timedelta, steps: ScratchTables
) -> DataFrame:
    """Return the matches within the tolerance that include at least one new record."""

    def select_join_side(role: str) -> DataFrame:
        topic, output_field = _OUTPUT_FIELDS_BY_ROLE[role]
        return candidates.filter(col("stream_name") == topic).select(
            "ind",
            "slot",
            col("sequence_number").alias(f"{role}_sequence"),
            col("arrived_at").alias(f"{role}_arrival"),
            col("is_new").alias(f"{role}_is_new"),
            col("shown").alias(output_field),
        )

    joined_df = select_join_side("post")
    for role in _PARTNERS:
        within_tolerance = F.abs(
            col(f"{role}_arrival") - col("post_arrival")
        ) <= interval(tolerance)
        joined_df = salted_join(
            joined_df, select_join_side(role), "ind", "slot", steps=steps
        ).filter(within_tolerance)
    return joined_df.filter(
        greatest(*(f"{role}_is_new" for role in _OUTPUT_FIELDS_BY_ROLE))
    ).select(
        *(f"{role}_sequence" for role in _OUTPUT_FIELDS_BY_ROLE),
        "ind",
        *(name for _, name in _OUTPUT_FIELDS_BY_ROLE.values()),
    )


def start_unmatched(
    records: DataFrame, target: Target, tolerance: timedelta = TOLERANCE
) -> StreamingQuery:
    """Track posts that still lack a matching location or user within the tolerance.

    Only the min and max partner times per record ID and slot matter, so each post joins to one
    stored row. A post is reported immediately and retracted if a late partner falls within the
    tolerance, which a stream-stream outer join could not do.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        with cached(batch_df):
            is_post = col("stream_name") == POSTS.topic
            posts = batch_df.filter(is_post).select(
                *_POST_COLUMNS, lit(False).alias("listed")
            )
            batch_times = _compute_partner_times(batch_df.filter(~is_post), tolerance)
            partner_times = store.merge(
                PARTNER_TIMES, batch_times, _merge_partner_times, sort_by="ind"
            )
            if WAITING in store:
                stored_flags = _merge_match_flags(
                    read_matching_rows(store, WAITING, partner_times, "ind")
                )
                unmatched_posts = stored_flags.filter(_is_missing_partner())
                posts = unmatched_posts.select(
                    *_POST_COLUMNS, lit(True).alias("listed")
                ).union(posts)
                partner_times = _merge_partner_times(
                    read_matching_rows(store, PARTNER_TIMES, batch_df, "ind")
                )
            match_flags = _flag_partner_matches(posts, partner_times, tolerance).filter(
                col("listed") | _is_missing_partner()
            )
            store.merge(
                WAITING, match_flags.drop("listed"), _merge_match_flags, sort_by="ind"
            )

    return start_table_updates(
        decode_valid_records(records, ENTITIES), target, WAITING, process_batch
    )


def read_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Read the posts tracked by :func:`start_unmatched` that still lack a location or a user."""
    return (
        TableStore(spark, folder)
        .read(WAITING, _merge_match_flags)
        .filter(_is_missing_partner())
    )


def _post_slot(tolerance: timedelta) -> Column:
    return time_bucket(col("arrived_at") - interval(tolerance), 2 * tolerance)


def _partner_slots(tolerance: timedelta) -> Column:
    arrival_slot = time_bucket(col("arrived_at"), 2 * tolerance)
    return explode(array(arrival_slot, arrival_slot - 1))


def _compute_partner_times(partners: DataFrame, tolerance: timedelta) -> DataFrame:
    """Compute each slot's last arrival and the next slot's first, per record ID and role."""
    arrival = col("arrived_at")
    in_slot = time_bucket(arrival, 2 * tolerance) == col("slot")
    time_columns = {}
    for role, entity in _PARTNERS.items():
        has_role = col("stream_name") == entity.topic
        time_columns[f"last_{role}"] = when(has_role & in_slot, arrival)
        time_columns[f"next_{role}"] = when(has_role & ~in_slot, arrival)
    return _merge_partner_times(
        partners.withColumn("slot", _partner_slots(tolerance)).withColumns(time_columns)
    )


def _merge_partner_times(times: DataFrame) -> DataFrame:
    return times.groupBy("ind", "slot").agg(
        *(F.max(f"last_{role}").alias(f"last_{role}") for role in _PARTNERS),
        *(F.min(f"next_{role}").alias(f"next_{role}") for role in _PARTNERS),
    )


def _flag_partner_matches(
    posts: DataFrame, times: DataFrame, tolerance: timedelta
) -> DataFrame:
    def has_partner(role: str) -> Column:
        in_first_slot = col(f"last_{role}") >= col("arrived_at") - interval(tolerance)
        in_second_slot = col(f"next_{role}") <= col("arrived_at") + interval(tolerance)
        return (in_first_slot | in_second_slot).eqNullSafe(True).alias(f"has_{role}")

    posts_with_slot = posts.withColumn("slot", _post_slot(tolerance))
    joined_df = join_lookup(posts_with_slot, times, "ind", "slot", how="left")
    return joined_df.select(*posts.columns, *map(has_partner, _PARTNERS))


def _merge_match_flags(verdicts: DataFrame) -> DataFrame:
    """Combine each post's match flags with logical OR, so a flag stays true once set."""
    return verdicts.groupBy(*_POST_COLUMNS).agg(
        *(F.max(f"has_{role}").alias(f"has_{role}") for role in _PARTNERS)
    )


def _is_missing_partner() -> Column:
    return ~(col("has_location") & col("has_user"))
