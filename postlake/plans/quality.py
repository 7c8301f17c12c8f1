"""Data quality checks for missing values, invalid values, duplicates and unmatched join keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    row_number,
    struct,
    trim,
    when,
)

from postlake.entities import LOCATIONS, POSTS, USERS, Entity
from postlake.functions.posts import AGE_GROUPS, PLACEHOLDERS
from postlake.functions.values import null_if_any, parse_decimal, row_hash
from postlake.operators.cleaning import clean_value
from postlake.operators.combining import join_lookup, union_all
from postlake.operators.pairing import prepare_keyed_rows
from postlake.operators.ranking import most_frequent_label


def audit_follower_parsing(raw_posts: DataFrame) -> DataFrame:
    """Report each raw follower count's numeric value and status: parsed, missing or unreadable."""
    raw_value = col("follower_count")
    followers = clean_value("follower_count")
    status = (
        when(followers.isNotNull(), "parsed")
        .when(
            null_if_any(raw_value, PLACEHOLDERS["follower_count"]).isNull(), "missing"
        )
        .otherwise("unreadable")
    )
    value_counts = raw_posts.groupBy(raw_value).agg(count("*").alias("row_count"))
    return value_counts.select(
        raw_value.alias("follower_text"),
        followers.alias("followers"),
        status.alias("status"),
        "row_count",
    )


def count_missing_values(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count nulls, empty strings and placeholders per raw column, scanning each table once."""

    def profile_column(entity: Entity, field: str) -> Column:
        value, always_false = col(field), lit(False)
        is_empty = always_false if field == entity.key else value == ""
        is_placeholder = (
            value == PLACEHOLDERS[field] if field in PLACEHOLDERS else always_false
        )
        return struct(
            lit(entity.raw_table).alias("table_name"),
            lit(field).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(is_empty).alias("empty_count"),
            count_if(is_placeholder).alias("placeholder_count"),
        )

    return union_all(
        df.select(
            inline(
                array(*(profile_column(entity, field) for field in entity.raw_fields))
            )
        )
        for entity, df in raw_tables.items()
    )


def find_rule_violations(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count rows that cleaning would null or analyses would misclassify, by table, key and rule."""

    def apply_rules(entity: Entity, df: DataFrame) -> DataFrame:
        rules = {
            "null_key": col(entity.key).isNull(),
            **_build_validation_rules(entity),
        }
        violations = array(
            *(when(is_violated, name) for name, is_violated in rules.items())
        )
        return df.select(
            lit(entity.raw_table).alias("table_name"),
            col(entity.key).alias("ind"),
            explode(violations).alias("rule"),
        )

    return (
        union_all(apply_rules(entity, df) for entity, df in raw_tables.items())
        .filter(col("rule").isNotNull())
        .groupBy("table_name", "ind", "rule")
        .agg(count("*").alias("row_count"))
    )


def _build_validation_rules(entity: Entity) -> dict[str, Column]:
    def is_invalid(field: str, is_valid: Column, *placeholders: str) -> Column:
        is_present = null_if_any(col(field), *placeholders).isNotNull()
        return is_present & ~is_valid.eqNullSafe(True)

    def is_unparseable(field: str, *placeholders: str) -> Column:
        return is_invalid(field, clean_value(field).isNotNull(), *placeholders)

    def is_out_of_range(field: str, max_degrees: int) -> Column:
        return is_invalid(field, F.abs(parse_decimal(col(field))) <= max_degrees)

    if entity == POSTS:
        return {
            "bad_followers": is_unparseable(
                "follower_count", PLACEHOLDERS["follower_count"]
            ),
            "bad_downloaded": is_invalid(
                "downloaded", col("downloaded").isin("0", "1")
            ),
        }
    if entity == LOCATIONS:
        return {
            "bad_time": is_unparseable("timestamp"),
            "bad_coordinates": is_out_of_range("latitude", 90)
            | is_out_of_range("longitude", 180),
        }
    min_age = AGE_GROUPS[0][0]
    return {
        "bad_time": is_unparseable("date_joined"),
        "bad_age": is_invalid("age", clean_value("age") >= min_age),
    }


def find_spelling_variants(tables_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Find labels that differ from a more frequent label only in case or surrounding spaces.

    ``tables_by_column`` maps each label column name to its cleaned table. Reports match labels
    exactly, so each variant lowers the count of the canonical spelling.
    """
    spellings = (
        union_all(
            df.select(lit(name).alias("column_name"), col(name).alias("spelling"))
            for name, df in tables_by_column.items()
        )
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("label", lower(trim("spelling")))
    )
    canonical_spellings = spellings.groupBy("column_name", "label").agg(
        most_frequent_label("spelling", "row_count").alias("usual_spelling")
    )
    return (
        join_lookup(spellings, canonical_spellings, "column_name", "label")
        .filter(~col("spelling").eqNullSafe(col("usual_spelling")))
        .select("column_name", "spelling", "usual_spelling", "row_count")
    )


def count_posts_before_joining(users: DataFrame, locations: DataFrame) -> DataFrame:
    """Count posts with both timestamps, and those predating the user's join date, per join year.

    Each post is counted once, and is considered early if any of its versions is.
    """
    join_dates = (
        prepare_keyed_rows(users)
        .groupBy("ind", "year_joined")
        .agg(F.max("date_joined").alias("joined"))
    )
    post_dates = (
        prepare_keyed_rows(locations)
        .groupBy("ind")
        .agg(F.min("timestamp").alias("posted"))
    )
    is_early = col("posted") < col("joined")
    return (
        join_dates.join(post_dates, "ind")
        .filter(is_early.isNotNull())
        .groupBy("year_joined")
        .agg(count("*").alias("post_count"), count_if(is_early).alias("early_posts"))
        .withColumn("early_share", col("early_posts") / col("post_count"))
    )


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Keep one complete cleaned row per key, adding ``deliveries`` and ``versions`` counts.

    The most frequent version is kept, with ties broken by the greatest column values, so the
    result is deterministic regardless of row order or partitioning.

    Rows are shuffled once, by key. Duplicates of hot keys are pre-aggregated to avoid skew, which
    costs a second shuffle but distributes each key's rows across all tasks.
    """
    value_columns = [name for name in df.columns if name != "ind"]
    keyed_rows = df.filter(col("ind").isNotNull())
    is_hot_key = _is_hot_key(keyed_rows)

    def select_most_frequent_version(version_counts: DataFrame) -> DataFrame:
        return (
            version_counts.groupBy("ind")
            .agg(
                F.max(struct("count", *value_columns)).alias("chosen"),
                F.sum("count").alias("deliveries"),
                count("*").alias("versions"),
            )
            .select(
                "ind",
                *(f"chosen.{name}" for name in value_columns),
                "deliveries",
                "versions",
            )
        )

    # A window reuses the sort that version selection already needs; groupBy would add hash tables.
    version_window = Window.partitionBy("ind", *value_columns).orderBy("ind")
    full_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_versions = (
        keyed_rows.filter(~is_hot_key)
        .repartition("ind")
        .withColumns(
            {
                "count": count("*").over(full_window),
                "copy": row_number().over(version_window),
            }
        )
        .filter(col("copy") == 1)
    )
    hot_key_versions = (
        keyed_rows.filter(is_hot_key).groupBy("ind", *value_columns).count()
    )
    return union_all(
        map(select_most_frequent_version, (regular_versions, hot_key_versions))
    )


def _is_hot_key(df: DataFrame) -> Column:
    """Build a predicate for keys with more than half the rows of an average shuffle partition.

    If the remaining keys average more than two rows, the predicate matches all rows: two shuffles
    of pre-aggregated rows can then move less data than one shuffle of every duplicate.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy("ind").count()
    num_keys, total_rows, max_count = counts.agg(
        count("*"), F.sum("count"), F.max("count")
    ).first()
    if not num_keys:
        return lit(False)
    # Fewer than 2 * num_partitions keys can exceed the threshold, regardless of input size.
    threshold = total_rows / (2 * num_partitions)
    hot_key_counts = (
        dict(counts.filter(col("count") > threshold).collect())
        if max_count > threshold
        else {}
    )
    if total_rows - sum(hot_key_counts.values()) > 2 * (num_keys - len(hot_key_counts)):
        return lit(True)
    return col("ind").isin(*hot_key_counts)


def profile_redeliveries(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count all keys and keys with conflicting versions, by table and delivery count."""
    row_hashes = union_all(
        df.select(
            lit(entity.raw_table).alias("table_name"),
            col(entity.key).alias("ind"),
            row_hash(*map(col, entity.raw_fields)).alias("digest"),
        )
        for entity, df in raw_tables.items()
    )
    return (
        row_hashes.filter(col("ind").isNotNull())
        .groupBy("table_name", "ind")
        .agg(
            count("*").alias("deliveries"),
            (F.min("digest") != F.max("digest")).alias("differ"),
        )
        .groupBy("table_name", "deliveries")
        .agg(
            count("*").alias("key_count"), count_if("differ").alias("conflicting_keys")
        )
    )


def partner_coverage(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Report key coverage across posts, locations and users, and join fan-out from duplicates."""
    sides = {"post": POSTS, "location": LOCATIONS, "user": USERS}
    keys = union_all(
        raw_tables[entity].select(col(entity.key).alias("ind"), lit(side).alias("side"))
        for side, entity in sides.items()
    )
    return (
        keys.filter(col("ind").isNotNull())
        .groupBy("ind")
        .agg(*(count_if(col("side") == side).alias(side) for side in sides))
        .groupBy(*((col(side) > 0).alias(f"has_{side}") for side in sides))
        .agg(
            count("*").alias("key_count"),
            *(F.sum(side).alias(f"{side}_rows") for side in sides),
            F.sum(col("post") * col("location")).alias("location_pairs"),
            F.sum(col("post") * col("user")).alias("user_pairs"),
        )
    )
