"""Delete users and their posts and locations from the stored clean tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from postlake.entities import ENTITIES, USERS, Entity
from postlake.jobs.checks import require_equal
from postlake.operators.combining import join_lookup
from postlake.session import run_concurrently
from postlake.sources.scratch import ScratchTables
from postlake.sources.store import TableStore

MINORS_CONDITION = "age BETWEEN 0 AND 17"
PERSON_KEY_COLUMNS = ("user_name", "date_joined")


def erase_users(
    spark: SparkSession, tables_dir: str, condition: Column | str = MINORS_CONDITION
) -> dict[str, int]:
    """Delete matching users from all three clean tables and return the deleted row count per table.

    A user row matches if it satisfies ``condition`` or shares a person key (a non-empty
    ``user_name`` and a non-null ``date_joined``) with a row that does. The delete cascades to rows
    in any table with the same record number as a matched row, but no further.

    All tables are published atomically after validation, so an interrupted run changes nothing and
    a retry matches the same rows. Tables with nothing to delete are not rewritten. The old files
    are no longer readable through the tables; :meth:`TableStore.unused_folders` lists them.
    """
    store = TableStore(spark, tables_dir)
    scratch = ScratchTables()
    is_match = (
        expr(condition) if isinstance(condition, str) else condition
    ).eqNullSafe(True)
    users_df = store.read(USERS.name)
    has_person_key = (col("user_name") != "") & col("date_joined").isNotNull()
    person_keys_df = scratch.store(
        users_df.filter(is_match & has_person_key)
        .select(*PERSON_KEY_COLUMNS)
        .distinct()
    )
    matched_df = users_df.filter(is_match).unionByName(
        join_lookup(users_df, person_keys_df, *PERSON_KEY_COLUMNS, how="left_semi")
    )
    record_keys_df = scratch.store(matched_df.select("ind").distinct())

    def drop_matching_rows(entity: Entity, df: DataFrame) -> DataFrame:
        if entity is USERS:
            df = join_lookup(
                df.filter(~is_match),
                person_keys_df,
                *PERSON_KEY_COLUMNS,
                how="left_anti",
            )
        return join_lookup(df, record_keys_df, "ind", how="left_anti")

    def erase_from_table(entity: Entity) -> tuple[str, int]:
        old_df = store.read(entity.name)
        count_before = old_df.count()
        count_after = drop_matching_rows(entity, old_df).count()
        if count_after < count_before:
            new_df = store.rewrite(
                entity.name, lambda df: drop_matching_rows(entity, df)
            )
            require_equal(f"rows of {entity.name}", count_after, new_df.count())
            require_equal(
                f"rows of {entity.name} not due",
                count_after,
                drop_matching_rows(entity, new_df).count(),
            )
        return entity.name, count_before - count_after

    deleted_counts = dict(run_concurrently(erase_from_table, ENTITIES))
    if any(deleted_counts.values()):
        store.publish()
    scratch.keep_only()
    return deleted_counts
