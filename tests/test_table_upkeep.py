"""Ingestion, compaction and erasure keep tables consistent across failures and reruns."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, xxhash64

from postlake.entities import ENTITIES, POSTS
from postlake.jobs import compaction, gateway
from postlake.jobs.erasure import erase_users
from postlake.sources.landing import load_topic
from postlake.sources.store import TableStore
from postlake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    split_into_unordered_batches,
    query_cleaned_tables,
    stop_once,
)

JOINED_AT = datetime(2020, 1, 1)


def test_requests_are_delivered_exactly_once_across_failures_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    paths = gateway.GatewayFolders.under(str(tmp_path))
    requests_df = read_table(spark, awkward_dir, "gateway_requests")
    with stop_once(monkeypatch, gateway, "hand_over"):
        gateway.process_requests(split_into_unordered_batches(requests_df, 2)[0], paths)
    for _ in range(2):
        gateway.process_requests(requests_df, paths)

    for route, store_dir in (
        ("batch", paths.batch_tables),
        ("stream", paths.stream_tables),
    ):
        for entity in ENTITIES:
            query = f"SELECT ind FROM requested_{entity.name} WHERE route = '{route}'"
            stored_df = TableStore(spark, store_dir).read(entity.name)
            assert stored_df.columns == ["ind", *entity.clean_columns]
            assert_same_rows(
                stored_df.select("ind"), query_cleaned_tables(awkward_dir, query)
            )
    landing_df = load_topic(spark, paths.landing, POSTS)
    assert_same_rows(landing_df, TableStore(spark, paths.batch_tables).read("posts"))
    query = "FROM gateway_requests ANTI JOIN requested_messages USING (request_id)"
    rejected_df = TableStore(spark, paths.ledger).read(gateway.REJECTED_REQUESTS)
    assert_same_rows(rejected_df, query_cleaned_tables(awkward_dir, query))


@pytest.fixture
def clean_tables(spark, tmp_path):
    """Build a store of synthetic users: Ada, recorded as both minor and adult, plus edge cases."""
    users = [
        (1, "Ada", 17, JOINED_AT),
        (2, "Ada", 40, JOINED_AT),
        (None, "Ada", None, JOINED_AT),
        (2, "Bo", 30, JOINED_AT),
        (3, "Bo", 30, JOINED_AT),
        (4, "", 10, JOINED_AT),
        (5, "", 30, JOINED_AT),
        (6, "Ada", 30, None),
        (None, "Cy", None, None),
    ]
    schema = "ind bigint, user_name string, age int, date_joined timestamp_ntz"
    store = TableStore(spark, str(tmp_path))
    users_df = store.replace("users", spark.createDataFrame(users, schema))
    store.replace("posts", users_df.select("ind"))
    store.replace("locations", users_df.filter("ind = 3").select("ind"))
    store.publish()
    return store


def test_erasure_deletes_all_records_of_matching_users_only(
    spark, clean_tables, monkeypatch
):
    store_dir = clean_tables.folder
    with stop_once(monkeypatch, TableStore, "publish"):
        erase_users(spark, store_dir)
    assert TableStore(spark, store_dir).read("users").count() == 9

    assert erase_users(spark, store_dir) == {"posts": 4, "locations": 0, "users": 5}
    updated_store = TableStore(spark, store_dir)
    assert_same_rows(updated_store.read("users").select("ind"), zip([3, 5, 6, None]))
    assert_same_rows(updated_store.read("posts"), zip([3, 5, 6, None, None]))
    assert updated_store.folders("locations") == clean_tables.folders("locations")
    assert not any(erase_users(spark, store_dir, col("age") < 18).values())
    assert TableStore(spark, store_dir).version == updated_store.version


def test_compaction_skips_large_files_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    large_df = store.append(
        "posts", spark.range(0, 50_000, 1, 1).select(xxhash64("id").alias("id"))
    )
    for _ in range(3):
        store.append("posts", spark.range(0, 8, 1, 4))
    store.publish()
    with stop_once(monkeypatch, TableStore, "publish"):
        compaction.compact_table(spark, store.folder, "posts", 100_000)
    compacted_df = compaction.compact_table(spark, store.folder, "posts", 100_000)
    assert len(compacted_df.inputFiles()) == 2
    assert set(large_df.inputFiles()) < set(compacted_df.inputFiles())
    assert_same_rows(compacted_df, store.read("posts"))
