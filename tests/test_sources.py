"""Tests for reader and writer round trips and data visibility after interrupted writes."""

from datetime import datetime
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from postlake.entities import USERS
from postlake.jobs.queries import csv_export_and_scan
from postlake.operators.pairing import sum_weights
from postlake.session import run_concurrently
from postlake.sources import store as store_module
from postlake.sources.delimited import read_delimited, write_delimited
from postlake.sources.files import FileSystemClient
from postlake.sources.landing import land_lines, load_topic, read_lines
from postlake.sources.scratch import ScratchTables, materialize, shared_folder
from postlake.sources.store import TableStore, publish_table
from postlake.sources.streams import kafka_stream_records, kafka_topic_lines
from tests.support import assert_same_rows, read_table_rows

TOPIC_LINES_SCHEMA = "topic string, partition_id int, line string"


def test_source_posts_csv_round_trip(spark, data_dir):
    expected = [
        [None if value == "" else value for value in row.values()]
        for row in read_table_rows(data_dir, "source_posts")
    ]
    assert_same_rows(csv_export_and_scan(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("header", "separator"), [(True, ","), (False, "\t"), (True, ";")]
)
def test_delimited_round_trip_preserves_special_characters(
    spark, tmp_path, header, separator
):
    # Synthetic values that a writer or reader could misinterpret as syntax.
    tokens = [*'",;\\\t\r\n #\x00\ufeff\u2028🌿a', "\r\n", '""', "text", "null"]
    texts = [
        first + second + third
        for first in tokens
        for second in tokens
        for third in ("", '"', " ")
    ]
    rows = [(text, number, text) for number, text in enumerate([*tokens, *texts, None])]
    rows.append((None, None, None))
    df = spark.createDataFrame(rows, "text string, number bigint, last string")
    write_delimited(df, str(tmp_path / "out"), header, separator, rows_per_file=100)
    actual_df = read_delimited(
        spark, str(tmp_path / "out"), df.schema, header, separator
    )
    assert_same_rows(actual_df, rows)


def test_landing_layout(spark, tmp_path):
    lines = [
        ("pin", 0, "a\r\nb"),
        ("pin", 11, "é"),
        ("geo", 0, " \n"),
        ("geo", 0, None),
        ("x", 0, "c"),
    ]
    land_lines(spark.createDataFrame(lines, TOPIC_LINES_SCHEMA), str(tmp_path), "first")
    contents_by_partition = {
        str(file.parent.relative_to(tmp_path)): file.read_text("utf-8")
        for file in tmp_path.glob("topics/*/*/*.json")
    }
    assert contents_by_partition == {
        "topics/pin/partition=0": "a  b\n",
        "topics/pin/partition=11": "é\n",
    }
    assert_same_rows(read_lines(spark, str(tmp_path), "pin"), [(0, "a  b"), (11, "é")])
    assert load_topic(spark, str(tmp_path), USERS).count() == 0


def test_load_topic_accepts_prefixed_folder(spark, tmp_path):
    for topic, ind in {"team.user": 1, "superuser": 2}.items():
        folder = tmp_path / "topics" / topic / "partition=0"
        folder.mkdir(parents=True)
        (folder / "part.json").write_text(f'{{"ind": {ind}}}')
    assert_same_rows(load_topic(spark, str(tmp_path), USERS).select("ind"), [(1,)])


def test_landing_retry_is_idempotent_after_partial_write(spark, tmp_path_factory):
    tmp_path = tmp_path_factory.mktemp("odd [name] 100%")
    lines_df = spark.createDataFrame(
        [("pin", partition_id, "line") for partition_id in range(6)], TOPIC_LINES_SCHEMA
    )
    blocking_file = tmp_path / "topics/pin/partition=3"
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    with pytest.raises(Exception, match="partition=3"):
        land_lines(lines_df, str(tmp_path), "delivery")
    assert read_lines(spark, str(tmp_path), "pin").count() < 6
    blocking_file.unlink()
    for _ in range(2):
        land_lines(lines_df, str(tmp_path), "delivery")
        assert_same_rows(
            read_lines(spark, str(tmp_path), "pin"), lines_df.drop("topic")
        )


def test_changes_become_visible_atomically_on_publish(spark, tmp_path):
    folder = str(tmp_path / "odd [name] {1}")
    publish_table(spark.range(1), folder, "a")
    writer = TableStore(spark, folder)
    writer.replace("a", spark.range(2))
    writer.append("b", spark.range(3))
    old_snapshot = TableStore(spark, folder)
    assert (old_snapshot.table_names(), old_snapshot.read("a").count()) == (["a"], 1)

    writer.publish()
    new_snapshot = TableStore(spark, folder)
    assert [new_snapshot.read(name).count() for name in new_snapshot.table_names()] == [
        2,
        3,
    ]
    assert old_snapshot.read("a").count() == 1
    assert [
        path.removeprefix("file:") for path in new_snapshot.unused_folders()
    ] == old_snapshot.folders("a")


def test_the_second_of_two_writers_is_refused(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_only_one_concurrent_writer_publishes(spark, tmp_path):
    barrier = Barrier(6, timeout=60)

    def try_publish(writer_id):
        store = TableStore(spark, str(tmp_path))
        barrier.wait()
        try:
            store.publish(writer=writer_id)
        except FileExistsError:
            return False
        return True

    for _ in range(20):
        outcomes = run_concurrently(try_publish, range(barrier.parties))
        assert sum(outcomes) == 1
        assert outcomes[TableStore(spark, str(tmp_path)).progress["writer"]]
    assert not list(tmp_path.glob("_manifests/*.tmp"))


def test_publish_works_without_hard_link_support(spark, tmp_path, monkeypatch):
    def raise_permission_error(*paths):
        raise PermissionError(paths)

    monkeypatch.setattr("os.link", raise_permission_error)
    test_the_second_of_two_writers_is_refused(spark, tmp_path)
    assert TableStore(spark, str(tmp_path)).version == 1


def test_store_finds_latest_version_for_any_version_count(spark, tmp_path):
    for version in range(18):
        store = TableStore(spark, str(tmp_path))
        assert (store.version, store.progress.get("runs", 0)) == (version, version)
        store.publish(runs=version + 1)


def test_merged_parts_are_compacted_by_generation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_COMPACTION", 3)
    part_counts = []
    for step in range(10):
        store = TableStore(spark, str(tmp_path))
        store.merge(
            "t",
            spark.range(step, step + 2).withColumn("weight", lit(1).cast("bigint")),
            sum_weights,
        )
        store.publish()
        part_counts.append(len(store.folders("t")))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    expected = [(key, 1 if key in (0, 10) else 2) for key in range(11)]
    assert_same_rows(TableStore(spark, str(tmp_path)).read("t", sum_weights), expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert (
        all(spark.conf.get("spark.checkpoint.dir") in file for file in files) and files
    )


def test_shared_folder_defaults_to_warehouse_dir():
    spark_stub = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    assert shared_folder(spark_stub) == "hdfs:///warehouse/postlake-work"


def test_scratch_tables_delete_only_their_own_files(spark):
    scratch = ScratchTables()
    unrelated_df = materialize(spark.range(1))
    first_df = scratch.store(spark.range(3))
    first_files = first_df.inputFiles()
    second_df = scratch.advance(first_df.filter("id > 0"))
    assert not any(FileSystemClient(spark, file).exists(file) for file in first_files)
    assert (second_df.count(), unrelated_df.count()) == (2, 1)


def test_kafka_messages_map_to_job_input_schemas(spark):
    messages_df = spark.sql(
        """SELECT binary('k') AS key, binary('{}') AS value, 'team.pin' AS topic, 2 AS partition,
        5L AS offset, TIMESTAMP '2024-03-31 02:30:00.25Z' AS timestamp"""
    )
    sent_at = datetime(2024, 3, 31, 2, 30, 0, 250_000)
    assert_same_rows(kafka_topic_lines(messages_df), [("pin", 2, 5, sent_at, "{}")])
    assert_same_rows(
        kafka_stream_records(messages_df, 10), [(52, "pin", "k", sent_at, b"{}")]
    )
