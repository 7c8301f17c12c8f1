"""The streaming jobs give the batch answer however records are cut up, and across crashes."""

import json
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from postlake.crosscheck import load_expected_sql
from postlake.entities import POSTS, STREAM_RECORD_SCHEMA, TOPICS
from postlake.jobs.compaction import compact_table
from postlake.plans.queries import partner_delay_profile
from postlake.sources.landing import read_lines
from postlake.sources.store import TableStore, unchanged
from postlake.sources.streams import StreamSource, kinesis_stream_records
from postlake.sources.tables import read_table, stream_table
from postlake.streaming import current, linking, posters, queries, reports, transport
from postlake.streaming.running import Target, await_queries, near_keys
from tests.support import (
    CollectedResult,
    assert_matches_sql,
    assert_same_rows,
    get_dataset_path,
    count_scanned_rows,
    split_into_unordered_batches,
    iter_expected_records,
    run_cases_concurrently,
    query_cleaned_tables,
    stop_once,
)

EXPECTED_SQL = load_expected_sql("postlake.streaming")
NOON = datetime(2024, 1, 1, 12)
POST_OUTPUT_COLUMNS = (
    "ind sequence_number arrived_at title poster_name follower_count category"
)


def table(name):
    return lambda spark, folder: TableStore(spark, folder).read(name)


JOBS = {
    "stream_dedupe_posts": (
        current.start_first_posts,
        lambda *place: current.read_first_posts(*place).select(
            POST_OUTPUT_COLUMNS.split()
        ),
    ),
    "stream_upsert_users": (current.start_current_users, current.read_current_users),
    "stream_link_records": (linking.start_linking, linking.read_linked),
    "stream_unmatched_posts": (linking.start_unmatched, linking.read_unmatched),
    "stream_top_category_by_country": (
        reports.start_top_categories,
        table(reports.TOP_CATEGORIES),
    ),
    "stream_users_joined_by_year": (
        reports.start_users_joined,
        table(reports.USERS_JOINED),
    ),
    "stream_median_followers_by_age": (
        reports.start_median_followers,
        table(reports.MEDIAN_FOLLOWERS),
    ),
    "stream_hourly_health": (
        reports.start_hourly_volume,
        lambda *place: reports.hourly_health(table(reports.HOURLY_VOLUME)(*place)),
    ),
    "stream_trending_categories": (reports.start_trending, reports.read_trending),
    "stream_poster_sessions": (posters.start_sessions, posters.read_sessions),
    "stream_follower_changes": (
        partial(posters.start_follower_changes, blocks=20),
        posters.read_follower_changes,
    ),
}


@pytest.fixture
def source(tmp_path):
    return StreamSource(path=str(tmp_path / "arrivals"))


@pytest.fixture
def target(tmp_path):
    return Target(str(tmp_path / "output"), str(tmp_path / "checkpoints"))


def append_batch(rows, path):
    rows.write.mode("append").parquet(path)


def delete_last_commits(target):
    """Leave the checkpoints as a crash just after the sink had written would."""
    for commits in Path(target.checkpoint_dir).glob("*/commits"):
        last = max(int(file.name) for file in commits.glob("[0-9]*"))
        for name in (f"{last}", f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)


def create_stream_records(spark, *rows):
    """Stream records from sequence number, stream, minutes after noon and fields."""
    return spark.createDataFrame(
        [
            (
                number,
                stream,
                "key",
                NOON + timedelta(minutes=minutes),
                json.dumps(fields).encode(),
            )
            for number, stream, minutes, fields in rows
        ],
        STREAM_RECORD_SCHEMA,
    )


@pytest.fixture(scope="module")
def after_shuffled_batches(request, spark, awkward_dir, tmp_path_factory):
    """A job's result after three batches out of order, of which the second is replayed."""
    root = tmp_path_factory.mktemp("shuffled")

    def run(name):
        start, read = JOBS[name]
        source = StreamSource(path=f"{root}/{name}/arrivals")
        target = Target(f"{root}/{name}/output", f"{root}/{name}/checkpoints")
        batches = split_into_unordered_batches(
            read_table(spark, awkward_dir, "stream_records"), 3
        )
        for number, batch in enumerate(batches):
            append_batch(batch, source.path)
            await_queries(start(source.stream_records(spark), target))
            if number == 1:
                delete_last_commits(target)
        return CollectedResult.of(read(spark, target.folder))

    yield from run_cases_concurrently(request, run)


@pytest.mark.parametrize("name", ["stream_upsert_users", "stream_hourly_health"])
def test_a_crash_before_publishing_changes_nothing(
    spark, awkward_dir, source, target, monkeypatch, name
):
    start, read = JOBS[name]
    for batch in split_into_unordered_batches(
        read_table(spark, awkward_dir, "stream_records"), 2
    ):
        append_batch(batch, source.path)
        with stop_once(monkeypatch, TableStore, "publish"):
            await_queries(start(source.stream_records(spark), target))
        await_queries(start(source.stream_records(spark), target))
    assert_matches_sql(read(spark, target.folder), awkward_dir, EXPECTED_SQL[name])


def test_tables_refuse_a_stream_with_another_checkpoint(spark, source, target):
    append_batch(create_stream_records(spark, (1, "user", 0, {"ind": 1})), source.path)
    await_queries(current.start_current_users(source.stream_records(spark), target))
    with pytest.raises(Exception, match="another checkpoint"):
        await_queries(
            current.start_current_users(
                source.stream_records(spark), Target(target.folder)
            )
        )


def test_other_formats_get_a_stream_per_table_and_a_folder_keeps_its_tables(
    spark, source, target
):
    append_batch(create_stream_records(spark, (1, "pin", 0, {"index": 7})), source.path)
    arrivals = source.stream_records(spark)
    await_queries(*transport.start_cleaning(arrivals, target, "json", [POSTS]))
    assert spark.read.json(target.table(POSTS.name)).first().ind == 7

    published = Target(target.table("published"))
    await_queries(*transport.start_cleaning(arrivals, published, entities=[POSTS]))
    with pytest.raises(ValueError, match="other tables"):
        transport.start_cleaning(arrivals, published)


def test_each_offset_lands_once_across_batches_and_crashes(
    spark, awkward_dir, source, target, monkeypatch
):
    landing_dir = target.table("landing")
    instalments = split_into_unordered_batches(
        read_table(spark, awkward_dir, "topic_lines"), 2
    )
    for lines in (instalments[0], instalments[0].union(instalments[1])):
        append_batch(lines, source.path)
        with stop_once(monkeypatch, TableStore, "publish"):
            await_queries(
                transport.start_landing(source.topic_lines(spark), landing_dir, target)
            )
        await_queries(
            transport.start_landing(source.topic_lines(spark), landing_dir, target)
        )
    for topic in TOPICS:
        statement = f"""SELECT partition_id, line FROM (SELECT DISTINCT * FROM topic_lines)
            WHERE topic = '{topic}' AND trim(line, ' ') <> ''"""
        assert_same_rows(
            read_lines(spark, landing_dir, topic),
            query_cleaned_tables(awkward_dir, statement),
        )


def test_stream_envelopes_hold_the_source_rows(spark, data_dir):
    rows = queries.stream_ingest_job(spark, data_dir).collect()
    expected = []
    for topic, ind, record, time_text in iter_expected_records(data_dir):
        name, key = f"streaming-{topic}", f"{topic}-data"
        envelope = {"StreamName": name, "Data": record, "PartitionKey": key}
        expected.append((name, ind, key, envelope, ",".join(record), time_text))
    assert_same_rows(
        [(*row[:3], json.loads(row.envelope), *row[4:]) for row in rows], expected
    )


def test_publishing_resumes_with_the_new_source_rows(
    spark, awkward_dir, tmp_path, target
):
    posts = read_table(spark, awkward_dir, POSTS.source_table)
    for instalment in split_into_unordered_batches(posts, 2):
        append_batch(instalment, f"{tmp_path}/source_posts.parquet")
        sources = {POSTS: stream_table(spark, str(tmp_path), POSTS.source_table)}
        await_queries(*transport.start_publishing(sources, target, spread_keys=True))
        delete_last_commits(target)
    assert_same_rows(
        spark.read.parquet(target.table("streaming-pin")).select(
            "ind", "partition_key"
        ),
        posts.selectExpr("index", "string(index)"),
    )


def test_redeliveries_in_later_batches_are_not_written_again(spark, source, target):
    for number in (1, 2):
        append_batch(
            create_stream_records(
                spark, (number, "pin", 0, {"index": 1, "title": f"v{number}"})
            ),
            source.path,
        )
        await_queries(current.start_first_posts(source.stream_records(spark), target))
    written = table(current.FIRST_POSTS)(spark, target.folder)
    assert [row.title for row in written.collect()] == ["v1"]


def test_sequence_numbers_longer_than_any_integer_keep_their_order(
    spark, source, target
):
    schema = (
        "sequenceNumber string, data binary, streamName string, partitionKey string, "
        "approximateArrivalTimestamp timestamp"
    )
    rows = [
        (
            str(number),
            b'{"index": 1, "title": "%s"}' % title,
            "streaming-team-pin",
            "key",
            NOON,
        )
        for number, title in ((10**56, b"later"), (10**56 - 1, b"first"))
    ]
    append_batch(spark.createDataFrame(rows, schema), source.path)
    arrivals = kinesis_stream_records(
        spark.readStream.schema(schema).parquet(source.path)
    )
    await_queries(current.start_first_posts(arrivals, target))
    assert_same_rows(
        current.read_first_posts(spark, target.folder).select("title"), [["first"]]
    )


def test_the_delay_profile_agrees_with_the_unmatched_posts(spark):
    data_dir = get_dataset_path("sf0.01")
    unmatched = queries.stream_unmatched_posts(spark, data_dir).collect()
    profile = (
        partner_delay_profile(spark, data_dir).filter("wait_seconds = 600").collect()
    )
    assert {
        row.partner_stream: round(row.linked_posts / row.linked_share)
        - row.linked_posts
        for row in profile
    } == {
        "geo": sum(not post.has_location for post in unmatched),
        "user": sum(not post.has_user for post in unmatched),
    }


def test_a_late_post_joins_two_sessions(spark, source, target):
    post = {"index": 1, "poster_name": "Ada"}
    sessions = []
    for batch in ([(1, "pin", 0, post), (2, "pin", 60, post)], [(3, "pin", 30, post)]):
        append_batch(create_stream_records(spark, *batch), source.path)
        await_queries(posters.start_sessions(source.stream_records(spark), target))
        sessions.append(
            [
                row.record_count
                for row in posters.read_sessions(spark, target.folder).collect()
            ]
        )
    assert sessions == [[1, 1], [3]]


def test_one_old_key_in_a_batch_adds_only_its_own_page_to_a_scan(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    shuffled = spark.range(0, 500_000, 1, 1).selectExpr("id * 7 % 500000 AS slot")
    stored = store.merge("arrivals", shuffled, unchanged, sort_by="slot")
    batch = spark.range(499_000, 500_100).union(spark.range(3, 4)).toDF("slot")
    nearby = near_keys(stored, batch, "slot")
    assert nearby.count() == 1_001 and count_scanned_rows(nearby) <= 50_000


def test_a_late_record_meets_only_its_own_slots(spark, source, target, monkeypatch):
    def triple(hour, topics):
        return [(hour, topic, 60 * hour, {"index": 1, "ind": 1}) for topic in topics]

    def run(*rows):
        append_batch(create_stream_records(spark, *rows), source.path)
        await_queries(linking.start_linking(source.stream_records(spark), target))
        return linking.read_linked(spark, target.folder).count()

    complete = [row for hour in range(1, 20) for row in triple(hour, TOPICS)]
    assert run(*triple(0, ["pin", "geo"]), *complete) == 19
    read = track_rows_read(monkeypatch, linking)
    assert run(*triple(0, ["user"]), *triple(20, TOPICS)) == 21
    assert read == [2]


def test_a_late_reading_reads_its_own_poster_and_rewrites_only_its_neighbours(
    spark, source, target, monkeypatch
):
    def run(*numbers):
        rows = [
            (
                n,
                "pin",
                0,
                {"index": 1, "poster_name": "AB"[n % 2], "follower_count": str(n)},
            )
            for n in numbers
        ]
        append_batch(create_stream_records(spark, *rows), source.path)
        await_queries(
            posters.start_follower_changes(source.stream_records(spark), target)
        )

    run(*(number for number in range(100) if number != 50))
    read = track_rows_read(monkeypatch, posters)
    run(50)
    _, written = TableStore(spark, target.folder).newest_part(posters.FOLLOWER_CHANGES)
    steps = written.select("previous.sequence_number", "sequence_number")
    assert_same_rows(steps, [(48, 50), (50, 52)])
    assert read == [49]


def track_rows_read(monkeypatch, job):
    counts = []

    def counting(*arguments):
        rows = near_keys(*arguments)
        counts.append(rows.count())
        return rows

    monkeypatch.setattr(job, "near_keys", counting)
    return counts
