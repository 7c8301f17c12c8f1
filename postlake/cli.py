"""The command line: one subcommand per job, for a shell or a scheduler."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from postlake.catalog import QUERIES
from postlake.entities import ENTITIES, LOCATIONS, Entity
from postlake.jobs import (
    analysis,
    compaction,
    erasure,
    gateway,
    incremental,
    ingest,
    screening,
    tables,
)
from postlake.session import build_session
from postlake.sources.database import Database
from postlake.sources.store import TableStore
from postlake.sources.streams import StreamSource
from postlake.sources.tables import (
    read_clean,
    read_raw_tables,
    read_source_tables,
    read_table,
    stream_table,
)
from postlake.streaming import current, linking, posters, reports, transport
from postlake.streaming.running import Target, await_queries

# Connection properties, and the environment variables that hold them.
DB_CREDENTIAL_ENV_VARS = {
    "user": "POSTLAKE_DB_USER",
    "password": "POSTLAKE_DB_PASSWORD",
}

RECORD_STREAM_JOBS = {
    "first-posts": current.start_first_posts,
    "current-users": current.start_current_users,
    "link": linking.start_linking,
    "unmatched": linking.start_unmatched,
    "sessions": posters.start_sessions,
    "follower-changes": posters.start_follower_changes,
    "top-categories": reports.start_top_categories,
    "median-followers": reports.start_median_followers,
    "users-joined": reports.start_users_joined,
    "hourly-volume": reports.start_hourly_volume,
    "trending": reports.start_trending,
}

# Tables whose stored rows are not yet the result.
TABLE_READERS = {
    tables.LATEST_POSTS: tables.read_latest_posts,
    current.FIRST_POSTS: current.read_first_posts,
    current.CURRENT_USERS: current.read_current_users,
    linking.WAITING: linking.read_unmatched,
    posters.SESSIONS: posters.read_sessions,
    posters.FOLLOWER_CHANGES: posters.read_follower_changes,
    reports.TRENDING: reports.read_trending,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:40}{function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postlake").setLevel(logging.INFO)
    args.run(build_session(args.master, dict(args.conf)), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """run a ready-made query on a dataset folder or on stored clean tables"""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def show(spark: SparkSession, args: Namespace) -> None:
    """list the tables published under a folder, or show one"""
    store = TableStore(spark, args.output)
    if not args.table:
        print(
            *(store.unused_folders() if args.unused else store.table_names()), sep="\n"
        )
    elif args.table not in store:
        raise SystemExit(f"{args.output} has no published table {args.table}")
    else:
        read = TABLE_READERS.get(args.table)
        rows = read(spark, args.output) if read else store.read(args.table)
        rows.show(args.rows, truncate=60)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """clean everything landed so far and publish the tables and reports, with retries"""
    analysis.refresh(spark, args.landing, args.output, args.retries, args.pause)


def count_categories(spark: SparkSession, args: Namespace) -> None:
    """bring the category counts per country up to date from newly landed files"""
    incremental.update_category_counts(spark, args.landing, args.output)


def extract(spark: SparkSession, args: Namespace) -> None:
    """copy the source tables out of a database"""
    secrets = {
        name: os.environ[key]
        for name, key in DB_CREDENTIAL_ENV_VARS.items()
        if key in os.environ
    }
    database = Database(args.url, secrets)
    ingest.extract_tables(spark, database, args.output, args.readers, dict(args.table))


def sample(spark: SparkSession, args: Namespace) -> None:
    """draw a repeatable sample of the source tables that keeps partners together"""
    sources = _read_source_tables(spark, args.data)
    ingest.sample_tables(spark, sources, args.output, args.fraction, args.seed)


def publish(spark: SparkSession, args: Namespace) -> None:
    """wrap new source rows in topic envelopes and land their records"""
    sources = _read_source_tables(spark, args.data)
    ingest.publish_to_topics(spark, sources, args.output, args.landing, args.partitions)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """split topic lines into accepted ones and a quarantine"""
    screening.quarantine_lines(read_table(spark, args.data, "topic_lines"), args.output)


def validate(spark: SparkSession, args: Namespace) -> None:
    """publish the rules that raw records break"""
    screening.publish_validation_findings(
        read_raw_tables(spark, args.data), args.output
    )


def facts(spark: SparkSession, args: Namespace) -> None:
    """publish the wide table of posts with their location and user"""
    tables.publish_post_facts(*read_clean(spark, args.data, *ENTITIES), args.output)


def merge_posts(spark: SparkSession, args: Namespace) -> None:
    """merge topic lines into the table of each post's latest version"""
    tables.merge_latest_posts(read_table(spark, args.data, "topic_lines"), args.output)


def user_history(spark: SparkSession, args: Namespace) -> None:
    """publish the history of each user record"""
    tables.publish_user_history(
        read_table(spark, args.data, "topic_lines"), args.output
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """rewrite the small files of published or streamed clean tables as few large ones"""
    for table in args.table or [entity.name for entity in ENTITIES]:
        by_year = args.by_year and table == LOCATIONS.name
        rewrite = compaction.compact_locations if by_year else compaction.compact_table
        rewrite(spark, args.output, table, args.file_megabytes << 20)


def answer(spark: SparkSession, args: Namespace) -> None:
    """publish the answers to the eight questions from published or streamed clean tables"""
    analysis.publish_reports(spark, args.data, args.output)


def deliver(spark: SparkSession, args: Namespace) -> None:
    """carry new gateway requests to landing files and streams, and on to clean tables"""
    requests = read_table(spark, args.data, "gateway_requests")
    gateway.process_requests(requests, gateway.GatewayFolders.under(args.output))


def merge_routes(spark: SparkSession, args: Namespace) -> None:
    """publish each record number's latest post, location and user from both paths"""
    deliveries = (
        read_table(spark, args.data, name) for name in ("topic_lines", "stream_records")
    )
    tables.publish_merged_records(*deliveries, args.output)


def erase(spark: SparkSession, args: Namespace) -> None:
    """delete chosen people, with their posts and locations, from stored clean tables"""
    for table, count in erasure.erase_users(spark, args.output, args.where).items():
        print(f"{table}: {count} rows deleted")


def stream_publish(spark: SparkSession, args: Namespace) -> None:
    """write the source tables as stream envelopes, one output per stream"""
    sources = {
        entity: stream_table(spark, args.data, entity.source_table)
        for entity in ENTITIES
    }
    await_queries(
        *transport.start_publishing(
            sources, _build_target(args), args.table_format, args.spread_keys
        )
    )


def stream_land(spark: SparkSession, args: Namespace) -> None:
    """land streamed topic lines as files, each offset once"""
    await_queries(
        transport.start_landing(
            _build_source(args).topic_lines(spark), args.landing, _build_target(args)
        )
    )


def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """clean the three streams into three tables"""
    records = _build_source(args).stream_records(spark)
    await_queries(
        *transport.start_cleaning(records, _build_target(args), args.table_format)
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """keep a table current from the record streams"""
    records = _build_source(args).stream_records(spark)
    await_queries(RECORD_STREAM_JOBS[args.job](records, _build_target(args)))


def add_session_options(parser: ArgumentParser) -> None:
    """Add ``--master`` and ``--conf``, the arguments of :func:`build_session`."""
    parser.add_argument(
        "--master", help="Spark master; by default the one that Spark is set up with"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")


def _read_source_tables(spark: SparkSession, folder: str) -> dict[Entity, DataFrame]:
    """The source tables that ``extract`` or ``sample`` published, or those of a dataset folder."""
    store = TableStore(spark, folder)
    if not store.table_names():
        return read_source_tables(spark, folder)
    return {entity: store.read(entity.source_table) for entity in ENTITIES}


def _build_source(args: Namespace) -> StreamSource:
    return StreamSource(args.source_format, args.source, dict(args.option))


def _build_target(args: Namespace) -> Target:
    return Target(args.output, args.checkpoint, args.every)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="postlake", description="Analytics over social-media posts."
    )
    add_session_options(parser)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the ready-made queries")
    folders = {
        "data": "dataset folder",
        "landing": "landing folder",
        "output": "folder of the job's tables",
    }

    def command(
        run: Callable[[SparkSession, Namespace], None], *needs: str
    ) -> ArgumentParser:
        sub = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        sub.set_defaults(run=run)
        for folder in needs:
            sub.add_argument(f"--{folder}", required=True, help=folders[folder])
        return sub

    sub = command(query, "data")
    sub.add_argument("name", choices=QUERIES, metavar="NAME")
    sub.add_argument(
        "--output", help="write Parquet to this new folder instead of showing rows"
    )
    sub.add_argument("--rows", type=int, default=20)

    sub = command(show, "output")
    sub.add_argument("table", nargs="?")
    sub.add_argument("--rows", type=int, default=20)
    sub.add_argument(
        "--unused", action="store_true", help="list folders that are no longer needed"
    )

    sub = command(refresh, "landing", "output")
    sub.add_argument("--retries", type=int, default=3)
    sub.add_argument("--pause", type=float, default=120, help="seconds before a retry")

    sub = command(extract, "output")
    sub.add_argument("--url", required=True, help="JDBC URL, without user and password")
    sub.add_argument("--readers", type=int, default=8)
    _add_key_value_option(
        sub, "--table", "the database's name for posts, locations or users"
    )

    sub = command(sample, "data", "output")
    sub.add_argument("--fraction", type=float, default=0.1)
    sub.add_argument("--seed", type=int, default=100)

    command(publish, "data", "landing", "output").add_argument(
        "--partitions", type=int, default=4
    )
    command(count_categories, "landing", "output")
    for job in (quarantine, validate, facts, merge_posts, user_history):
        command(job, "data", "output")
    for job in (answer, deliver, merge_routes):
        command(job, "data", "output")
    command(erase, "output").add_argument(
        "--where", required=True, help="a condition on users"
    )

    sub = command(compact, "output")
    sub.add_argument("--table", action="append", help="by default all three")
    sub.add_argument("--file-megabytes", type=int, default=256)
    sub.add_argument(
        "--by-year", action="store_true", help="store published locations by year"
    )

    sub = _add_trigger_options(command(stream_publish, "data", "output"))
    sub.add_argument("--table-format", default="parquet")
    sub.add_argument(
        "--spread-keys", action="store_true", help="partition by record number"
    )
    _add_source_options(command(stream_land, "landing", "output"))
    _add_source_options(command(stream_clean, "output")).add_argument(
        "--table-format", default="parquet"
    )

    _add_source_options(command(stream, "output")).add_argument(
        "job", choices=RECORD_STREAM_JOBS
    )
    return parser


def _add_trigger_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--checkpoint", help="checkpoint folder; by default inside the output"
    )
    parser.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    return parser


def _add_source_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--source", help="folder in which files arrive")
    parser.add_argument(
        "--source-format", default="parquet", help="a file format, or kafka"
    )
    _add_key_value_option(parser, "--option", "an option of the source")
    return _add_trigger_options(parser)


def _add_key_value_option(parser: ArgumentParser, flag: str, meaning: str) -> None:
    parser.add_argument(
        flag,
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value
