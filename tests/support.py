"""Helpers shared by the tests."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from postlake.crosscheck import with_required_ctes
from postlake.entities import ENTITIES
from postlake.sources.tables import SCHEMAS

Rows = DataFrame | Iterable[Sequence]

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


@dataclass(frozen=True)
class CollectedResult:
    """A collected DataFrame: its column types by name and its rows in order."""

    types: dict[str, str]
    rows: list[Row]

    @classmethod
    def of(cls, result: DataFrame | CollectedResult) -> CollectedResult:
        return (
            result
            if isinstance(result, cls)
            else cls(dict(result.dtypes), result.collect())
        )


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Yield a function that returns the result of ``run_case`` for a test's parameters.

    Use as the body of a module-scoped fixture. A single test's jobs are too small to keep the
    cores busy, so the cases of all selected tests that use the fixture are submitted together.
    """
    cases = dict.fromkeys(
        frozenset(item.callspec.params.items())
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    futures = {case: pool.submit(run_case, **dict(case)) for case in cases}
    yield lambda **parameters: futures[frozenset(parameters.items())].result()
    pool.shutdown(cancel_futures=True)


def get_dataset_path(name: str) -> str:
    """Return the directory of a shared test dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset as Parquet files. Omitted columns are null and omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        columns = [column.replace("`", "").split() for column in schema.split(",")]
        arrow_schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns]
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def iter_expected_records(data_dir: str) -> Iterator[tuple[str, int, dict, str | None]]:
    """Yield the expected topic, key, payload and event time for each source row."""
    for entity in ENTITIES:
        for row in read_table_rows(data_dir, entity.source_table):
            timestamps = {
                field: f"{value:%m/%d/%Y, %H:%M:%S}"
                for field, value in row.items()
                if isinstance(value, datetime)
            }
            yield entity.topic, row[entity.key], row | timestamps, next(
                iter(timestamps.values()), None
            )


def split_into_unordered_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a DataFrame into batches by row hash, ignoring time and sequence order."""
    batch_id = pmod(xxhash64(*df.columns), lit(num_batches))
    return [df.filter(batch_id == index) for index in range(num_batches)]


@contextmanager
def stop_once(
    monkeypatch: pytest.MonkeyPatch, owner: object, step: str
) -> Iterator[None]:
    """Inject a failure into ``step`` on ``owner`` and assert that the block raises it."""

    def raise_injected_error(*_, **__):
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, step, raise_injected_error)
        yield


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a self-contained DuckDB query against a dataset directory and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        return connection.sql(sql).fetchall()


def query_cleaned_tables(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared cleaned-table CTEs and return its rows."""
    return run_duckdb_query(data_dir, with_required_ctes(sql))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = _to_row_counter(actual)
    expected_counts = _to_row_counter(expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_sql(
    result: DataFrame | CollectedResult, data_dir: str, sql: str
) -> None:
    """Assert that the column names, types and rows match those of a self-contained DuckDB query."""
    actual = CollectedResult.of(result)
    expected_schema = [
        column[:2] for column in run_duckdb_query(data_dir, f"DESCRIBE {sql}")
    ]
    assert [
        (name, DUCKDB_TYPES[dtype]) for name, dtype in actual.types.items()
    ] == expected_schema

    def with_parsed_json(row: Sequence) -> list:
        fields = zip(actual.types, row)
        return [
            json.loads(value) if name == "record_json" else value
            for name, value in fields
        ]

    expected = run_duckdb_query(data_dir, sql)
    assert_same_rows(
        map(with_parsed_json, actual.rows), map(with_parsed_json, expected)
    )


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each input string and return the results."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(function(col("text"))).collect()]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows scanned. It must only filter a single table."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(build_df: Callable[[], DataFrame]) -> int:
    """Return the total shuffle records written while building and executing a DataFrame."""
    tasks = _collect_task_metrics(build_df)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def measure_max_task_shuffle_rows(build_df: Callable[[], DataFrame]) -> int:
    """Return the maximum shuffle records read by any task, with AQE partition coalescing off."""
    with settings(
        SparkSession.active(), {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        tasks = _collect_task_metrics(build_df)
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def measure_io_bytes(build_df: Callable[[], DataFrame]) -> int:
    """Return the bytes shuffled, spilled and written while building and executing a DataFrame."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + task["Disk Bytes Spilled"]
        + task["Output Metrics"]["Bytes Written"]
        for task in _collect_task_metrics(build_df)
    )


def _collect_task_metrics(build_df: Callable[[], DataFrame]) -> list[dict]:
    """Build and execute a DataFrame, and return each task's metrics from a temporary event log."""
    spark = SparkSession.active()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    uncompressed_conf = sc.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "measured",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            uncompressed_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            build_df().write.format("noop").mode("append").save()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        lines = b"".join(
            file.read_bytes() for file in Path(log_dir).rglob("events_*")
        ).splitlines()
    return [
        event["Task Metrics"]
        for event in map(json.loads, lines)
        if "Task Metrics" in event
    ]


def _to_row_counter(rows: Rows) -> Counter:
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_comparable, row)) for row in collected_rows)


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.13g}")
    if isinstance(value, list):
        return tuple(value)
    return json.dumps(value) if isinstance(value, dict) else value
