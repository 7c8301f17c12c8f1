"""Test helpers for the corpus operators. All generated text is random and meaningless."""

from __future__ import annotations

import random
from collections.abc import Iterable
from importlib.resources import files
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postlake.llm.tables import SCHEMAS

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key hash value computed digest identity cohort overlap document node a.b".split()
)


def generate_words(
    seed: object, count: int, letters: str = "abdeghiklmnoprstu"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(seed: object, count: int, **options: str) -> str:
    return " ".join(generate_words(seed, count, **options))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return connection.sql(
            (files("postlake.llm") / f"sql/{query_name}.sql").read_text()
        ).fetchall()
