"""Readers for a dataset folder with one Parquet file or folder, ``<name>.parquet``, per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.entities import ENTITIES, STREAM_RECORD_SCHEMA, TOPIC_LINE_SCHEMA, Entity
from postlake.operators.cleaning import clean
from postlake.sources.files import escape_glob
from postlake.sources.store import TableStore

# Target partition count for inputs with too few files to use all cores.
REPARTITION_SETTING = "spark.postlake.spreadTasks"

# Raw tables store every non-key column as a string; source tables use these types instead.
_SOURCE_TYPES = {
    "downloaded": "int",
    "age": "int",
    "latitude": "double",
    "longitude": "double",
    "timestamp": "timestamp_ntz",
    "date_joined": "timestamp_ntz",
}


def _record_schema(entity: Entity, column_types: dict[str, str]) -> str:
    column_types = {entity.key: "bigint", **column_types}
    return ", ".join(
        f"`{field}` {column_types.get(field, 'string')}" for field in entity.raw_fields
    )


SCHEMAS = {
    **{entity.raw_table: _record_schema(entity, {}) for entity in ENTITIES},
    **{
        entity.source_table: _record_schema(entity, _SOURCE_TYPES)
        for entity in ENTITIES
    },
    "themed_posts": "index bigint, title string, description string, category string",
    "topic_lines": TOPIC_LINE_SCHEMA,
    "stream_records": STREAM_RECORD_SCHEMA,
    "gateway_requests": (
        "request_id bigint, received_at timestamp_ntz, http_method string, "
        "url_path string, body string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def repartition_if_configured(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the session sets ``REPARTITION_SETTING``."""
    num_partitions = df.sparkSession.conf.get(REPARTITION_SETTING, None)
    return df.repartition(int(num_partitions)) if num_partitions else df


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioned if configured, for heavy work like JSON parsing or tokenizing."""
    return repartition_if_configured(read_table(spark, data_dir, name))


def read_clean(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    """Read each entity's published clean table, falling back to cleaning its raw table."""
    store = TableStore(spark, data_dir)
    return [
        (
            store.read(entity.name).select("ind", *entity.clean_columns)
            if entity.name in store
            else clean(read_table(spark, data_dir, entity.raw_table), entity)
        )
        for entity in entities
    ]


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    """Read the three raw tables, which hold records as delivered."""
    return {
        entity: read_table(spark, data_dir, entity.raw_table) for entity in ENTITIES
    }


def read_source_tables(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    """Read the three source tables that records are produced from."""
    return {
        entity: read_table(spark, data_dir, entity.source_table) for entity in ENTITIES
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read a table as a stream; files added to its folder arrive as later micro-batches."""
    # The file source needs a folder or a glob. The braces make a glob that also matches a file.
    stream_df = (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
    )
    return repartition_if_configured(stream_df)
