"""Schemas and reader for the corpus tables in a dataset directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlake.sources.files import escape_glob

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}
DOCUMENT_COLUMNS = tuple(field.split()[0] for field in SCHEMAS["documents"].split(","))
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def default_tokenizer_path() -> str:
    """Return the path to the default byte-level tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
