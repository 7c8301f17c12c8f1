"""LLM corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the dataset directory. All but
the last return the ``documents`` schema and recompute ``n_chars`` for any text they modify. Extra
input columns are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from postlake.llm import bpe
from postlake.llm.decontamination import decontaminate
from postlake.llm.language import filter_by_language, train_language_profiles
from postlake.llm.near_duplicates import drop_near_duplicates
from postlake.llm.repeated_lines import remove_repeated_windows
from postlake.llm.tables import (
    DOCUMENT_COLUMNS,
    default_tokenizer_path,
    read_corpus_table,
)
from postlake.sources.scratch import ScratchTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on labeled documents and drop documents that match no profile.

    Null texts and texts without letters are dropped. A null ``lang`` does not exclude a document.
    """
    return filter_by_language(docs, train_language_profiles(docs)).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents left blank.

    Documents whose text was already null or blank are kept unchanged.
    """
    deduped_df = remove_repeated_windows(docs)
    is_modified = col("n_removed_lines") > 0
    return _update_char_counts(
        deduped_df.filter(~is_modified | col("text").rlike(r"\S")), is_modified
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID. Null text is treated as empty."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, dropping documents where they make up at least 5% of the words.

    Null and empty texts have no words and are kept.
    """
    decontaminated_df = decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _update_char_counts(decontaminated_df, col("n_hit") > 0)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning ``token_ids``, a token count and a round-trip check.

    Null and empty texts have no tokens.
    """
    vocabulary = bpe.read_vocabulary(default_tokenizer_path())
    return bpe.with_round_trip(docs, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded_text") == coalesce("text", lit(""))).alias("round_trips"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_tables = ScratchTables()
    for _, stage in PIPELINE_STAGES:
        docs = scratch_tables.advance(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame, is_modified: Column) -> DataFrame:
    char_count = when(is_modified, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", char_count).select(*DOCUMENT_COLUMNS)
