"""Queries that run the corpus operators with default settings on a dataset's full tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from postlake.llm import bpe
from postlake.llm.decontamination import find_overlaps
from postlake.llm.extraction import extract_main_text
from postlake.llm.language import identify_languages, train_language_profiles
from postlake.llm.near_duplicates import cluster_near_duplicates
from postlake.llm.repeated_lines import remove_repeated_windows
from postlake.llm.tables import default_tokenizer_path, read_corpus_table
from postlake.llm.toxicity import score_toxicity, train_tagger
from postlake.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table

# Each rule is (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
TOXICITY_THRESHOLD = 0.7


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to exact and near-duplicate clusters, each identified by its smallest id."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents).select("doc_id", "class_id", "class_size")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and boilerplate."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", _character_count())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that appeared earlier in the corpus from each document."""
    documents = remove_repeated_windows(read_corpus_table(spark, data_dir, "documents"))
    return documents.select("doc_id", "text", _character_count(), "n_removed_lines")


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Iterable[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, rules)).drop("url")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.read_vocabulary(tokenizer_path or default_tokenizer_path())
    documents = read_corpus_table(spark, data_dir, "documents")
    token_ids = col("token_ids")
    return bpe.with_round_trip(documents, vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = train_tagger(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document shares with benchmark items and flag contamination."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        documents, train_language_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _character_count() -> Column:
    return length("text").cast("bigint").alias("n_chars")
