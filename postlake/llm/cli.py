"""The command line of the corpus operators. Each step writes Parquet that the next one can read."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlake.cli import add_session_options
from postlake.llm import bpe, decontamination, fingerprints, language, toxicity
from postlake.llm.derivatives import write_derivatives
from postlake.llm.extraction import extract_main_text
from postlake.llm.near_duplicates import drop_near_duplicates
from postlake.llm.pages import extract_html_pages
from postlake.llm.repeated_lines import remove_repeated_windows
from postlake.llm.tables import default_tokenizer_path
from postlake.llm.url_rules import ALLOW, apply_url_rules
from postlake.llm.warc import read_records
from postlake.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the step that the arguments name. It fails rather than overwrite an earlier result."""
    args = _build_parser().parse_args(arguments)
    rows = args.run(build_session(args.master, dict(args.conf)), args)
    if rows is not None:
        rows.write.parquet(args.output)


def derive(spark: SparkSession, args: Namespace) -> None:
    """turn the responses in web archives into archives of metadata and of plain text"""
    write_derivatives(read_records(spark, args.input), args.output)


def unpack(spark: SparkSession, args: Namespace) -> DataFrame:
    """take the HTML pages out of web archives"""
    return extract_html_pages(read_records(spark, args.input))


def filter_urls(spark: SparkSession, args: Namespace) -> DataFrame:
    """keep the rows whose url the rules allow"""
    judged = apply_url_rules(
        spark.read.parquet(args.input), spark.read.parquet(args.rules)
    )
    return judged.filter(col("verdict") == ALLOW)


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """replace each page's html by the text of its article"""
    return extract_main_text(spark.read.parquet(args.input)).drop("html")


def keep_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """keep the texts that are in a wanted language"""
    profiles = language.train_language_profiles(spark.read.parquet(args.examples))
    return language.filter_by_language(
        spark.read.parquet(args.input), profiles, args.language
    )


def dedup_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """cut out runs of three or more lines that came earlier in the corpus"""
    return remove_repeated_windows(
        spark.read.parquet(args.input), id_column=args.id_column
    )


def dedup_texts(spark: SparkSession, args: Namespace) -> DataFrame:
    """keep one of each class of exact and near copies"""
    return drop_near_duplicates(
        spark.read.parquet(args.input), id_column=args.id_column
    )


def score_toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """learn from the labelled texts, and add every text's toxicity and toxic spans"""
    documents, labels = map(spark.read.parquet, (args.input, args.labels))
    model = toxicity.train_tagger(documents, labels, id_column=args.id_column)
    return toxicity.score_toxicity(documents, model)


def decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """drop texts that benchmark items contaminate, and cut such passages out of the others"""
    return decontamination.decontaminate(
        *map(spark.read.parquet, (args.input, args.benchmark))
    )


def fingerprint(spark: SparkSession, args: Namespace) -> DataFrame:
    """add the fingerprint from which later changes to a text's paragraphs can be told"""
    sketch = fingerprints.fingerprint(col("text"))
    return spark.read.parquet(args.input).withColumn("fingerprint", sketch)


def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """replace each text by its token_ids"""
    ids = bpe.encode(col("text"), _vocabulary(args))
    return spark.read.parquet(args.input).withColumn("token_ids", ids).drop("text")


def decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """replace token_ids by their text"""
    text = bpe.decode(col("token_ids"), _vocabulary(args))
    return spark.read.parquet(args.input).withColumn("text", text).drop("token_ids")


def _vocabulary(args: Namespace) -> bpe.Vocabulary:
    return bpe.read_vocabulary(args.tokenizer or default_tokenizer_path())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="postlake.llm", description="Prepare a text corpus for training."
    )
    add_session_options(parser)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, **tables: str) -> ArgumentParser:
        sub = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument("--input", required=True, help="file or folder to read")
        sub.add_argument("--output", required=True, help="new folder for the result")
        for name, columns in tables.items():
            sub.add_argument(
                f"--{name}", required=True, help=f"Parquet table of {columns}"
            )
        return sub

    for step in (derive, unpack, extract, fingerprint):
        command(step)
    command(filter_urls, rules="verdict, host and path")
    command(decontaminate, benchmark="item_id and text")
    sub = command(keep_languages, examples="text and lang")
    sub.add_argument(
        "--language", action="append", help="by default all those of the examples"
    )
    scoring = command(score_toxicity, labels="ids and toxic")
    for sub in (command(dedup_lines), command(dedup_texts), scoring):
        sub.add_argument("--id-column", default="doc_id")
    for step in (encode, decode):
        command(step).add_argument(
            "--tokenizer", help="by default the one in TOKENIZER_DIR"
        )
    return parser
