"""URL allowlist and blocklist filtering by host and path prefix.

Testing every URL against every rule would require a cross join. Instead, each URL is expanded into
a few candidate lookup keys, each a host suffix followed by a directory prefix of the path. These
are equi-joined to the rules on a four-byte SHA-256 prefix, and matches are then verified against
the full digest. This scales to rule lists of any size.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    regexp_extract,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
)

from postlake.llm.batches import arrow_schema, to_arrow_table
from postlake.llm.columns import with_lookup_columns, quoted_column, let
from postlake.operators.combining import join_lookup
from postlake.sources.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame for :func:`apply_url_rules` from a short list of (verdict, host, path)."""
    return spark.createDataFrame(to_arrow_table(rules, arrow_schema(RULE_SCHEMA)))


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (null if none) and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the
    path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence; ties go to block rules, then to the longer host.

    Rules without a host are ignored, a null path is treated as empty, and a verdict other than
    ``allow`` or ``block`` raises ``ValueError``. All rows and columns are preserved, except that
    existing columns with the output names are replaced.
    """
    rule_index, metrics = _index_rules(rules, prefix_bytes)
    url = coalesce(quoted_column(url_column), lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    address = struct(host.alias("host"), path.alias("path"))

    lookup_keys = (
        df.select(address.alias("address"))
        .distinct()
        .withColumn(
            "suffix", explode(_host_suffixes(col("address.host"), metrics["labels"]))
        )
        .withColumn(
            "folder", explode(_path_prefixes(col("address.path"), metrics["depth"]))
        )
        .select(
            "address",
            "suffix",
            _short_hash("suffix", "folder", prefix_bytes).alias("prefix"),
        )
    )
    path_prefix = substr("address.path", lit(1), "path_length")
    best_matches = (
        join_lookup(lookup_keys, rule_index, "prefix")
        .filter(_host_path_digest("suffix", path_prefix) == col("digest"))
        .groupBy("address")
        .agg(F.max("precedence"))
    )
    return with_lookup_columns(
        df,
        address,
        best_matches,
        lambda best_match: {
            "host": host,
            "path": path,
            "rule": best_match["rule"],
            "verdict": coalesce(best_match["verdict"], lit(default)),
        },
    )


def _index_rules(rules: DataFrame, prefix_bytes: int) -> tuple[DataFrame, dict]:
    """Return the rules indexed by host and directory, and their maximum ``labels`` and ``depth``.

    The index is materialized so that Spark knows its size and broadcasts it only if it is small.
    """
    host = col("host")
    path = col("path")
    verdict = col("verdict")
    rule = concat(host, path)
    directory = regexp_extract(path, r"(?s)\A.*/", 0)
    precedence = struct(
        length(rule).alias("length"),
        (verdict == BLOCK).alias("blocks"),
        length(host).alias("host_length"),
        rule.alias("rule"),
        verdict,
    )
    rule_index, metrics = materialize_with_metrics(
        rules.select(
            verdict,
            _ascii_lower(host).alias("host"),
            coalesce(path, lit("")).alias("path"),
        )
        .filter(host != "")
        .distinct()
        .select(
            _short_hash(host, directory, prefix_bytes).alias("prefix"),
            _host_path_digest(host, path).alias("digest"),
            length(path).alias("path_length"),
            precedence.alias("precedence"),
            (_count_occurrences(host, ".") + 1).alias("labels"),
            _count_occurrences(path, "/").alias("depth"),
        ),
        labels=coalesce(F.max("labels"), lit(1)),
        depth=coalesce(F.max("depth"), lit(0)),
        unknown=count("*") - count_if(col("precedence.verdict").isin(ALLOW, BLOCK)),
    )
    if metrics["unknown"]:
        raise ValueError(f"{metrics['unknown']} rules say neither {ALLOW} nor {BLOCK}")
    return rule_index, metrics


def _host_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host suffixes (``org``, ``example.org``, ...) with up to ``max_labels`` labels."""

    def build_suffixes(labels: Column) -> Column:
        counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(counts, lambda n: array_join(F.slice(labels, -n, n), "."))

    return let(split(host, r"\."), build_suffixes)


def _path_prefixes(path: Column, max_depth: int) -> Column:
    """Return the directory prefixes (empty, ``/``, ``/en/``, ...) with up to ``max_depth`` slashes."""

    def build_prefixes(segments: Column) -> Column:
        counts = sequence(lit(0), size(segments) - 1)
        return transform(
            counts, lambda n: array_join(array_append(F.slice(segments, 1, n), ""), "/")
        )

    return let(split(path, "/", max_depth + 1), build_prefixes)


def _host_path_digest(host: Column | str, path: Column | str) -> Column:
    # "?" is a safe delimiter because it cannot appear in a URL's host or path.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _short_hash(host: Column | str, directory: Column | str, num_bytes: int) -> Column:
    return substring(_host_path_digest(host, directory), 1, num_bytes)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _count_occurrences(text: Column, character: str) -> Column:
    return length(text) - length(replace(text, lit(character)))
