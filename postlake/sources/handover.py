"""Publish files to a watched directory, atomically per file and exactly once per batch."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import concat_ws, regexp_replace, substring_index

from postlake.sources.files import FileSystemClient, escape_glob

_URI_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)
# Map Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hand_over(
    spark: SparkSession,
    target_dir: str,
    batch_id: str,
    write: Callable[[str], None],
    renaming: tuple,
) -> None:
    """Call ``write`` on a staging directory, then move the files to ``target_dir`` on executors.

    ``renaming`` is a regex (pattern, replacement) pair that maps relative staging paths to target
    paths. Retries are idempotent: reusing a ``batch_id`` only completes the remaining moves.
    """
    fs, staging_path = FileSystemClient(spark, target_dir), f"/_deliveries/{batch_id}"
    marker_path = f"{target_dir}{staging_path}/written"
    if not fs.exists(marker_path):
        attempt_id = uuid4().hex
        write(f"{target_dir}{staging_path}/{attempt_id}")
        fs.create_text(marker_path, attempt_id)
    staging_path += f"/{fs.read_text(marker_path)}/"

    reader = spark.read.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    root, relative_path = (
        substring_index("path", staging_path, side) for side in (1, -1)
    )
    target = concat_ws("/", root, regexp_replace(relative_path, *renaming))
    staged_files = reader.format("binaryFile").load(
        escape_glob(target_dir + staging_path)
    )
    staged_files.select("path", target).foreachPartition(_move_files)


def _move_files(moves: Iterable[tuple[str, str]]) -> None:
    fs = None
    for source, target in moves:
        scheme, authority, _ = _URI_PATTERN.fullmatch(source).groups("")
        if fs is None:
            fs, root = FileSystem.from_uri(
                f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
            )
        source_path, target_path = (
            root.rstrip("/") + _URI_PATTERN.fullmatch(uri)[3]
            for uri in (source, target)
        )
        fs.create_dir(target_path.rpartition("/")[0])
        try:
            fs.move(source_path, target_path)
        except OSError:
            # File names are unique, so an existing target was already moved by another attempt.
            if fs.get_file_info(target_path).type != FileType.File:
                raise
