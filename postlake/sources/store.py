"""Atomic publishing of Parquet tables: readers see all of a run's changes or none of them.

A run writes its tables to new folders and then creates one small manifest that lists the folders
of every table. Readers use the latest manifest, so an interrupted run leaves the published tables
intact, multiple tables are committed together, and no file is ever overwritten or deleted::

    <folder>/_manifests/000000000007.json
    <folder>/<table>/<part>/*.parquet
"""

from __future__ import annotations

import itertools
import json
from bisect import bisect_left
from collections.abc import Callable, Container, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake.sources.files import FileSystemClient, escape_glob

# Reduces rows to one per key, such as a sum or the latest version. It must give the same result
# regardless of how its input was split and partially merged beforehand.
MergeFunction = Callable[[DataFrame], DataFrame]

PARTS_PER_COMPACTION = 8


def unchanged(rows: DataFrame) -> DataFrame:
    """Return rows as is; the identity merge function for append-only tables."""
    return rows


class TableStore:
    """The latest published snapshot of a folder's tables, plus this instance's pending changes.

    Different tables may be modified from different threads. If another writer has published first,
    :meth:`publish` raises ``FileExistsError``. On HDFS and on file systems with hard links this
    holds even for simultaneous commits; on an object store, use a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystemClient(spark, folder)
        self.version = self._newest_version()
        manifest_json = (
            self._files.read_text(self._manifest(self.version))
            if self.version
            else "{}"
        )
        self.progress: dict = json.loads(manifest_json).get("progress", {})
        self._tables: dict[str, dict] = json.loads(manifest_json).get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the folders that make up a table."""
        return [self._path(part) for part in self._tables[name]["parts"]]

    def read(
        self,
        name: str,
        merge_fn: MergeFunction | None = None,
        folders: Container[str] | None = None,
    ) -> DataFrame:
        """Read a table or some of its folders. ``merge_fn`` resolves upserts to one row per key."""
        if name not in self:
            raise KeyError(f"no table {name} has been published under {self.folder}")
        table = self._tables[name]
        parts = [
            part
            for part in table["parts"]
            if folders is None or self._path(part) in folders
        ]
        rows = self._scan(table, parts)
        return merge_fn(rows) if merge_fn and len(parts) > 1 else rows

    def newest_part(self, name: str) -> tuple[str, DataFrame]:
        """Return the unique name and the rows of a table's most recently added part."""
        table = self._tables[name]
        part = table["parts"][-1]
        return part["path"].rpartition("/")[2], self._scan(table, [part])

    def declare(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        metadata = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
        self._tables[name] = {**metadata, "format": file_format, "parts": []}

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's contents with the given rows and read them back."""
        self.declare(name, rows.schema, partition_by)
        return self.append(name, rows)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows that have the table's columns, and read back only the appended rows."""
        if name not in self:
            self.declare(name, rows.schema)
        table = self._tables[name]
        table["parts"].append(self._write(name, table, rows))
        return self._scan(table, table["parts"][-1:])

    def rewrite(
        self,
        name: str,
        transform_fn: MergeFunction,
        folders: Container[str] | None = None,
    ) -> DataFrame:
        """Rewrite a table or some of its folders with ``transform_fn``; read back the new rows."""
        written_df = self.append(name, transform_fn(self.read(name, folders=folders)))
        *old_parts, new_part = self._tables[name]["parts"]
        retained_parts = [
            part
            for part in old_parts
            if folders is not None and self._path(part) not in folders
        ]
        self._tables[name]["parts"] = [*retained_parts, new_part]
        return written_df

    def merge(
        self,
        name: str,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        sort_by: str | None = None,
    ) -> DataFrame:
        """Upsert rows at a cost that scales with the size of the update, not of the table.

        ``updates_df`` must already be reduced by ``merge_fn``. It is appended, and :meth:`read`
        merges it with the existing rows (merge-on-read). Sorting files by a key lets scans that
        filter on that key skip most pages.
        """
        sort_fn = (
            (lambda rows: rows.sortWithinPartitions(sort_by)) if sort_by else unchanged
        )
        written_df = self.append(name, sort_fn(updates_df))
        self.consolidate(name, lambda rows: sort_fn(merge_fn(rows)))
        return written_df

    def consolidate(self, name: str, merge_fn: MergeFunction = unchanged) -> None:
        """Compact same-generation parts into one next-generation part whenever enough accumulate.

        This keeps the part count low, and each row is rewritten a logarithmic number of times.
        """
        tail = slice(-PARTS_PER_COMPACTION, None)
        for generation in itertools.count():
            generations = [
                part["generation"] for part in self._tables[name]["parts"][tail]
            ]
            if generations != [generation] * PARTS_PER_COMPACTION:
                return
            self.rewrite(name, merge_fn, self.folders(name)[tail])
            self._tables[name]["parts"][-1]["generation"] = generation + 1

    def publish(self, **progress: object) -> None:
        """Atomically commit all pending changes and record the writer's progress."""
        self.progress = {**self.progress, **progress}
        manifest = {"progress": self.progress, "tables": self._tables}
        self._files.create_text(self._manifest(self.version + 1), json.dumps(manifest))
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List folders from old versions and aborted runs, for cleanup while no job is running."""
        referenced_paths = tuple(
            part["path"] for table in self._tables.values() for part in table["parts"]
        )
        existing_paths = self._files.matching(self.folder, "*/part-" + "[0-9a-f]" * 32)
        return [path for path in existing_paths if not path.endswith(referenced_paths)]

    def _path(self, part: dict) -> str:
        return f"{self.folder}/{part['path']}"

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every manifest.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest(version))

        upper_bound = next(filter(is_missing, (1 << bit for bit in itertools.count())))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _write(self, name: str, table: dict, rows: DataFrame) -> dict:
        part = {"path": f"{name}/part-{uuid4().hex}", "generation": 0}
        writer = rows.select(*StructType.fromJson(table["schema"]).fieldNames()).write
        writer = writer.format(table.get("format", "parquet"))
        writer.save(self._path(part), partitionBy=table["partition_by"] or None)
        return part

    def _scan(self, table: dict, parts: Sequence[dict]) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        reader = self.spark.read.schema(schema).format(table.get("format", "parquet"))
        paths = [escape_glob(self._path(part)) for part in parts]
        if not (table["partition_by"] and paths):
            return reader.load(paths)
        return reduce(DataFrame.union, map(reader.load, paths)).select(
            *schema.fieldNames()
        )


def publish_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace and publish one table under a folder, and read it back."""
    store = TableStore(rows.sparkSession, folder)
    written_df = store.replace(name, rows, partition_by)
    store.publish()
    return written_df
