"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postlake.sources.files import FileSystemClient, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, defaulting to one under the warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/postlake-work"
    ).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"


class ScratchTables:
    """Manages the intermediate tables of one run. An instance only deletes tables it wrote."""

    def __init__(self):
        self._written: dict[str, DataFrame] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Write rows to the shared folder and read them back.

        This truncates the lineage and survives executor loss. Unlike a checkpoint, a written
        table is columnar and has a known size, which Spark uses to decide whether to broadcast it.
        """
        spark = rows.sparkSession
        folder = new_scratch_path(spark, "step")
        rows.write.parquet(folder)
        self._written[folder] = spark.read.schema(rows.schema).parquet(
            escape_glob(folder)
        )
        return self._written[folder]

    def store_measuring(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`store`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.store(rows.observe(observation, *metric_columns)), observation.get

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete every table written by this instance except the given ones."""
        for folder, df in list(self._written.items()):
            if not any(df is retained_df for retained_df in retained_dfs):
                FileSystemClient(df.sparkSession, folder).remove_folder(folder)
                del self._written[folder]

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize rows, then delete all earlier tables written by this instance."""
        materialized_df = self.store(rows)
        self.keep_only(materialized_df)
        return materialized_df


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a single intermediate table; see :meth:`ScratchTables.store`."""
    return ScratchTables().store(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return ScratchTables().store_measuring(rows, **metrics)
