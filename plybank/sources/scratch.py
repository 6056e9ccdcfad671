"""Intermediate results in the cluster's shared scratch folder, `spark.checkpoint.dir`.

A written table survives the loss of any executor, lets later steps read only the columns they
need, and tells the planner its true size, so that a join broadcasts it only if it is small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from plybank.sources.files import ManagedFolder


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plybank-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is removed when the Spark application exits."""
    folder = ManagedFolder(spark, get_scratch_root(spark), label)
    folder.remove_at_exit()
    return folder.path


def _written(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute `rows` once and truncate its lineage, keeping the files until application exit."""
    return _written(
        rows, create_scratch_folder(rows.sparkSession, "step"), partition_by
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_scratch_root(spark), "step")
    spark.sparkContext.addJobTag(folder.name)
    try:
        yield _written(rows, folder.path)
    finally:
        # A stage discarded by adaptive query execution may still be reading the directory.
        spark.sparkContext.removeJobTag(folder.name)
        spark.sparkContext.cancelJobsWithTag(folder.name)
        folder.remove()


class IterationCheckpointer(ExitStack):
    """Checkpoint the state of an iterative computation, retaining only the latest checkpoint.

    The final checkpoint is deleted when the context exits.
    """

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows`, then delete the previous checkpoint, which `rows` may depend on."""
        with self.pop_all():
            return self.enter_context(materialized(rows))
