"""Run streaming queries on available data and replay historical data through streaming jobs."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from plybank.functions.times import epoch_seconds
from plybank.operators.arrivals import load_conditions
from plybank.operators.columns import union_all
from plybank.operators.games import union_staging_tables
from plybank.session import run_concurrently
from plybank.sources.inputs import STAGING_TABLES, get_input_path, read_input
from plybank.sources.scratch import create_scratch_folder
from plybank.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inbox:
    """A streaming file source over a data directory with one append-only subdirectory per table.

    A backlog is processed oldest file first in batches of `max_batch_bytes`, limiting the work
    lost on failure. With `None`, all pending files are processed in a single batch.
    """

    spark: SparkSession
    data_dir: str
    max_batch_bytes: int | None = 256 * 2**30

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream using its declared schema."""
        reader = self.spark.readStream
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return read_input(self.spark, self.data_dir, name, reader)

    def copies(self) -> DataFrame:
        """Union both staging tables into a single stream of game records, including duplicates."""
        return union_staging_tables(*map(self.stream, STAGING_TABLES.values()))


StreamingJob = Callable[[Inbox, Warehouse], None]


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, name: str
) -> None:
    """Process all available data, resuming from the checkpoint `name`. Raises if the query fails."""
    checkpoint_path = f"{warehouse.root}/progress/streams/{name}"
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(
    spark: SparkSession,
    data_dir: str,
    job: StreamingJob,
    tables: Collection[str],
    arrival_col: str = "fetched_at",
    unused: Sequence[str] = (),
    num_batches: int = 3,
) -> Warehouse:
    """Replay stored tables through a job in `arrival_col` order and return its warehouse.

    Rows are split into batches and passed through unchanged, except that the `unused` columns
    are dropped. The job is restarted for each batch to simulate scheduled daily runs, so it
    must resume from its checkpoint.
    """
    warehouse = Warehouse.at(spark)
    inbox = Inbox(spark, create_scratch_folder(spark, "inbox"), max_batch_bytes=None)
    source_dfs = {
        name: read_input(spark, data_dir, name).drop(*unused) for name in tables
    }
    arrivals_df = union_all(df.select(arrival_col) for df in source_dfs.values())
    for batch_filter in load_conditions(
        arrivals_df, epoch_seconds(col(arrival_col)), num_batches
    ):
        writes = (
            partial(
                df.filter(batch_filter).write.parquet,
                get_input_path(inbox.data_dir, name),
                mode="append",
            )
            for name, df in source_dfs.items()
        )
        run_concurrently(spark, *writes)
        job(inbox, warehouse)
    return warehouse


def replay_staging(spark: SparkSession, data_dir: str, job: StreamingJob) -> Warehouse:
    """Replay both staging tables through a job in load order, dropping the `moves` column."""
    return replay(
        spark, data_dir, job, STAGING_TABLES.values(), "loaded_at", unused=["moves"]
    )
