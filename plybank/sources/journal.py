"""A write-ahead journal for overwriting tables with rows derived from them without data loss.

Spark clears a directory before moving the new files in, so the new rows for all tables are first
staged in a *journal* next to the first table and published only once all staging is complete.
If a job is interrupted while publishing, `recover` replays the journal.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, substring_index

from plybank.session import run_concurrently, get_shuffle_partitions
from plybank.sources import files
from plybank.sources.table import Table

# Marker files for a journal and its staged tables.
_COMPLETE = "_COMPLETE"
_PUBLISHED = "_PUBLISHED"
_REPLACES_PARTITIONS = "_REPLACES_PARTITIONS"
_VACATED = "_VACATED"


@dataclass(frozen=True)
class Journal:
    """A staging area for pending table writes. Staging methods return the rows as written."""

    path: str

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage `df` as a full overwrite of a table."""
        staged = self._draft(table)
        staged.overwrite(df)
        return staged.read()

    def replace_partitions(
        self,
        table: Table,
        partitions: set[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Stage the result of applying `transform` to the given partitions, without rebalancing.

        Partitions with pending updates are also included, so that no update remains pending.
        """
        partitions = partitions | table.changed_partitions()
        staged = self._draft(table)
        staged.overwrite(transform(table.read_partitions(partitions)), rebalance=False)
        files.touch(table.spark, f"{staged.path}/{_REPLACES_PARTITIONS}")
        # Dynamic partition overwrite skips partitions with no rows, so record those now empty.
        if emptied_partitions := partitions - staged.partitions_of(staged.read()):
            for encoded_path in _encode_partition_paths(table, emptied_partitions):
                files.touch(table.spark, f"{staged.path}/{_VACATED}/{encoded_path}")
        return staged.read()

    def publish(self, tables: Sequence[Table]) -> None:
        """Copy the staged data to the target tables. This operation is idempotent."""
        run_concurrently(
            tables[0].spark, *(partial(self._publish, table) for table in tables)
        )

    def _publish(self, table: Table) -> None:
        spark, staged = table.spark, self._draft(table)
        if not staged.exists():
            return
        df = staged.read()
        if not files.exists(spark, f"{staged.path}/{_REPLACES_PARTITIONS}"):
            table.overwrite(df, rebalance=False)
            return
        # Copy each staged file in a single task, so no partition gets more files than were staged.
        with_file_path = df.withColumn("_file", col("_metadata.file_path"))
        table.replace_partitions(
            with_file_path.repartition(get_shuffle_partitions(spark), "_file")
        )
        empty_df = df.drop(*table.partition_by).limit(0)
        for encoded_path in files.children(spark, f"{staged.path}/{_VACATED}"):
            empty_df.write.mode("overwrite").parquet(
                f"{table.path}/{unquote(encoded_path)}"
            )
        table.forget_changes()

    def _draft(self, table: Table) -> Table:
        return replace(table, path=f"{self.path}/{table.path.rpartition('/')[2]}")


@contextmanager
def changing(*tables: Table) -> Iterator[Journal]:
    """Yield a journal, committing all staged writes on success and discarding them on error."""
    journal_dir = files.ManagedFolder(
        tables[0].spark, _get_journal_root(tables[0]), "write"
    )
    journal = Journal(journal_dir.path)
    try:
        yield journal
    except Exception:
        journal_dir.remove()
        raise
    files.touch(tables[0].spark, f"{journal_dir.path}/{_COMPLETE}")
    journal.publish(tables)
    journal_dir.remove_marker(_COMPLETE)
    journal_dir.remove()


def find_pending_journals(table: Table) -> list[Journal]:
    """Return a table's journals that are fully staged but not yet fully published."""
    spark = table.spark
    journal_root = _get_journal_root(table)
    journals = (
        Journal(f"{journal_root}/{name}")
        for name in files.children(spark, journal_root)
    )
    return [
        j for j in journals if files.children(spark, j.path, prefix="_") == [_COMPLETE]
    ]


def recover(*tables: Table) -> None:
    """Replay interrupted commits to these tables. Jobs call this before writing to any of them."""
    for journal in find_pending_journals(tables[0]):
        journal.publish(tables)
        files.touch(tables[0].spark, f"{journal.path}/{_PUBLISHED}")


def _get_journal_root(table: Table) -> str:
    return f"{table.path}.journal"


def _encode_partition_paths(table: Table, partitions: set[str]) -> list[str]:
    """Return table-relative partition paths, URL-encoded so that each is a single file name."""
    parent_dir = regexp_replace("_metadata.file_path", "/[^/]*$", "")
    relative_path = substring_index(parent_dir, "/", -len(table.partition_by))
    df = table.read_files().filter(table.partition_label().isin(list(partitions)))
    return [
        path.replace("/", "%2F")
        for (path,) in df.select(relative_path).distinct().collect()
    ]
