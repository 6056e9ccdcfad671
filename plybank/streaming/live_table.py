"""A keyed merge-on-read table that applies each micro-batch exactly once.

Rewriting a large table for every batch is too expensive, so each batch is stored as a small delta
that readers merge with the latest snapshot. Deltas are periodically compacted into a new snapshot.
A part (snapshot or delta) is committed once its batch marker is written. Writes reuse a fixed set
of directories but never overwrite an active part, so the table stays consistent if a job fails.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from plybank.sources import files
from plybank.sources.table import Table

_BATCH_MARKER_PREFIX = "_BATCH_"
_SNAPSHOT_DIRS = ("snapshot-a", "snapshot-b")


@dataclass(frozen=True)
class LiveTable:
    """A streaming upsert target. `combine` must reduce rows to one per key, regardless of order.

    At most `max_changes` deltas accumulate before compaction; with 0, each batch writes a snapshot.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    max_changes: int = 15

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self._current_parts()
        df = self._rows_of(parts)
        return self.combine(df).selectExpr(df.columns) if len(parts) > 1 else df

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, skipping it if it has already been committed."""
        parts = self._current_parts()
        if batch_id <= max(parts.values(), default=-1):
            return
        df = df.selectExpr(self.table.schema.names)
        num_deltas = len(parts.keys() - _SNAPSHOT_DIRS)
        if num_deltas < self.max_changes:
            folder = f"changes-{num_deltas}"
        else:
            folder = next(name for name in _SNAPSHOT_DIRS if name not in parts)
            df = self._rows_of(parts).unionByName(df)
        part = replace(self.table, path=f"{self.table.path}/{folder}")
        part.overwrite(self.combine(df))
        files.touch(part.spark, f"{part.path}/{_BATCH_MARKER_PREFIX}{batch_id}")

    def _current_parts(self) -> dict[str, int]:
        """Map directory names to batch IDs for the latest snapshot and subsequent deltas."""
        spark, path = self.table.spark, self.table.path
        batch_ids = {
            folder: int(name.removeprefix(_BATCH_MARKER_PREFIX))
            for folder in files.children(spark, path)
            for name in files.children(
                spark, f"{path}/{folder}", prefix=_BATCH_MARKER_PREFIX
            )
        }
        snapshot_id = max(
            (batch_ids[name] for name in _SNAPSHOT_DIRS if name in batch_ids),
            default=-1,
        )
        return {
            folder: batch_id
            for folder, batch_id in batch_ids.items()
            if batch_id >= snapshot_id
        }

    def _rows_of(self, parts: dict[str, int]) -> DataFrame:
        paths = (f"{self.table.path}/{folder}" for folder in parts)
        return self.table.spark.read.schema(self.table.schema).parquet(*paths)
