"""A Parquet table with an explicit schema and support for idempotent writes.

The base directory is plain Parquet that any tool can read. Updates are stored in a change log at
`<path>.changes` until the next compaction and are merged on `read`. Only one job may write to a
table at a time. To rewrite a table with rows derived from it, see `plybank.sources.journal`.
"""

import secrets
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, to_json
from pyspark.sql.types import StructType

from plybank.operators.matching import (
    bitmap_prefilter,
    semi_join,
    anti_join_with_prefilter,
    anti_join,
)
from plybank.operators.ranking import first_per_key
from plybank.sources import files
from plybank.sources.schemas import INT, struct


@dataclass(frozen=True)
class Table:
    """A Parquet-backed table.

    `key` identifies a row. `sort_by` orders the rows within each file of a partitioned table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table with pending updates applied. A missing table is treated as empty."""
        if not self.waiting_changes():
            return self.read_files()
        changes_df = self._changes.read()
        latest_df = first_per_key(changes_df, self.key, [desc("change")]).drop("change")
        return anti_join_with_prefilter(
            self.read_files(), changes_df, self.key
        ).unionByName(latest_df)

    def read_files(self) -> DataFrame:
        """Read the base files without applying pending updates."""
        paths = [self.path] if self.exists() else []
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.selectExpr(self.schema.names) if self.partition_by else df

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels of the rows in `df`."""
        labels_df = (
            df.select(*self.partition_by).distinct().select(self.partition_label())
        )
        return {label for (label,) in labels_df.collect()}

    def partition_label(self) -> Column:
        """Return a JSON label identifying each row's partition, even for null partition values."""
        return to_json(F.struct(*self.partition_by))

    def read_partitions(self, labels: Collection[str]) -> DataFrame:
        """Read the current rows of the given partitions, pruning all other partitions."""
        return self.read().filter(self.partition_label().isin(list(labels)))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `df` (null-safe). Scans `df` twice."""
        existing_df = (
            self.read_files()
            .withColumn("change", lit(0))
            .unionByName(self._changes.read())
        )
        matched_df = semi_join(self._narrowed(existing_df, df), df, self.key)
        if self.waiting_changes():
            matched_df = first_per_key(matched_df, self.key, [desc("change")])
        return matched_df.drop("change")

    def missing(self, df: DataFrame, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the rows of `df` whose keys are not in the table (null-safe).

        Scans `df` twice unless `keys_df` provides a cheaper source of the same keys.
        """
        if not self.exists():
            return df
        existing_df = self._narrowed(
            self.read_files(), df if keys_df is None else keys_df
        )
        return anti_join(df, existing_df, self.key)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        # A unique attempt ID prevents this write from committing task files that a killed
        # write left in the table's temporary directory.
        attempt_option = (
            "mapreduce.job.application.attempt.id",
            secrets.randbelow(2**31),
        )
        self._writer(df, rebalance=True).option(*attempt_option).mode("append").parquet(
            self.path
        )

    def append_missing(self, df: DataFrame) -> None:
        """Append only rows with new keys, making the write idempotent."""
        self.append(self.missing(df))

    def update(self, df: DataFrame) -> None:
        """Update rows by key through the change log, without rewriting any files."""
        self._changes.append(df.withColumn("change", lit(self.waiting_changes() + 1)))

    def waiting_changes(self) -> int:
        """Return the number of update batches not yet compacted into the base files."""
        return len(files.children(self.spark, self._changes.path, prefix="change="))

    def changed_partitions(self) -> set[str]:
        """Return the source and destination partitions of rows with pending updates."""
        if not self.waiting_changes():
            return set()
        changes_df = self._changes.read().drop("change")
        replaced_df = semi_join(
            self._narrowed(self.read_files(), changes_df), changes_df, self.key
        )
        return self.partitions_of(replaced_df.unionByName(changes_df))

    def forget_changes(self) -> None:
        """Clear the change log once its updates have been applied to the base files."""
        if self.waiting_changes():
            empty_df = self.spark.read.schema(self._changes.schema).parquet()
            self._changes.overwrite(empty_df, rebalance=False)

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table with `df`, which must not depend on this table.

        Rebalancing produces a few well-sized files per partition and splits skewed partitions.
        """
        self.forget_changes()
        writer = self._writer(df, rebalance).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. The caller is responsible for repartitioning."""
        overwrite_mode = "dynamic" if self.exists() else "static"
        writer = self._writer(df, rebalance=False).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.mode("overwrite").parquet(self.path)

    @property
    def _changes(self) -> "Table":
        schema = struct(self.schema, change=INT)
        return Table(
            self.spark, f"{self.path}.changes", schema, partition_by=("change",)
        )

    def _narrowed(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Filter out most existing rows with no key match in `incoming_df` before any shuffle."""
        if self.partition_by and set(self.partition_by) <= set(self.key):
            existing_df = existing_df.filter(
                self.partition_label().isin(list(self.partitions_of(incoming_df)))
            )
        return bitmap_prefilter(existing_df, incoming_df, self.key)

    def _writer(self, df: DataFrame, rebalance: bool) -> DataFrameWriter:
        df = df.selectExpr(self.schema.names)
        if not self.partition_by:
            return df.write
        distributed_df = df.hint("rebalance", *self.partition_by) if rebalance else df
        sorted_df = distributed_df.sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )
        return sorted_df.write.partitionBy(*self.partition_by)
