"""Maintain partitioned tables with upserts that scale with batch size and periodic compaction."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from plybank.operators.matching import (
    bitmap_prefilter,
    semi_join,
    anti_join_with_prefilter,
)
from plybank.session import run_concurrently, get_shuffle_partitions
from plybank.sources import journal
from plybank.sources.scratch import materialized
from plybank.sources.table import Table

log = logging.getLogger(__name__)

ROWS_PER_FILE = 500_000
BATCHES_PER_COMPACTION = 30


def upsert(
    table: Table, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Insert rows with new keys and record updates for existing rows that changed.

    No files are rewritten and a batch with no changes writes nothing, unless enough update
    batches are pending to trigger compaction. `df` must have one row per key and is scanned
    several times. `combine` merges the existing and incoming rows for a key into one. Rows with
    new keys skip the merge and comparison, so they are shuffled only for the write.
    """
    if not table.exists():
        table.append(df)
        return
    incoming_df = df.selectExpr(table.schema.names)
    with materialized(table.matching(incoming_df)) as existing_df:
        inserts_df = anti_join_with_prefilter(incoming_df, existing_df, table.key)
        matched_df = semi_join(
            bitmap_prefilter(incoming_df, existing_df, table.key),
            existing_df,
            table.key,
        )
        merged_df = combine(existing_df.unionByName(matched_df)).selectExpr(
            table.schema.names
        )
        with materialized(merged_df.subtract(existing_df)) as updates_df:
            no_updates, no_inserts = run_concurrently(
                table.spark, updates_df.isEmpty, inserts_df.isEmpty
            )
            if not no_updates:
                table.update(updates_df)
            if not no_inserts:
                table.append(inserts_df)
    if table.waiting_changes() >= BATCHES_PER_COMPACTION:
        compact(table)


def count_files_per_partition(table: Table) -> DataFrame:
    """Return the row count (`rows`) and file count (`files`) for each `partition` label."""
    label = table.partition_label().alias("partition")
    per_file_df = (
        table.read_files().groupBy(*table.partition_by, "_metadata.file_name").count()
    )
    return per_file_df.groupBy(label).agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite partitions that have too many files or pending updates.

    The new files are verified by checksum before the old files are removed.
    """
    target_files = ceil(col("rows") / rows_per_file).alias("needed")
    stats = (
        count_files_per_partition(table)
        .select("partition", "files", target_files)
        .collect()
    )
    fragmented = {row.partition for row in stats if row.files > row.needed}
    if not (partitions := fragmented | table.changed_partitions()):
        return
    multi_file_entries = [
        value
        for row in stats
        if row.needed > 1
        for value in (row.partition, row.needed)
    ]
    num_files = create_map(*map(lit, multi_file_entries)).cast("map<string, long>")[
        table.partition_label()
    ]

    def repartition_for_write(df: DataFrame) -> DataFrame:
        file_index = pmod(xxhash64(*df.columns), coalesce(num_files, lit(1)))
        return df.repartition(
            get_shuffle_partitions(table.spark), *table.partition_by, file_index
        )

    with journal.changing(table) as transaction:
        compacted_df = transaction.replace_partitions(
            table, partitions, repartition_for_write
        )
        if _compute_checksum(compacted_df) != _compute_checksum(
            table.read_partitions(partitions)
        ):
            raise RuntimeError(f"{table.path} has changed while it was being compacted")
    log.info("compacted %d partitions of %s", len(partitions), table.path)


def _compute_checksum(df: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(38)"))).first()
