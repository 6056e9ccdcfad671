import json
import math
import os
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from plybank.operators.quality import KeyValidationError, require_valid_key
from plybank.operators.ranking import first_per_key
from plybank.sources import downloads, journal, scratch, upkeep
from plybank.sources.inputs import read_input
from plybank.sources.table import Table
from tests.support import (
    list_data_files,
    make_df,
    match_table_suffix,
    stopping_at,
    values,
)

ITEM_SCHEMA = "id int, shelf string, version int"
ITEM_ROWS = [
    (1, "007", 1),
    (2, "007", 1),
    (3, "a/b %", 1),
    (4, None, 1),
    (5, "calm", 1),
]


@pytest.fixture
def items(spark, warehouse):
    table = warehouse.table(
        "items", StructType.fromDDL(ITEM_SCHEMA), key=("id",), partition_by=("shelf",)
    )
    table.overwrite(make_df(spark, ITEM_SCHEMA, ITEM_ROWS))
    return table


def upsert(table, rows):
    def keep_latest(versions_df):
        return first_per_key(versions_df, ["id"], [desc("version")])

    upkeep.upsert(table, make_df(table.spark, ITEM_SCHEMA, rows), keep_latest)


def test_invalid_player_list_does_not_overwrite_stored_list(spark, tmp_path):
    csv_path = tmp_path / "players.csv"
    csv_path.write_text(
        "username,platform,person_id\nAnn,site_c,1\n# Cyd,site_c,\nBob,site_l,\n"
    )
    downloads.load_player_list(spark, str(csv_path), str(tmp_path))
    csv_path.write_text("username,platform,person_id\nAnn,site_x,1\n")
    with pytest.raises(ValueError, match="site_x"):
        downloads.load_player_list(spark, str(csv_path), str(tmp_path))

    stored_df = read_input(spark, str(tmp_path), "tracked_players")
    assert values(stored_df) == [("Ann", "site_c", 1), ("Bob", "site_l", None)]


def test_partition_values_keep_their_declared_type(items):
    assert values(items.read()) == ITEM_ROWS


def test_append_missing_is_idempotent(spark, items):
    batch_df = make_df(
        spark, ITEM_SCHEMA, [(1, "new", 2), (6, "new", 1), (None, "new", 1)]
    )
    items.append_missing(batch_df)
    items.append_missing(batch_df)
    assert values(items.read()) == [*ITEM_ROWS, (6, "new", 1), (None, "new", 1)]


def test_append_ignores_uncommitted_files_from_aborted_write(spark, items):
    stale_dir = (
        Path(items.path) / "_temporary/0/task_202101010000_0001_m_000000/shelf=lost"
    )
    stale_dir.mkdir(parents=True)
    (stale_dir / "part-00000.parquet").write_bytes(
        list_data_files(items)[0].read_bytes()
    )
    items.append(make_df(spark, ITEM_SCHEMA, [(6, "new", 1)]))
    assert values(items.read()) == [*ITEM_ROWS, (6, "new", 1)]


def list_all_parquet_files(table):
    return set(Path(table.path).parent.rglob("*.parquet"))


def test_upsert_writes_only_changed_rows_and_is_idempotent(items):
    before = list_all_parquet_files(items)
    batch = [(1, "007", 2), (2, "007", 0), (6, "calm", 1)]
    upsert(items, batch)
    after = list_all_parquet_files(items)
    assert values(items.read()) == [(1, "007", 2), *ITEM_ROWS[1:], (6, "calm", 1)]
    assert (
        before < after
        and sum(pq.read_metadata(f).num_rows for f in after - before) == 2
    )

    upsert(items, batch)
    assert list_all_parquet_files(items) == after


def test_upsert_merges_only_rows_with_existing_keys(spark, items):
    merged_ids = []

    def keep_latest(versions_df):
        merged_ids.extend(values(versions_df, "id"))
        return first_per_key(versions_df, ["id"], [desc("version")])

    new_rows = [(6, "calm", 1), (None, "calm", 1)]
    upkeep.upsert(
        items, make_df(spark, ITEM_SCHEMA, [(1, "007", 2), *new_rows]), keep_latest
    )
    assert merged_ids == [1, 1]
    assert values(items.read()) == [(1, "007", 2), *ITEM_ROWS[1:], *new_rows]


def test_pending_updates_are_compacted_at_threshold_even_if_partition_empties(
    items, monkeypatch
):
    monkeypatch.setattr(upkeep, "BATCHES_PER_COMPACTION", 2)
    (untouched_file,) = (
        path for path in list_data_files(items) if path.parent.name == "shelf=007"
    )
    upsert(items, [(3, "passing", 2), (4, "new", 2)])
    assert values(items.read_files()) == ITEM_ROWS
    upsert(items, [(3, "calm", 3)])

    assert values(items.read_files()) == [
        *ITEM_ROWS[:2],
        (3, "calm", 3),
        (4, "new", 2),
        ITEM_ROWS[4],
    ]
    assert untouched_file.exists() and not items.waiting_changes()
    assert not list(Path(f"{items.path}.journal").iterdir())


@pytest.mark.parametrize("stop_before", ["replace_partitions", "forget_changes"])
def test_recovery_completes_interrupted_compaction_exactly_once(
    spark, items, stop_before
):
    upsert(items, [(3, "calm", 2)])
    with stopping_at(Table, stop_before, match_table_suffix("bank/items")):
        upkeep.compact(items)
    journal.recover(items)
    assert values(items.read_files()) == [
        *ITEM_ROWS[:2],
        (3, "calm", 2),
        *ITEM_ROWS[3:],
    ]

    items.append(make_df(spark, ITEM_SCHEMA, [(6, "calm", 1)]))
    journal.recover(items)
    assert items.read().count() == len(ITEM_ROWS) + 1


def test_compaction_limits_file_count_of_large_partition_and_is_idempotent(
    spark, items
):
    for start_id in (100, 200, 300):
        items.append(
            make_df(spark, ITEM_SCHEMA, [(start_id + n, None, 1) for n in range(20)])
        )
    rows = values(items.read())
    upkeep.compact(items, rows_per_file=40)
    compacted_files = list_data_files(items)
    upkeep.compact(items, rows_per_file=40)

    *small, large = values(upkeep.count_files_per_partition(items), "rows", "files")
    assert small == [(1, 1), (1, 1), (2, 1)] and large in [(61, 1), (61, 2)]
    assert values(items.read()) == rows and list_data_files(items) == compacted_files


def test_recovery_completes_rewrite_interrupted_after_truncation(spark, items):
    with stopping_at(
        Table, "overwrite", match_table_suffix("bank/items")
    ), journal.changing(items) as txn:
        txn.replace(items, items.read().filter("id > 1"))
    items.overwrite(make_df(spark, ITEM_SCHEMA, []))
    journal.recover(items)
    assert values(items.read()) == ITEM_ROWS[1:]


def test_rewrite_failing_validation_leaves_table_unchanged(items):
    with pytest.raises(KeyValidationError), journal.changing(items) as txn:
        require_valid_key(txn.replace(items, items.read().union(items.read())), "id")
    journal.recover(items)
    assert values(items.read()) == ITEM_ROWS


def test_checkpointer_keeps_only_latest_checkpoint_on_disk(spark):
    state_df, checkpoint_files = spark.range(3), []
    with scratch.IterationCheckpointer() as checkpointer:
        for _ in range(3):
            state_df = checkpointer.advance(state_df.selectExpr("id * 2 AS id"))
            checkpoint_files.append(
                Path(state_df.inputFiles()[0].removeprefix("file://"))
            )
        assert values(state_df, "id") == [0, 8, 16]
        assert [file.exists() for file in checkpoint_files] == [False, False, True]
    assert not checkpoint_files[-1].exists()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.materialized(spark.range(3)) as df:
        assert values(df, "id") == [0, 1, 2]
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(checkpoint_dir)
    assert checkpoint_dir.exists() and not file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_spark)
