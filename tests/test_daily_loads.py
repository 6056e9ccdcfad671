"""Tests for daily loads from downloads to the star schema, change export, bank merges and pruning."""

from hashlib import sha1

import pyarrow.parquet as pq
import pytest
from plybank.plans.changes import export_changes, get_change_log_table
from plybank.players.profiles import current_profiles, merge_snapshots
from plybank.sources.table import Table
from tests.support import (
    make_staged_games_df,
    list_data_files,
    make_df,
    match_table_suffix,
    june_datetime,
    staged,
    stopping_at,
    values,
)

NOON = "2020-05-05 12:00:00"


def test_exports_only_net_daily_changes(spark, warehouse):
    def make_version(day, winner, hour=6):
        return staged(end=NOON, winner=winner, loaded_at=june_datetime(day, hour))

    initial_rows = [
        make_version(1, "white"),
        make_version(2, "black"),
        make_version(2, "white", hour=9),
        make_version(3, None),
    ]
    change_log = get_change_log_table(warehouse)
    export_changes(make_staged_games_df(spark, initial_rows), warehouse)
    initial_files = list_data_files(change_log)
    export_changes(
        make_staged_games_df(
            spark, [*initial_rows[1:], make_version(4, None), make_version(5, "white")]
        ),
        warehouse,
    )

    assert values(
        change_log.read(), "version_number", "load_date", "change_type", "winner"
    ) == [
        (1, june_datetime(1).date(), "insert", "white"),
        (2, june_datetime(3).date(), "update", None),
        (3, june_datetime(5).date(), "update", "white"),
    ]
    assert list_data_files(change_log)[:-1] == initial_files
    assert "load_date" in pq.read_schema(initial_files[0]).names


@pytest.mark.parametrize("stop_before", ["update", "append"])
def test_interrupted_profile_merge_can_be_retried(spark, warehouse, stop_before):
    def make_snapshots_df(*rows):
        snapshots = [
            (row_id, "site_l", name, june_datetime(day), title)
            for row_id, name, day, title in rows
        ]
        return make_df(spark, "player_profiles", snapshots)

    merge_snapshots(
        make_snapshots_df((1, "Ann", 5, "FM"), (2, "bob", 5, "IM")), warehouse
    )
    initial_files = list_data_files(current_profiles(warehouse))
    updates_df = make_snapshots_df(
        (3, "ann", 6, None), (4, "bob", 1, "CM"), (5, "cyd", 6, "GM")
    )
    with stopping_at(Table, stop_before, match_table_suffix("current_profiles")):
        merge_snapshots(updates_df, warehouse)
    merge_snapshots(updates_df, warehouse)

    assert values(
        current_profiles(warehouse).read(), "account", "title", "first_observed_at"
    ) == [
        ("ann", None, june_datetime(5)),
        ("bob", "IM", june_datetime(1)),
        ("cyd", "GM", june_datetime(6)),
    ]
    assert all(file.exists() for file in initial_files)
