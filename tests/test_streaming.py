"""Streaming jobs handle late and duplicate rows, and restart without data loss or duplication."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from plybank.plans.star import read_denormalized_games
from plybank.sources import files
from plybank.sources.table import Table
from plybank.streaming import archives, loading, monitors, tallies
from plybank.streaming.live_table import LiveTable
from plybank.streaming.runner import Inbox, replay_staging
from tests.support import (
    make_archived_game,
    make_feed_game,
    make_landing_c_row,
    make_df,
    match_table_suffix,
    june_datetime,
    make_landing_l_row,
    staged,
    stopping_at,
    values,
    write_data_folder,
)

NOON = "2020-05-05 12:00:00"
YEARS_AGO = "2017-01-01 08:00:00"


@pytest.fixture
def deliver(spark, tmp_path):
    def add_rows(**tables):
        return Inbox(spark, write_data_folder(tmp_path / "inbox", tables))

    return add_rows


def delete_first_commit(warehouse, stream_name):
    """Delete the first checkpoint commit so Spark treats that batch as unfinished and reruns it."""
    for commit_file in Path(
        warehouse.root, "progress/streams", stream_name, "commits"
    ).glob("*0*"):
        commit_file.unlink()


def test_live_table_merge_is_idempotent_across_snapshots_and_failures(spark, warehouse):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = warehouse.table("totals", StructType.fromDDL("key string, n bigint"))
    totals = LiveTable(table, sum_by_key, max_changes=2)
    batch_df = make_df(spark, "key string, n bigint", [("a", 1), ("a", 1)])
    for batch_id in range(7):
        with stopping_at(files, "touch"):
            totals.merge(batch_df, batch_id)
        assert sum(values(totals.read(), "n")) == 2 * batch_id
        totals.merge(batch_df, batch_id)
        totals.merge(batch_df, batch_id)
    assert values(totals.read()) == [("a", 14)]
    assert len(list(Path(table.path).iterdir())) == 4


def test_replay_delivers_all_rows_in_arrival_order(spark, tmp_path):
    rows = [staged(loaded_at=june_datetime(day)) for day in (6, 1, 4, 2, 5, 3)]
    days_seen = []

    def record_load_days(source, _warehouse):
        delivered_df = spark.read.parquet(f"{source.data_dir}/staged_l.parquet")
        days_seen.append(
            [loaded_at.day for loaded_at in values(delivered_df, "loaded_at")]
        )

    replay_staging(
        spark, write_data_folder(tmp_path, {"staged_l": rows}), record_load_days
    )
    assert days_seen == [[1, 2], [1, 2, 3, 4], [1, 2, 3, 4, 5, 6]]


@pytest.mark.parametrize("stop_before", [(LiveTable, "merge"), (Table, "append")])
def test_opening_counts_deduplicate_by_game_and_opening(
    warehouse, deliver, stop_before
):
    tallies.keep_opening_counts(deliver(staged_l=[staged(end=NOON)]), warehouse)
    later_rows = [
        staged(end=NOON),
        staged(end=NOON, opening=None),
        staged(end=YEARS_AGO),
    ]
    with stopping_at(*stop_before):
        tallies.keep_opening_counts(deliver(staged_l=later_rows), warehouse)
    tallies.keep_opening_counts(deliver(staged_l=later_rows), warehouse)

    counts_df = tallies.opening_counts(warehouse).read()
    assert values(counts_df, "opening", "game_count") == [("Open Game", 2), (None, 1)]


def test_late_game_updates_daily_activity(warehouse, deliver):
    tallies.keep_daily_activity(
        deliver(staged_l=[staged(end=YEARS_AGO), staged()]), warehouse
    )
    late_rows = [
        staged(end=YEARS_AGO),
        staged("ann", "cyd", end=YEARS_AGO, loaded_at=june_datetime(9)),
    ]
    source = deliver(staged_l=late_rows)
    with stopping_at(Table, "append"):
        tallies.keep_daily_activity(source, warehouse)
    tallies.keep_daily_activity(source, warehouse)

    activity_df = tallies.daily_activity(warehouse).read()
    assert values(activity_df, "games", "players", "last_loaded_at") == [
        (1, 2, june_datetime(1)),
        (2, 3, june_datetime(9)),
    ]


def test_late_game_updates_rating_range_but_not_current_rating(warehouse, deliver):
    for row in (staged(end=NOON), staged(black=None, end=YEARS_AGO, white_rating=1900)):
        tallies.keep_player_ratings(deliver(staged_l=[row]), warehouse)
    ann_df = tallies.player_ratings(warehouse).read().filter("username = 'ann'")
    assert values(ann_df, "current_rating", "peak_rating", "lowest_rating") == [
        (1500, 1900, 1500)
    ]


def test_dimension_values_are_deduplicated(warehouse, deliver):
    source = deliver(staged_l=[staged(opening=None), staged(None, "keyless")])
    with stopping_at(Table, "append", match_table_suffix("star/player")):
        loading.keep_dimensions(source, warehouse)
    loading.keep_dimensions(deliver(staged_l=[staged("cyd", opening=None)]), warehouse)

    assert values(warehouse.dimension("player").read(), "username") == [
        "ann",
        "bob",
        "cyd",
    ]
    assert values(warehouse.dimension("opening").read()) == [(None, None)]


def test_feed_load_keeps_first_record_per_game(warehouse, deliver):
    loading.load_feed_into_star(
        deliver(landing_l=[make_landing_l_row(make_feed_game("g"))]), warehouse
    )
    payloads = [
        make_feed_game("g", winner="black"),
        make_feed_game("old", "Cyd", end=YEARS_AGO),
    ]
    source = deliver(
        landing_l=[
            make_landing_l_row(payload)
            for payload in (*payloads, make_feed_game("guest", None), "")
        ]
    )
    with stopping_at(Table, "append", match_table_suffix("star/games")):
        loading.load_feed_into_star(source, warehouse)
    loading.load_feed_into_star(source, warehouse)

    games_df = read_denormalized_games(warehouse)
    assert values(games_df, "white_username", "winner") == [
        ("Ann", "white"),
        ("Cyd", "white"),
    ]
    assert (
        warehouse.keyless.read().count()
        == warehouse.rejects("site_l").read().count()
        == 1
    )


def test_late_older_archive_inserts_games_without_updating_existing(warehouse, deliver):
    newer_archive = make_landing_c_row(
        [make_archived_game("a"), make_archived_game("a", time_class="rapid")],
        at=june_datetime(5),
    )
    archives.keep_archived_games(deliver(landing_c=[newer_archive]), warehouse)
    source = deliver(
        landing_c=[
            make_landing_c_row([make_archived_game("a"), make_archived_game("b")]),
            make_landing_c_row(None),
        ]
    )
    with stopping_at(LiveTable, "merge"):
        archives.keep_archived_games(source, warehouse)
    archives.keep_archived_games(source, warehouse)

    games_df = archives.archived_games(warehouse).read()
    assert values(games_df, "url", "time_class") == [("a", "rapid"), ("b", "blitz")]
    assert warehouse.rejects("site_c").read().count() == 1


def test_feed_health_aggregates_hourly_window_across_batches(warehouse, deliver):
    on_time, late = (
        make_feed_game("g", end=f"2021-05-30 {end_time}")
        for end_time in ("06:00:00", "05:59:59")
    )
    monitors.watch_feed_health(
        deliver(landing_l=[make_landing_l_row(on_time), make_landing_l_row(late)]),
        warehouse,
    )
    delete_first_commit(warehouse, "feed_health")
    source = deliver(
        landing_l=[
            make_landing_l_row(None),
            make_landing_l_row(late, at=june_datetime(1, 7)),
        ]
    )
    with stopping_at(Table, "overwrite"):
        monitors.watch_feed_health(source, warehouse)
    monitors.watch_feed_health(source, warehouse)

    assert values(monitors.hourly_feed_health(warehouse).read()) == [
        (june_datetime(1, 6), 3, 2, 1, 1, True),
        (june_datetime(1, 7), 1, 1, 0, 1, False),
    ]


def test_feed_health_counts_record_arriving_weeks_late(warehouse, deliver):
    for day in (20, 21, 1):
        monitors.watch_feed_health(
            deliver(landing_l=[make_landing_l_row(None, at=june_datetime(day))]),
            warehouse,
        )
    health_df = monitors.hourly_feed_health(warehouse).read()
    assert values(health_df, "hour_start", "received") == [
        (june_datetime(day), 1) for day in (1, 20, 21)
    ]


def test_mirror_copies_join_across_batches_within_one_week(warehouse, deliver):
    def make_mirror_copy(player, day, winner="white"):
        player_ids = {"players_white_user_id": "ann", "players_black_user_id": "bob"}
        return player_ids | {
            "id": "g",
            "player": player,
            "fetched_at": june_datetime(day),
            "winner": winner,
        }

    monitors.match_mirror_copies(
        deliver(raw_l=[make_mirror_copy("ann", 1), make_mirror_copy("bob", 2)]),
        warehouse,
    )
    source = deliver(
        raw_l=[
            make_mirror_copy("bob", 2, winner=None),
            make_mirror_copy("bob", 8),
            make_mirror_copy("bob", 9),
        ]
    )
    with stopping_at(LiveTable, "merge"):
        monitors.match_mirror_copies(source, warehouse)
    monitors.match_mirror_copies(source, warehouse)

    pairs_df = monitors.mirror_pairs(warehouse).read()
    assert values(pairs_df, "black_fetched_at", "agrees") == [
        (june_datetime(2), False),
        (june_datetime(8), True),
    ]
