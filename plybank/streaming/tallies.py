"""Streaming aggregates over the staging tables: opening counts, daily activity and ratings.

A duplicate game record can arrive arbitrarily late, so exact distinct counts must retain every key
indefinitely. Seen keys are stored in a narrow Parquet table (`ledger`) rather than in streaming
state on the executors. Each batch scans only the month partitions in which its games were played.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, to_date, trunc
from pyspark.sql.types import DataType

from plybank.functions.keys import has_game_key
from plybank.operators.columns import union_all
from plybank.operators.games import explode_sides
from plybank.sources import journal
from plybank.sources.schemas import DATE, INT, LONG, TEXT, TIMESTAMP_NTZ, struct
from plybank.sources.scratch import materialized
from plybank.sources.table import Table
from plybank.sources.upkeep import BATCHES_PER_COMPACTION, compact
from plybank.sources.warehouse import Warehouse
from plybank.streaming.live_table import LiveTable
from plybank.streaming.runner import Inbox, run_available_now, replay_staging

_KEYS_PER_FILE = 5_000_000


def _get_seen_keys_table(warehouse: Warehouse, name: str, **columns: DataType) -> Table:
    schema = struct(month=DATE, **columns)
    table_options = {"key": tuple(schema.names), "partition_by": ("month",)}
    return warehouse.table(f"live/ledgers/{name}", schema, **table_options)


@contextmanager
def _track_new_keys(
    sightings: DataFrame, ledger: Table, batch_id: int
) -> Iterator[DataFrame]:
    """Yield the distinct keys in `sightings` that are not yet in `ledger`.

    Keys are appended only after the block succeeds, so a retried batch still treats them as new.
    """
    journal.recover(ledger)
    with materialized(sightings.select(*ledger.key).distinct()) as batch_keys:
        with materialized(ledger.missing(batch_keys)) as new_keys:
            yield new_keys
            ledger.append(new_keys)
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        compact(ledger, _KEYS_PER_FILE)


def _read_keyed_staging_rows(inbox: Inbox) -> DataFrame:
    """Read staging rows that have a complete game key (`game_end_time`, `pairing`)."""
    staging_df = inbox.copies().filter(has_game_key())
    pairing = concat("white_username", "black_username")
    month = trunc(to_date("game_end_time"), "month")
    return staging_df.withColumns({"pairing": pairing, "month": month})


def opening_counts(warehouse: Warehouse) -> LiveTable:
    """Return the live table of distinct game counts and last played times per opening."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("opening").agg(
            F.sum("game_count").alias("game_count"),
            F.max("last_played").alias("last_played"),
        )

    schema = struct(opening=TEXT, game_count=LONG, last_played=TIMESTAMP_NTZ)
    return LiveTable(
        warehouse.table("live/opening_counts", schema), aggregate, max_changes=0
    )


def keep_opening_counts(inbox: Inbox, warehouse: Warehouse) -> None:
    """Update opening counts, counting each game once per distinct opening in its records."""
    ledger = _get_seen_keys_table(
        warehouse, "openings", game_end_time=TIMESTAMP_NTZ, pairing=TEXT, opening=TEXT
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _track_new_keys(batch_df, ledger, batch_id) as new_keys:
            increments = new_keys.selectExpr(
                "opening", "1L AS game_count", "game_end_time AS last_played"
            )
            opening_counts(warehouse).merge(increments, batch_id)

    opening_keys = _read_keyed_staging_rows(inbox).select(*ledger.key)
    run_available_now(
        opening_keys.writeStream.foreachBatch(process_batch),
        warehouse,
        "opening_counts",
    )


def daily_activity(warehouse: Warehouse) -> LiveTable:
    """Return the live table of distinct games, players and last load time per platform and date."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("platform", "game_date").agg(
            F.sum("games").alias("games"),
            F.sum("players").alias("players"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    schema = struct(
        platform=TEXT,
        game_date=DATE,
        games=LONG,
        players=LONG,
        last_loaded_at=TIMESTAMP_NTZ,
    )
    return LiveTable(
        warehouse.table("live/daily_activity", schema), aggregate, max_changes=0
    )


def keep_daily_activity(inbox: Inbox, warehouse: Warehouse) -> None:
    """Add new games and players to the counts for their game date, however late they arrive."""
    group_cols = ("platform", "game_date")
    ledger = _get_seen_keys_table(
        warehouse, "activity", platform=TEXT, game_date=DATE, kind=TEXT, member=TEXT
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        members = expr(
            "stack(3, 'game', concat(string(game_end_time), pairing),"
            " 'player', white_username, 'player', black_username) AS (kind, member)"
        )
        load_times = batch_df.selectExpr(
            *group_cols, "0L AS games", "0L AS players", "loaded_at AS last_loaded_at"
        )
        with _track_new_keys(
            batch_df.select("month", *group_cols, members), ledger, batch_id
        ) as new_keys:
            increments = new_keys.selectExpr(
                *group_cols,
                "bigint(kind = 'game') AS games",
                "bigint(kind = 'player') AS players",
                "NULL AS last_loaded_at",
            )
            daily_activity(warehouse).merge(
                union_all([load_times, increments]), batch_id
            )

    staging_df = _read_keyed_staging_rows(inbox).select(
        "month",
        "platform",
        to_date("game_end_time").alias("game_date"),
        "game_end_time",
        "pairing",
        "white_username",
        "black_username",
        "loaded_at",
    )
    run_available_now(
        staging_df.writeStream.foreachBatch(process_batch), warehouse, "daily_activity"
    )


def player_ratings(warehouse: Warehouse) -> LiveTable:
    """Return the live table of current, peak and lowest ratings per account and time class."""

    def aggregate(df: DataFrame) -> DataFrame:
        group_cols = ("platform", "username", "time_class")
        aggregated = df.groupBy(*group_cols).agg(
            F.max(F.struct("rated_at", "current_rating")).alias("latest"),
            F.max("peak_rating").alias("peak_rating"),
            F.min("lowest_rating").alias("lowest_rating"),
        )
        return aggregated.select(
            *group_cols, "latest.*", "peak_rating", "lowest_rating"
        )

    schema = struct(
        platform=TEXT,
        username=TEXT,
        time_class=TEXT,
        rated_at=TIMESTAMP_NTZ,
        current_rating=INT,
        peak_rating=INT,
        lowest_rating=INT,
    )
    return LiveTable(warehouse.table("live/player_ratings", schema), aggregate)


def keep_player_ratings(inbox: Inbox, warehouse: Warehouse) -> None:
    """Merge both players' ratings from each game into the ratings table.

    An older game can change the peak or lowest rating, but not the current rating.
    """
    rated_sides = explode_sides(inbox.copies()).dropna(
        subset=["username", "rating", "game_end_time"]
    )
    ratings = rated_sides.selectExpr(
        "platform",
        "username",
        "time_class",
        "game_end_time AS rated_at",
        "rating AS current_rating",
        "rating AS peak_rating",
        "rating AS lowest_rating",
    )
    writer = ratings.writeStream.foreachBatch(player_ratings(warehouse).merge)
    run_available_now(writer, warehouse, "player_ratings")


def stream_opening_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both staging tables and return the game count for each opening."""
    warehouse = replay_staging(spark, data_dir, keep_opening_counts)
    return opening_counts(warehouse).read()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both staging tables and return game and player counts per platform and game date."""
    warehouse = replay_staging(spark, data_dir, keep_daily_activity)
    return daily_activity(warehouse).read()


def stream_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both staging tables and return each player's current, peak and lowest ratings."""
    warehouse = replay_staging(spark, data_dir, keep_player_ratings)
    return player_ratings(warehouse).read()
