"""Maintain a table of site C's games as its monthly archives are refetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from plybank.operators.normalise import end_time
from plybank.operators.ranking import first_per_key
from plybank.session import run_concurrently
from plybank.sources import landing
from plybank.sources.schemas import (
    BOOLEAN,
    INT,
    LONG,
    SITE_C,
    TEXT,
    TIMESTAMP_NTZ,
    struct,
)
from plybank.sources.scratch import materialized
from plybank.sources.warehouse import Warehouse
from plybank.streaming.live_table import LiveTable
from plybank.streaming.runner import Inbox, run_available_now, replay

_ARCHIVED_GAME_SCHEMA = struct(
    url=TEXT,
    fetch_id=LONG,
    game_end_time=TIMESTAMP_NTZ,
    time_class=TEXT,
    rated=BOOLEAN,
    white_username=TEXT,
    white_rating=LONG,
    white_result=TEXT,
    black_username=TEXT,
    black_rating=LONG,
    black_result=TEXT,
    fetched_at=TIMESTAMP_NTZ,
    game_index=INT,
)


def archived_games(warehouse: Warehouse) -> LiveTable:
    """Return the live table with one row per game URL, from its latest fetch and archive index."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        newest_first = [desc(name) for name in ("fetched_at", "fetch_id", "game_index")]
        return first_per_key(df, ["url"], newest_first)

    return LiveTable(
        warehouse.table("live/archived_games", _ARCHIVED_GAME_SCHEMA),
        get_latest_records,
    )


def keep_archived_games(inbox: Inbox, warehouse: Warehouse) -> None:
    """Upsert games from newly landed archives and quarantine malformed records.

    Late-arriving fetches never overwrite newer data. Games missing from a later fetch are retained.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as records_df:
            games_df = records_df.dropna(subset="url")
            rejects_df = landing.rejects_of(records_df, SITE_C)
            run_concurrently(
                warehouse.spark,
                lambda: archived_games(warehouse).merge(games_df, batch_id),
                lambda: warehouse.rejects(SITE_C).append_missing(rejects_df),
            )

    flattened_df = landing.flatten_archives(inbox.stream("landing_c"))
    records_df = flattened_df.withColumn("game_end_time", end_time(SITE_C)).select(
        *_ARCHIVED_GAME_SCHEMA.names, "reason", "body"
    )
    run_available_now(
        records_df.writeStream.foreachBatch(upsert_batch), warehouse, "archived_games"
    )


def stream_c_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay site C's landed archives and return the latest version of each game."""
    warehouse = replay(spark, data_dir, keep_archived_games, ["landing_c"])
    return archived_games(warehouse).read().drop("fetched_at", "game_index")
