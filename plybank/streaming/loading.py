"""Streaming loads between layers: raw to staging, staging to dimensions, and landing to fact."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, xxhash64

from plybank.functions.keys import has_game_key
from plybank.operators.columns import union_all
from plybank.operators.games import union_staging_tables
from plybank.operators.normalise import normalise
from plybank.plans.refresh import append_new_games
from plybank.plans.star import extend_dimensions
from plybank.session import run_concurrently
from plybank.sources import landing
from plybank.sources.inputs import RAW_TABLES
from plybank.sources.schemas import DIMENSION_LABELS, PLATFORMS, SITE_L
from plybank.sources.scratch import materialized
from plybank.sources.warehouse import Warehouse
from plybank.streaming.runner import Inbox, run_available_now, replay, replay_staging


def stage_new_files(inbox: Inbox, warehouse: Warehouse) -> None:
    """Append new raw rows from both sites to their staging tables.

    Spark's file sink logs the files written by each batch, which provides exactly-once semantics.
    """

    def stage_platform(platform: str) -> None:
        raw_df = inbox.stream(RAW_TABLES[platform])
        row_id = xxhash64("_metadata.file_path", "_metadata.row_index")
        staged_df = normalise(raw_df.withColumn("row_id", row_id), platform)
        writer = staged_df.writeStream.format("parquet").option(
            "path", warehouse.staging(platform).path
        )
        run_available_now(writer, warehouse, f"staging_{platform}")

    run_concurrently(
        warehouse.spark, *(partial(stage_platform, platform) for platform in PLATFORMS)
    )


def keep_dimensions(inbox: Inbox, warehouse: Warehouse) -> None:
    """Insert new labels into the four dimensions from staged rows with a complete game key."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df) as df:
            extend_dimensions(df, warehouse)

    valid_df = inbox.copies().filter(has_game_key())
    labels_df = valid_df.select(
        "white_username", "black_username", "opening", "time_class", "platform"
    )
    warehouse.require_star_for_writing()
    run_available_now(
        labels_df.writeStream.foreachBatch(load_batch), warehouse, "dimensions"
    )


def load_feed_into_star(inbox: Inbox, warehouse: Warehouse) -> None:
    """Load site L's landing records into the star schema, keeping the first record of each game.

    Deduplication uses the fact table rather than streaming state, so late data is never dropped
    and replays are idempotent. Malformed lines and games with incomplete keys are quarantined.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df) as lines_df:
            raw_df = lines_df.filter(isnull("reason")).withColumnRenamed(
                "line_id", "row_id"
            )
            staged_df = union_staging_tables(normalise(raw_df, SITE_L))
            rejects_df = landing.rejects_of(lines_df, SITE_L)
            run_concurrently(
                warehouse.spark,
                lambda: append_new_games(
                    staged_df, warehouse, precedence=("loaded_at", "row_id")
                ),
                lambda: warehouse.rejects(SITE_L).append_missing(rejects_df),
            )

    lines_df = landing.flatten_feed(inbox.stream("landing_l"))
    run_available_now(
        lines_df.writeStream.foreachBatch(load_batch), warehouse, "feed_to_star"
    )


def stream_raw_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both raw tables through the staging job and return the union of the staging tables."""
    warehouse = replay(spark, data_dir, stage_new_files, RAW_TABLES.values())
    columns = (
        "platform",
        "game_end_time",
        "time_class",
        "white_username",
        "black_username",
        "winner",
        "termination",
    )
    return union_all(
        warehouse.staging(platform).read().select(*columns) for platform in PLATFORMS
    )


def stream_dimension_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both staging tables and return the union of the four dimensions."""
    warehouse = replay_staging(spark, data_dir, keep_dimensions)
    dimension_dfs = (
        warehouse.dimension(name).read().select(lit(name), "*")
        for name in DIMENSION_LABELS
    )
    return union_all(df.toDF("table_name", "row_key", "label") for df in dimension_dfs)


def stream_l_feed_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay site L's landing records into a star schema and return the main fact columns."""
    warehouse = replay(spark, data_dir, load_feed_into_star, ["landing_l"])
    return warehouse.fact.read().select(
        "game_id",
        "game_end_time",
        "time_class_id",
        "white_id",
        "black_id",
        "white_rating",
        "winner",
        "termination",
        "opening_id",
    )
