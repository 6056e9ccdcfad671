"""Upsert re-ingested games into the star schema to apply a platform's later corrections.

Each fact row stores the lineage of its current version and the values of its first version. Later
merges need no other state, which makes loads order-independent and idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct, to_date, unix_date

from plybank.functions.keys import has_game_key
from plybank.operators.arrivals import load_conditions
from plybank.operators.games import load_staged_games
from plybank.operators.star import build_fact_rows, with_game_id, join_dimensions
from plybank.plans.star import extend_dimensions
from plybank.session import run_concurrently
from plybank.sources.schemas import RECORD_ORIGIN_SCHEMA, CORRECTABLE_SCHEMA
from plybank.sources.scratch import materialized
from plybank.sources.upkeep import upsert
from plybank.sources.warehouse import Warehouse

_FIRST_LOAD_COLUMNS = ("load_date", "first_copy")


def merge_games(staged_games: DataFrame, warehouse: Warehouse) -> None:
    """Upsert `staged_games`, inserting new games and updating those with a newer version.

    Games written by a regular build or refresh count as older than any merged version. Updates are
    stored alongside the fact table until compaction, so a merge writes only changed rows.
    """
    warehouse.require_star_for_writing()
    origin = struct(*RECORD_ORIGIN_SCHEMA.names)
    games_with_lineage = with_game_id(staged_games.filter(has_game_key())).withColumns(
        {
            "load_date": to_date("loaded_at"),
            "first_copy": struct(
                origin.alias("origin"), _build_correctable_struct().alias("said")
            ),
            "current_copy": origin,
        }
    )

    def upsert_games() -> None:
        with materialized(_merge_first_and_latest(games_with_lineage)) as games:
            extend_dimensions(games, warehouse)
            upsert(
                warehouse.traced_fact, build_fact_rows(games), _merge_first_and_latest
            )

    def quarantine_null_keys() -> None:
        warehouse.keyless.append_missing(staged_games.filter(~has_game_key()))

    run_concurrently(warehouse.spark, upsert_games, quarantine_null_keys)


def _build_correctable_struct() -> Column:
    return struct(*CORRECTABLE_SCHEMA.names)


def _merge_first_and_latest(rows: DataFrame) -> DataFrame:
    """Return one row per game, combining its latest values with its first-load columns."""
    current_cols = [
        name for name in rows.columns if name not in ("game_id", *_FIRST_LOAD_COLUMNS)
    ]
    merged = rows.groupBy("game_id").agg(
        max_by(struct(*current_cols), "current_copy").alias("current"),
        *(F.min(name).alias(name) for name in _FIRST_LOAD_COLUMNS),
    )
    return merged.select("game_id", "current.*", *_FIRST_LOAD_COLUMNS)


def summarize_revisions(warehouse: Warehouse) -> DataFrame:
    """Return each game's current values, first and last load times, and a `revised` flag."""
    dimensions = {
        name: warehouse.dimension(name).read() for name in ("platform", "opening")
    }
    is_revised = isnotnull("first_copy") & ~_build_correctable_struct().eqNullSafe(
        col("first_copy.said")
    )
    return join_dimensions(warehouse.traced_fact.read(), dimensions).select(
        "game_id",
        "platform",
        *CORRECTABLE_SCHEMA.names,
        col("first_copy.origin.loaded_at").alias("first_loaded_at"),
        col("current_copy.loaded_at").alias("last_loaded_at"),
        is_revised.alias("revised"),
    )


def merge_revised_games(
    spark: SparkSession, data_dir: str, output_root: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge the staged days in `loads` batches and return the latest version of each game."""
    warehouse = Warehouse.at(spark, output_root)
    staged_games = load_staged_games(spark, data_dir)
    for batch_filter in load_conditions(
        staged_games, unix_date(to_date("loaded_at")), loads
    ):
        merge_games(staged_games.filter(batch_filter), warehouse)
    return summarize_revisions(warehouse)
