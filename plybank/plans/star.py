"""Rebuild the star schema from staging: a validated games fact table and four dimensions."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from plybank.operators.games import (
    STAGING_ORDER,
    deduplicate_games_keeping_null_keys,
    load_staged_games,
    load_games,
)
from plybank.operators.quality import require_valid_key
from plybank.operators.ranking import Columns
from plybank.operators.star import (
    build_dimension_rows,
    build_fact_rows,
    with_game_id,
    join_dimensions,
)
from plybank.session import run_concurrently
from plybank.sources import journal
from plybank.sources.schemas import DIMENSION_LABELS
from plybank.sources.scratch import materialized
from plybank.sources.table import Table
from plybank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """Row counts that reconcile a build's staged input with the games written."""

    staged_rows: int
    keyless_rows: int
    duplicate_rows: int
    games: int


def build_star(
    staged_games: DataFrame,
    warehouse: Warehouse,
    precedence: Columns = STAGING_ORDER,
    quarantine: bool = True,
) -> BuildReport:
    """Deduplicate `staged_games` and overwrite the star schema with the result.

    Rows with an incomplete key are quarantined; with `quarantine=False` they fail key validation
    instead. Validation runs before any star schema table is modified, on the same materialized
    rows from which all five tables are then written.
    """
    with materialized(
        with_game_id(deduplicate_games_keeping_null_keys(staged_games, precedence))
    ) as deduplicated:
        null_key_rows = deduplicated.filter(isnull("game_id"))
        games = (
            deduplicated.filter(isnotnull("game_id")) if quarantine else deduplicated
        )
        game_count, staged_count, null_key_count, _ = run_concurrently(
            warehouse.spark,
            partial(write_star, games, warehouse),
            staged_games.count,
            null_key_rows.count,
            partial(warehouse.keyless.overwrite, null_key_rows),
        )
    duplicate_count = staged_count - null_key_count - game_count
    report = BuildReport(staged_count, null_key_count, duplicate_count, game_count)
    log.info("built the star under %s: %s", warehouse.root, report)
    return report


def write_star(games: DataFrame, warehouse: Warehouse) -> int:
    """Validate `game_id`, overwrite the fact and dimension tables, and return the game count.

    `games` is read several times, so it should be materialized. An existing star schema is left
    unchanged until all five new tables are fully written to its journal.
    """
    game_count = require_valid_key(games, "game_id")
    warehouse.recover_star()
    tables = warehouse.star.values()
    table_dfs = [
        build_fact_rows(games),
        *(build_dimension_rows(games, name) for name in DIMENSION_LABELS),
    ]

    def write_all(write_fn: Callable[[Table, DataFrame], object]) -> None:
        run_concurrently(
            warehouse.spark,
            *(partial(write_fn, *args) for args in zip(tables, table_dfs))
        )

    if warehouse.has_star():
        with journal.changing(*tables) as txn:
            write_all(txn.replace)
    else:
        with warehouse.first_build():
            write_all(Table.overwrite)
    return game_count


def extend_dimensions(games: DataFrame, warehouse: Warehouse) -> None:
    """Append any new labels in `games` to each dimension."""

    def extend_dimension(name: str) -> None:
        warehouse.dimension(name).append_missing(build_dimension_rows(games, name))

    run_concurrently(
        warehouse.spark, *(partial(extend_dimension, name) for name in DIMENSION_LABELS)
    )


def read_denormalized_games(warehouse: Warehouse, *dimensions: str) -> DataFrame:
    """Read the fact table joined to the given dimensions (all four by default)."""
    tables = {
        name: warehouse.dimension(name).read()
        for name in dimensions or DIMENSION_LABELS
    }
    return join_dimensions(warehouse.fact.read(), tables)


def open_star(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> Warehouse:
    """Register the star schema under `output_root` for querying by name, building it if missing."""
    warehouse = Warehouse.at(spark, output_root)
    if not warehouse.has_star() and not journal.find_pending_journals(warehouse.fact):
        build_star(load_staged_games(spark, data_dir), warehouse)
    warehouse.register_star()
    return warehouse


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    quarantine: bool = True,
) -> DataFrame:
    """Build the star schema from both staging tables and return the written fact table.

    Rows without a game key are quarantined; with `quarantine=False` they fail the build.
    """
    warehouse = Warehouse.at(spark, output_root)
    build_star(load_staged_games(spark, data_dir), warehouse, quarantine=quarantine)
    return warehouse.fact.read()


def dim_player(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the player dimension, covering both white and black players."""
    return _build_dimension(spark, data_dir, output_root, "player")


def dim_opening(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the opening dimension, preserving each platform's spelling."""
    return _build_dimension(spark, data_dir, output_root, "opening")


def dim_time_class(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the time class dimension, shared by both platforms."""
    return _build_dimension(spark, data_dir, output_root, "time_class")


def dim_platform(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the platform dimension, covering the platforms that have games."""
    return _build_dimension(spark, data_dir, output_root, "platform")


def _build_dimension(
    spark: SparkSession, data_dir: str, output_root: str | None, name: str
) -> DataFrame:
    """Write and return a dimension. The write is append-only if a fact table references it."""
    warehouse = Warehouse.at(spark, output_root)
    warehouse.recover_star()
    table = warehouse.dimension(name)
    dimension_rows = build_dimension_rows(load_games(spark, data_dir), name)
    if warehouse.fact.exists():
        with materialized(dimension_rows) as labels:
            table.append_missing(labels)
    else:
        table.overwrite(dimension_rows)
    return table.read()
