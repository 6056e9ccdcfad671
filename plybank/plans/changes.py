"""Export a daily change log of inserts and updates, so downstream copies can sync incrementally."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    isnull,
    lag,
    lit,
    row_number,
    to_date,
    unix_date,
    when,
)

from plybank.functions.keys import has_game_key
from plybank.operators.arrivals import load_conditions
from plybank.operators.games import load_staged_games
from plybank.operators.matching import bitmap_prefilter
from plybank.operators.ranking import first_per_key
from plybank.operators.star import with_game_id
from plybank.sources.schemas import (
    RECORD_ORIGIN_SCHEMA,
    DATE,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    struct,
)
from plybank.sources.table import Table
from plybank.sources.warehouse import Warehouse

_GAME_STATE_SCHEMA = struct(
    platform=TEXT,
    game_end_time=TIMESTAMP_NTZ,
    time_class=TEXT,
    white_username=TEXT,
    white_rating=INT,
    black_username=TEXT,
    black_rating=INT,
    winner=TEXT,
    termination=TEXT,
    opening=TEXT,
    moves=TEXT,
)
_VERSION_SCHEMA = struct(
    game_id=TEXT, load_date=DATE, version_number=INT, change_type=TEXT
)


def get_change_log_table(warehouse: Warehouse) -> Table:
    """Return the change log, partitioned by `day` so that `load_date` stays in the data files."""
    schema = struct(_VERSION_SCHEMA, _GAME_STATE_SCHEMA, day=DATE)
    return warehouse.table("marts/daily_changes", schema, partition_by=("day",))


def export_changes(staged_games: DataFrame, warehouse: Warehouse) -> None:
    """Append a version for each game and day whose end-of-day state is new or changed.

    `staged_games` must contain complete days, and days must be exported in order. An existing
    version takes precedence for its day, so reruns are idempotent.
    """
    change_log = get_change_log_table(warehouse)
    load_date = to_date("loaded_at")
    incoming = with_game_id(staged_games.filter(has_game_key())).withColumns(
        {"load_date": load_date, "day": load_date}
    )
    existing = bitmap_prefilter(change_log.read(), incoming, ["game_id"]).withColumn(
        "stored", lit(True)
    )
    daily_states = first_per_key(
        incoming.unionByName(existing, allowMissingColumns=True),
        ["game_id", "load_date"],
        [desc_nulls_last("stored"), *map(desc, RECORD_ORIGIN_SCHEMA.names)],
    )
    # Each window partition holds at most one row per day.
    window = Window.partitionBy("game_id").orderBy("load_date")
    state = F.struct(*_GAME_STATE_SCHEMA.names)
    flagged = daily_states.withColumn(
        "changed", ~state.eqNullSafe(lag(state).over(window))
    )
    versions = flagged.filter("changed").withColumn(
        "version_number", row_number().over(window)
    )
    change_type = when(col("version_number") == 1, "insert").otherwise("update")
    change_log.append(
        versions.filter(isnull("stored")).withColumn("change_type", change_type)
    )


def daily_change_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None, runs: int = 2
) -> DataFrame:
    """Export changes for the staged days in `runs` batches and return the full change log."""
    warehouse = Warehouse.at(spark, output_root)
    staged_games = load_staged_games(spark, data_dir)
    for batch_filter in load_conditions(
        staged_games, unix_date(to_date("loaded_at")), runs
    ):
        export_changes(staged_games.filter(batch_filter), warehouse)
    return get_change_log_table(warehouse).read().drop("day")
