"""Export games per person, per year, or as a wide table for warehouse loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from plybank.functions.keys import normalise_username
from plybank.operators.accounts import (
    ACCOUNT_KEY,
    get_account_owners,
    flag_tracked_sides,
)
from plybank.operators.games import (
    load_staged_games,
    load_games,
    deduplicate_games,
    explode_sides,
)
from plybank.operators.star import with_game_id
from plybank.plans.star import read_denormalized_games, open_star, write_star
from plybank.sources.inputs import read_input
from plybank.sources.schemas import INT, LONG, TEXT, TIMESTAMP_NTZ, struct
from plybank.sources.scratch import materialized
from plybank.sources.table import Table
from plybank.sources.warehouse import Warehouse

PERSON_BUCKETS = 16

_PERSON_GAME_SCHEMA = struct(
    person_id=LONG,
    game_id=TEXT,
    colour=TEXT,
    platform=TEXT,
    game_end_time=TIMESTAMP_NTZ,
    username=TEXT,
    opponent=TEXT,
    rating=INT,
    outcome=TEXT,
    person_bucket=LONG,
)


def _get_person_games_table(warehouse: Warehouse) -> Table:
    """Return the person games table, bucketed and sorted by person to avoid millions of partitions."""
    return warehouse.table(
        "marts/personal_banks",
        _PERSON_GAME_SCHEMA,
        partition_by=("person_bucket",),
        sort_by=("person_id", "game_end_time"),
    )


def personal_game_bank(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return every known person's games, across all their accounts on both platforms."""
    owners = get_account_owners(read_input(spark, data_dir, "tracked_players"))
    player_games = explode_sides(load_games(spark, data_dir)).withColumn(
        "account", normalise_username("username")
    )
    score = col("score")
    person_games = with_game_id(player_games.join(owners, ACCOUNT_KEY)).withColumns(
        {
            "outcome": when(score == 1, "win")
            .when(score == 0, "loss")
            .otherwise("other"),
            "person_bucket": pmod("person_id", lit(PERSON_BUCKETS)),
        }
    )
    table = _get_person_games_table(Warehouse.at(spark, output_root))
    table.overwrite(person_games)
    return table.read().drop("person_bucket")


def games_of_person(warehouse: Warehouse, person_id: int) -> DataFrame:
    """Read one person's exported games, using partition pruning and row group skipping."""
    person_games = _get_person_games_table(warehouse).read()
    bucket = person_games.filter(col("person_bucket") == person_id % PERSON_BUCKETS)
    return bucket.filter(col("person_id") == person_id).drop("person_bucket")


def year_game_bank(
    spark: SparkSession, data_dir: str, output_root: str | None = None, year: int = 2020
) -> DataFrame:
    """Write tracked players' games for one year as a separate star schema, and return them.

    The tables are stored under `years/<year>`, and the dimensions hold only referenced rows.
    """
    tracked_players = read_input(spark, data_dir, "tracked_players")
    # Records from other years are still needed for deduplication, but their moves are not.
    in_year = F.year("game_end_date") == year
    staged_games = load_staged_games(spark, data_dir).withColumn(
        "moves", when(in_year, col("moves"))
    )
    games = flag_tracked_sides(
        deduplicate_games(staged_games).filter(in_year), tracked_players
    )
    tracked_games = games.filter(col("white_listed") | col("black_listed"))

    year_warehouse = Warehouse(
        spark, f"{Warehouse.at(spark, output_root).root}/years/{year}"
    )
    with materialized(with_game_id(tracked_games)) as year_games:
        write_star(year_games, year_warehouse)
    return flag_tracked_sides(
        read_denormalized_games(year_warehouse, "platform", "time_class", "player"),
        tracked_players,
    ).select(
        "game_id",
        "platform",
        "game_end_time",
        "time_class",
        "white_username",
        "black_username",
        "winner",
        "white_listed",
        "black_listed",
    )


def export_wide(warehouse: Warehouse) -> DataFrame:
    """Overwrite the star schema's denormalized export, with labels instead of keys and no moves.

    The export is not partitioned, so every file holds every column and can be loaded independently.
    """
    games = read_denormalized_games(warehouse).select(
        "game_id",
        "year",
        "game_end_time",
        "platform",
        "time_class",
        "white_username",
        "white_rating",
        "black_username",
        "black_rating",
        "winner",
        "termination",
        "opening",
    )
    return warehouse.publish("wide_games", games)


def wide_game_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export the star schema as one wide table and return it."""
    return export_wide(open_star(spark, data_dir, output_root))
