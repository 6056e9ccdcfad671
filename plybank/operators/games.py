"""Load staged records and deduplicate them into games.

Games are ingested per player and re-fetched later, so the staging tables contain many duplicates.
A *game* is the record kept after deduplication, and has a white and a black *side*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from plybank.functions import moves
from plybank.functions.keys import game_key_parts, has_game_key
from plybank.operators.columns import union_all
from plybank.operators.ranking import Columns, first_per_key
from plybank.sources import schemas
from plybank.sources.inputs import STAGING_TABLES, read_input

STAGING_ORDER = ("platform", "row_id")
# The columns required by `explode_sides`.
SIDE_COLUMNS = (
    "white_username",
    "white_rating",
    "black_username",
    "black_rating",
    "winner",
)


def read_staging_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read both platforms' staging tables from `data_dir`."""
    return [read_input(spark, data_dir, name) for name in STAGING_TABLES.values()]


def union_staging_tables(*tables: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast the staging tables to the shared schema and union them, retaining the `keep` columns.

    Ratings are truncated to integers; NaN and out-of-range values become null.
    """
    cast_exprs = [
        f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schemas.STAGED_GAME_SCHEMA
    ]
    return union_all(table.selectExpr(*cast_exprs, *keep) for table in tables)


def deduplicate_games(
    staged_games: DataFrame, order_by: Columns = STAGING_ORDER
) -> DataFrame:
    """Keep each game's first record by `order_by`, dropping records with an incomplete key.

    Only the columns used downstream are read and shuffled. To keep a large text column out of
    the shuffle, derive the required values from it before deduplicating.
    """
    return first_per_key(
        staged_games.filter(has_game_key()), game_key_parts(), order_by
    )


def deduplicate_games_keeping_null_keys(
    staged_games: DataFrame, order_by: Columns = STAGING_ORDER
) -> DataFrame:
    """Like `deduplicate_games`, but keep all records with incomplete keys, so one scan yields both.

    Those records sort first in each partition. Once written, they can be read without scanning
    the data pages of the valid games.
    """
    has_key = has_game_key()
    time_key, players_key = (when(has_key, part) for part in game_key_parts())
    fallback_key = concat_ws(" ", "platform", "row_id")
    return first_per_key(
        staged_games, [time_key, players_key.otherwise(fallback_key)], order_by
    )


def deduplicate_games_with_bare_moves(
    staged_games: DataFrame, depth: int | None = None
) -> DataFrame:
    """Deduplicate games and add `bare_moves`: all plies, or only the first `depth` if given.

    Moves are normalised before deduplication, so move numbers and comments are not shuffled.
    """
    text = col("moves")
    bare_moves = (
        moves.bare_moves(text) if depth is None else moves.opening_line(text, depth)
    )
    return deduplicate_games(staged_games.withColumn("bare_moves", bare_moves))


def load_staged_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged records from `data_dir`, including duplicates."""
    return union_staging_tables(*read_staging_tables(spark, data_dir))


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated games from `data_dir`, with names rather than dimension keys."""
    return deduplicate_games(load_staged_games(spark, data_dir))


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each game into two rows, one from each player's perspective.

    Adds `colour`, `username`, `rating`, `opponent`, `opponent_rating` and `score`: 1 for a win,
    0 for a loss and 0.5 for anything else.
    """
    return games.selectExpr(
        "*", "explode(array('white', 'black')) AS colour"
    ).selectExpr(
        "*",
        "if(colour = 'white', white_username, black_username) AS username",
        "if(colour = 'white', white_rating, black_rating) AS rating",
        "if(colour = 'white', black_username, white_username) AS opponent",
        "if(colour = 'white', black_rating, white_rating) AS opponent_rating",
        "if(winner IN ('white', 'black'), double(winner = colour), 0.5D) AS score",
    )


def exclude_self_play(games: DataFrame) -> DataFrame:
    """Filter out games in which both sides have the same username."""
    return games.filter(col("white_username") != col("black_username"))


def count_distinct_platforms() -> Column:
    """Return an aggregate that counts platforms without the extra shuffle of a distinct count."""
    flags = (
        F.max((col("platform") == platform).cast("bigint"))
        for platform in schemas.PLATFORMS
    )
    return sum(flags, start=lit(0))
