"""Find accounts duplicated in the player dimension because its key hashes the exact username."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, sha1

from plybank.functions.keys import normalise_username
from plybank.operators.accounts import ACCOUNT_KEY
from plybank.operators.games import load_games, explode_sides


def find_username_variants(games: DataFrame) -> DataFrame:
    """For accounts with multiple username variants, map each to the most recently used one.

    The sites let players change the case of their username. Ties between variants last used in
    the same second go to the lexicographically smallest.
    """
    variants = (
        explode_sides(games)
        .groupBy(
            "platform", normalise_username("username").alias("account"), "username"
        )
        .agg(count("*").alias("games"), F.max("game_end_time").alias("last_game"))
    )
    account_window = (
        Window.partitionBy(*ACCOUNT_KEY)
        .orderBy(desc("last_game"), "username")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    variants_with_current = variants.withColumns(
        {
            "spellings": count("*").over(account_window),
            "current_username": first("username").over(account_window),
        }
    )
    return variants_with_current.filter(col("spellings") > 1).withColumns(
        {"player_id": sha1("username"), "current_player_id": sha1("current_username")}
    )


def username_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report player keys that belong to the same account and the key to merge them into."""
    return find_username_variants(load_games(spark, data_dir))
