"""Manually maintained player lists, normalised and deduplicated to prevent join fan-out.

The lists grow with the number of players, so no broadcast hints are used: Spark broadcasts a list
when it is small enough, and otherwise splits skewed account keys in a shuffle join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from plybank.functions.keys import normalise_username
from plybank.functions.results import COLOURS
from plybank.operators.matching import force_skew_join_optimization, join_summary

ACCOUNT_KEY = ["platform", "account"]


def get_tracked_accounts(tracked: DataFrame) -> DataFrame:
    """Return the distinct `(platform, account)` pairs in the player lists."""
    return tracked.select(
        "platform", normalise_username("username").alias("account")
    ).distinct()


def get_account_owners(tracked: DataFrame) -> DataFrame:
    """Return the distinct `(platform, account, person_id)` rows with a non-null `person_id`."""
    entries = tracked.select(
        "platform", normalise_username("username").alias("account"), "person_id"
    )
    return entries.dropna(subset="person_id").distinct()


def filter_tracked_accounts(
    df: DataFrame, tracked: DataFrame, platform: str, account: Column
) -> DataFrame:
    """Return the rows whose `account` is tracked on the given platform."""
    force_skew_join_optimization(df.sparkSession)
    entries = tracked.filter(col("platform") == platform)
    usernames = entries.select(normalise_username("username").alias("_listed"))
    return df.join(usernames, account == col("_listed"), "left_semi")


def flag_tracked_sides(games: DataFrame, tracked: DataFrame) -> DataFrame:
    """Add `white_listed` and `black_listed`: whether that player is tracked on the game's platform."""
    for colour in COLOURS:
        flag = f"{colour}_listed"
        accounts = get_tracked_accounts(tracked).withColumn(flag, lit(True))
        keyed_games = games.withColumn(
            "account", normalise_username(f"{colour}_username")
        )
        games = (
            join_summary(keyed_games, accounts, ACCOUNT_KEY, "left")
            .fillna({flag: False})
            .drop("account")
        )
    return games
