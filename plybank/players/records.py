"""Player statistics: lifetime records, head-to-head records and yearly leaderboards.

These are plain aggregates, so partial aggregation reduces skewed accounts before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, sha1, year

from plybank.functions.keys import normalise_username
from plybank.operators.accounts import ACCOUNT_KEY, get_tracked_accounts
from plybank.operators.games import load_games, count_distinct_platforms, explode_sides
from plybank.operators.matching import join_summary
from plybank.operators.ranking import top_n_per_key
from plybank.sources.inputs import read_input
from plybank.sources.warehouse import Warehouse


def compute_lifetime_records(games: DataFrame) -> DataFrame:
    """Return the player dimension with each username's results across colours and platforms."""
    score = col("score")
    player_stats = (
        explode_sides(games)
        .groupBy("username")
        .agg(
            F.count("*").alias("games"),
            count_if(score == 1).alias("wins"),
            count_if(score == 0).alias("losses"),
            count_if(score == 0.5).alias("other_results"),
            F.max("rating").alias("peak_rating"),
            count_distinct("opponent").alias("opponents"),
            count_distinct_platforms().alias("platforms"),
            F.min("game_end_time").alias("first_game"),
            F.max("game_end_time").alias("last_game"),
        )
    )
    return player_stats.select(sha1("username").alias("player_id"), "*")


def compute_head_to_head_records(games: DataFrame) -> DataFrame:
    """Aggregate results for each pair of opponents; `player_a` sorts before `player_b`."""
    score = col("score")
    return (
        explode_sides(games)
        .filter(col("username") < col("opponent"))
        .groupBy(col("username").alias("player_a"), col("opponent").alias("player_b"))
        .agg(
            F.count("*").alias("games"),
            count_if(score == 1).alias("a_wins"),
            count_if(score == 0).alias("b_wins"),
            count_if(score == 0.5).alias("other_results"),
            count_if(col("colour") == "white").alias("a_white_games"),
            F.min("game_end_time").alias("first_game"),
            F.max("game_end_time").alias("last_game"),
        )
    )


def rank_by_year(games: DataFrame, count: int = 10) -> DataFrame:
    """Return the top players by wins per year and time class, breaking ties by fewest games."""
    yearly_stats = (
        explode_sides(games)
        .groupBy(year("game_end_time").alias("year"), "time_class", "username")
        .agg(count_if(col("score") == 1).alias("wins"), F.count("*").alias("games"))
        .filter(col("wins") > 0)
    )
    sort_order = [desc("wins"), "games", "username"]
    top_players = top_n_per_key(yearly_stats, ["year", "time_class"], sort_order, count)
    win_rate = (col("wins") / col("games")).alias("win_rate")
    return top_players.select(
        "year", "time_class", "place", "username", "wins", "games", win_rate
    )


def suggest_accounts(
    games: DataFrame, tracked_players: DataFrame, count: int = 100
) -> DataFrame:
    """Return the untracked accounts with the most distinct tracked opponents per platform."""
    tracked_accounts = get_tracked_accounts(tracked_players)
    pair_counts = (
        explode_sides(games)
        .withColumns(
            {
                "account": normalise_username("username"),
                "met": normalise_username("opponent"),
            }
        )
        .groupBy(*ACCOUNT_KEY, "met")
        .count()
    )
    candidates = (
        join_summary(
            pair_counts,
            tracked_accounts.toDF("platform", "met"),
            ["platform", "met"],
            "left_semi",
        )
        .groupBy(ACCOUNT_KEY)
        .agg(F.count("*").alias("listed_opponents"), F.sum("count").alias("games"))
        .join(tracked_accounts, ACCOUNT_KEY, "left_anti")
    )
    sort_order = [desc("listed_opponents"), desc("games"), "account"]
    return top_n_per_key(candidates, ["platform"], sort_order, count).select(
        "platform", "place", "account", "listed_opponents", "games"
    )


def player_lifetime_stats(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the player dimension enriched with lifetime statistics."""
    player_stats = compute_lifetime_records(load_games(spark, data_dir))
    return Warehouse.at(spark, output_root).publish("player_lifetime", player_stats)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime head-to-head record for each pair of opponents."""
    return compute_head_to_head_records(load_games(spark, data_dir))


def yearly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 players by wins for each year and time class."""
    return rank_by_year(load_games(spark, data_dir))


def players_to_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 candidate accounts per platform to add to the tracked players."""
    tracked_players = read_input(spark, data_dir, "tracked_players")
    return suggest_accounts(load_games(spark, data_dir), tracked_players)
