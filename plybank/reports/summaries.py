"""Aggregates over all games: totals, termination reasons and outcomes by rating gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    pmod,
    when,
    year,
)

from plybank.functions.results import expected_score, termination_reason, white_score
from plybank.operators.games import load_games, explode_sides

CUBE_COLUMNS = ("platform", "year", "time_class")


def build_games_cube(games: DataFrame) -> DataFrame:
    """Build a cube of games, wins and exact distinct players by platform, year and time class.

    `grouped_by` names the grouping set, distinguishing a subtotal from a null time class. Sides
    are pre-aggregated per player, so the cube expands those aggregates rather than every game.
    """
    is_white = col("colour") == "white"
    is_win = col("score") == 1
    player_totals = (
        explode_sides(games.withColumn("year", year("game_end_time")))
        .groupBy(*CUBE_COLUMNS, "username")
        .agg(
            count_if(is_white).alias("games"),
            count_if(is_white & is_win).alias("white_wins"),
            count_if(~is_white & is_win).alias("black_wins"),
        )
    )
    measures = ("games", "white_wins", "black_wins")
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in CUBE_COLUMNS)
    )
    totals = player_totals.cube(*CUBE_COLUMNS).agg(
        grouped_by.alias("grouped_by"),
        *(F.sum(name).alias(name) for name in measures),
        count_distinct("username").alias("players"),
    )
    return totals.select("grouped_by", *CUBE_COLUMNS, *measures, "players")


def count_terminations(games: DataFrame) -> DataFrame:
    """Compute each normalised termination reason's count and share per platform and time class."""
    reason = termination_reason(col("termination")).alias("reason")
    counts = games.groupBy("platform", "time_class", reason).agg(
        count("*").alias("games")
    )
    total_games = F.sum("games").over(Window.partitionBy("platform", "time_class"))
    return counts.withColumn("share", col("games") / total_games)


def compare_actual_and_expected_scores(
    games: DataFrame, band_width: int = 50
) -> DataFrame:
    """Compare white's actual and expected scores per platform and rating gap band.

    The gap is white's rating minus black's. An upset is a win by the strictly lower-rated side.
    """
    gap = col("white_rating").cast("bigint") - col("black_rating")
    underdog = when(gap < 0, "white").when(gap > 0, "black")
    return (
        games.dropna(subset=["white_rating", "black_rating"])
        .groupBy("platform", (gap - pmod(gap, lit(band_width))).alias("gap_band"))
        .agg(
            count("*").alias("games"),
            avg(white_score()).alias("white_score"),
            avg(expected_score(gap)).alias("expected_score"),
            count_if(col("winner") == underdog).alias("upsets"),
        )
    )


def bank_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for all games by platform, year and time class, including every subtotal."""
    return build_games_cube(load_games(spark, data_dir))


def termination_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of termination reasons per platform and time class."""
    return count_terminations(load_games(spark, data_dir))


def rating_gap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the rating gap predicts results on each platform."""
    return compare_actual_and_expected_scores(load_games(spark, data_dir))
