"""Opening statistics: popularity, player repertoires and results.

All three reports aggregate games first. Their windows then process one row per opening name, so
window size scales with the number of distinct openings rather than the number of games.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    first,
    floor,
    rank,
    row_number,
    year,
)

from plybank.functions.results import white_score, count_wins
from plybank.operators.games import load_games, explode_sides


def score_openings(games: DataFrame, band_width: int = 400) -> DataFrame:
    """Aggregate results by opening, time class and band of the two players' mean rating."""
    mean_rating = (col("white_rating").cast("bigint") + col("black_rating")) / 2
    band = (floor(mean_rating / band_width) * band_width).try_cast("int")
    return games.groupBy("opening", "time_class", band.alias("rating_band")).agg(
        count("*").alias("games"),
        count_wins("white"),
        count_wins("black"),
        count_if(white_score() == 0.5).alias("other_results"),
        avg(white_score()).alias("white_score"),
    )


def compute_opening_trends(games: DataFrame) -> DataFrame:
    """Compute each opening's share and rank per platform and year, with previous-year values."""
    counts = (
        games.dropna(subset="opening")
        .groupBy("platform", year("game_end_time").alias("year"), "opening")
        .agg(count("*").alias("games"))
    )
    year_window = Window.partitionBy("platform", "year")
    ranked = counts.select(
        "*",
        (col("games") / F.sum("games").over(year_window)).alias("share"),
        rank().over(year_window.orderBy(desc("games"))).alias("place"),
    )

    def get_previous_year_value(name: str) -> Column:
        window = (
            Window.partitionBy("platform", "opening")
            .orderBy("year")
            .rangeBetween(-1, -1)
        )
        return first(name).over(window).alias(f"previous_{name}")

    return ranked.select(
        "*", get_previous_year_value("share"), get_previous_year_value("place")
    )


def get_top_openings_per_player(games: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most played openings per player and colour, with their share and mean score."""
    opening_stats = (
        explode_sides(games.dropna(subset="opening"))
        .groupBy("username", "colour", "opening")
        .agg(count("*").alias("games"), avg("score").alias("mean_score"))
    )
    player_window = Window.partitionBy("username", "colour")
    return opening_stats.select(
        "username",
        "colour",
        row_number()
        .over(player_window.orderBy(desc("games"), "opening"))
        .alias("place"),
        "opening",
        "games",
        (col("games") / F.sum("games").over(player_window)).alias("share"),
        "mean_score",
    ).filter(col("place") <= top_n)


def opening_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return white's results by opening, time class and rating band."""
    return score_openings(load_games(spark, data_dir))


def opening_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year opening popularity for each platform."""
    return compute_opening_trends(load_games(spark, data_dir))


def player_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's top three openings per colour, for opponent preparation."""
    return get_top_openings_per_player(load_games(spark, data_dir))
