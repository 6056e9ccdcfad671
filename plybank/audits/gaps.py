"""Detect gaps in collected game histories using site L's rating changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, when

from plybank.operators.ranking import first_per_key
from plybank.operators.sequences import with_previous
from plybank.sources.inputs import read_input

_MILLIS_PER_HOUR = 3_600_000


def find_rating_gaps(raw_l: DataFrame) -> DataFrame:
    """Find rated games whose starting rating is inconsistent with the player's previous game.

    Within a rating pool (`perf`), one game's rating plus its change equals the next game's rating.
    A mismatch means at least one game in between is missing from the feed.
    """

    def get_player_field(field: str) -> Column:
        player = col("player")
        return (
            when(player == col("players_white_user_id"), col(f"players_white_{field}"))
            .when(player == col("players_black_user_id"), col(f"players_black_{field}"))
            .alias(field)
        )

    rated_games = raw_l.filter("rated").select(
        "player",
        "id",
        "fetched_at",
        "lastmoveat",
        "perf",
        get_player_field("rating"),
        get_player_field("ratingdiff"),
    )
    dedup_order = ["fetched_at", "lastmoveat", "perf", "rating", "ratingdiff"]
    games = first_per_key(rated_games.dropna(), ["player", "id"], dedup_order)
    lagged = with_previous(
        games.withColumn("rating_after", col("rating") + col("ratingdiff")),
        keys=["player", "perf"],
        order=["lastmoveat", "id"],
        time_slice=floor(col("lastmoveat") / _MILLIS_PER_HOUR),
        values=["id", "rating_after"],
    )
    return lagged.filter(col("previous.rating_after") != col("rating")).select(
        "player",
        "id",
        "perf",
        col("previous.id").alias("previous_id"),
        col("previous.rating_after").alias("expected_rating"),
        "rating",
    )


def missing_game_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where games are missing from site L's collected histories."""
    return find_rating_gaps(read_input(spark, data_dir, "raw_l"))
