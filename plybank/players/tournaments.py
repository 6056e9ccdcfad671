"""Site C tournament standings, reconstructed from the collected games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from plybank.functions.results import winner_from_results
from plybank.operators.games import exclude_self_play, explode_sides
from plybank.operators.matching import join_summary
from plybank.operators.ranking import first_per_key, with_rank
from plybank.sources.inputs import read_input
from plybank.sources.scratch import materialize

_DEDUP_ORDER = (
    "fetched_at",
    "tournament",
    "white_username",
    "black_username",
    "white_result",
    "black_result",
)


def rank_tournaments(raw_c: DataFrame) -> DataFrame:
    """Compute each player's game count, points and rank per tournament.

    Ties are broken by `opponent_points`, the opponent's tournament total summed over every game
    played. Players tied on both share a rank.
    """
    raw_games = exclude_self_play(raw_c.dropna(subset="tournament"))
    games = first_per_key(
        raw_games, ["url"], [asc_nulls_last(name) for name in _DEDUP_ORDER]
    )
    winner = winner_from_results(col("white_result"), col("black_result"))
    pairings = materialize(
        explode_sides(games.withColumn("winner", winner))
        .groupBy("tournament", "username", "opponent")
        .agg(count("*").alias("games"), F.sum("score").alias("points"))
    )
    opponent_totals = pairings.groupBy(
        "tournament", col("username").alias("opponent")
    ).agg(F.sum("points").alias("opponent_total"))
    player_totals = materialize(
        join_summary(pairings, opponent_totals, ["tournament", "opponent"])
        .groupBy("tournament", "username")
        .agg(
            F.sum("games").alias("games"),
            F.sum("points").alias("points"),
            F.sum(col("games") * col("opponent_total")).alias("opponent_points"),
        )
    )
    return with_rank(player_totals, ["tournament"], ["points", "opponent_points"])


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings of every tournament in site C's games."""
    return rank_tournaments(read_input(spark, data_dir, "raw_c"))
