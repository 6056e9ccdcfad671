"""The move tree across all games: the continuations of each line and their results.

A *line* is a prefix of a game's move list; transpositions count as different lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from plybank.functions import moves
from plybank.functions.results import count_wins
from plybank.operators.games import deduplicate_games_with_bare_moves, load_staged_games


def build_move_tree(
    staged_games: DataFrame, depth: int = 10, min_games: int = 5
) -> DataFrame:
    """Return the branches up to `depth` plies deep that occur in at least `min_games` games.

    `share` is relative to all games that continue from `prior_moves`, including pruned branches.
    """
    bare_moves = col("bare_moves")
    games = deduplicate_games_with_bare_moves(staged_games, depth).filter(
        bare_moves != ""
    )
    plies = games.withColumn(
        "ply", explode(sequence(lit(1), moves.ply_count(bare_moves)))
    )
    counts = plies.groupBy(
        moves.first_plies(bare_moves, col("ply")).alias("line"), "ply"
    ).agg(count("*").alias("games"), count_wins("white"), count_wins("black"))
    branches = counts.select(
        moves.first_plies(col("line"), col("ply") - 1).alias("prior_moves"),
        moves.last_ply(col("line")).alias("next_move"),
        "ply",
        "games",
        "white_wins",
        "black_wins",
    )
    share = col("games") / F.sum("games").over(Window.partitionBy("prior_moves"))
    return branches.withColumn("share", share).filter(col("games") >= min_games)


def opening_explorer(
    spark: SparkSession, data_dir: str, depth: int = 10, min_games: int = 5
) -> DataFrame:
    """Return the first `depth` plies of the move tree, with the results of each branch."""
    return build_move_tree(load_staged_games(spark, data_dir), depth, min_games)
