"""Opening novelties: the ply at which each game deviates from all earlier games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from plybank.functions import moves
from plybank.functions.keys import game_id
from plybank.operators.columns import union_all
from plybank.operators.games import deduplicate_games_with_bare_moves, load_staged_games
from plybank.operators.lines import iter_ply_bands, hash_move_prefixes
from plybank.operators.matching import join_summary
from plybank.sources.scratch import materialize


def find_novelties(staged_games: DataFrame) -> DataFrame:
    """Find each game's first ply that no strictly earlier game played after the same prefix.

    The novelty columns are null if the game has no plies or is a prefix of an earlier game.
    """
    games = materialize(
        deduplicate_games_with_bare_moves(staged_games).select(
            monotonically_increasing_id().alias("game"),
            "game_end_time",
            "white_username",
            "black_username",
            "bare_moves",
        )
    )
    band_results, pending_games = [], games
    for first_ply, last_ply in iter_ply_bands(1):
        band_results.append(
            materialize(
                _compute_shared_prefix_depths(
                    hash_move_prefixes(pending_games, first_ply, last_ply)
                )
            )
        )
        # Also keep each prefix's earliest game: later games may still match it in the next band.
        still_shared = band_results[-1].filter(col("shared") == last_ply)
        if still_shared.isEmpty():
            break
        pending_games = materialize(
            pending_games.join(still_shared, "game", "left_semi")
        )

    prefix_depths = (
        union_all(band_results).groupBy("game").agg(F.max("followed").alias("followed"))
    )
    bare_moves = col("bare_moves")
    first_new_ply = zeroifnull("followed") + 1
    novelty_ply = when(first_new_ply <= moves.ply_count(bare_moves), first_new_ply)
    return games.join(prefix_depths, "game", "left").select(
        game_id().alias("game_id"),
        novelty_ply.alias("novelty_ply"),
        moves.last_ply(moves.first_plies(bare_moves, novelty_ply)).alias(
            "novelty_move"
        ),
        get(array("black_username", "white_username"), novelty_ply % 2).alias(
            "played_by"
        ),
    )


def _compute_shared_prefix_depths(prefixes: DataFrame) -> DataFrame:
    """Return the length, in plies, of each game's longest common prefix with another game.

    `shared` compares against games with a different end time, `followed` against earlier games.
    """
    end_time = col("game_end_time")
    time_ranges = prefixes.groupBy("line").agg(
        F.min(end_time).alias("first"), F.max(end_time).alias("last")
    )
    repeated_prefixes = time_ranges.filter("first < last").drop("last")
    followed_depth = F.max(when(col("first") < end_time, col("ply"))).alias("followed")
    matches = join_summary(prefixes, repeated_prefixes, ["line"])
    return matches.groupBy("game").agg(F.max("ply").alias("shared"), followed_depth)


def opening_novelties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the move at which each game deviates from all earlier games, and who played it."""
    return find_novelties(load_staged_games(spark, data_dir))
