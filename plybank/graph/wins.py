"""Win graph algorithms: PageRank and shortest paths to the player with the most wins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, zeroifnull

from plybank.graph.edges import EdgeJoin, build_matchup_edges, pinned
from plybank.operators.columns import union_all
from plybank.operators.games import exclude_self_play, load_games
from plybank.sources.scratch import IterationCheckpointer, materialize

# How often, in BFS steps, to prune the edges of already visited players.
_STEPS_PER_PRUNING = 4


def rank_by_wins(
    games: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Run PageRank over decisive games, propagating scores from losers to winners.

    Unbeaten players are dangling nodes, whose scores are distributed uniformly. Scores sum to 1.
    Each is tracked as a shared base score plus the contributions `received` from beaten opponents.
    """
    matchups = build_matchup_edges(exclude_self_play(games))
    win_edges = matchups.filter("wins > 0").select("username", "opponent", "wins")
    players = materialize(
        win_edges.selectExpr(
            "stack(2, username, wins, 0L, opponent, 0L, wins) AS (name, won, lost)"
        )
        .groupBy(col("name").alias("username"))
        .agg(F.sum("won").alias("wins"), F.sum("lost").alias("losses"))
        .withColumn("received", lit(0.0))
    )
    base_score = uniform_weight = 1 / max(players.count(), 1)
    with pinned(win_edges) as join_edges, IterationCheckpointer() as checkpointer:
        for _ in range(iterations):
            score = base_score + col("received")
            (dangling_mass,) = (
                players.filter("losses = 0").agg(zeroifnull(F.sum(score))).first()
            )
            players = checkpointer.advance(
                _propagate_to_winners(players, damping * score, join_edges)
            )
            base_score = (1 - damping + damping * dangling_mass) * uniform_weight
        score = (base_score + col("received")).alias("score")
        return materialize(players.select("username", score, "wins"))


def _propagate_to_winners(
    players: DataFrame, score: Column, join_edges: EdgeJoin
) -> DataFrame:
    """Split each player's `score` evenly over their losses and sum it per winner as `received`."""
    contributions = players.filter("losses > 0").select(
        col("username").alias("opponent"), (score / col("losses")).alias("per_loss")
    )
    return (
        join_edges(contributions)
        .selectExpr("username", "wins * per_loss AS passed")
        .unionByName(players, allowMissingColumns=True)
        .groupBy("username")
        .agg(
            expr("max(wins) AS wins"),
            expr("max(losses) AS losses"),
            expr("zeroifnull(sum(passed)) AS received"),
        )
    )


def trace_win_chains(games: DataFrame) -> DataFrame:
    """Find each player's shortest path in the win graph to the player with the most wins.

    `via` is the next hop, with ties broken by the smallest username. `distance` and `via` are null
    if no path exists. The breadth-first search runs until the frontier is empty.
    """
    matchups = build_matchup_edges(exclude_self_play(games))
    win_edges = matchups.filter(col("wins") > 0)
    top_winner = (
        win_edges.groupBy("username")
        .agg(F.sum("wins").alias("wins"))
        .orderBy(desc("wins"), "username")
        .limit(1)
    )
    frontier = materialize(
        top_winner.selectExpr("username", "0 AS distance", "string(NULL) AS via")
    )
    pruned_levels, recent_levels = [], [frontier]
    while not frontier.isEmpty():
        next_hops = frontier.selectExpr(
            "username AS opponent", "distance + 1 AS distance"
        )
        frontier = materialize(
            win_edges.join(next_hops, "opponent")
            .groupBy("username", "distance")
            .agg(F.min("opponent").alias("via"))
            .join(union_all(recent_levels), "username", "left_anti")
        )
        if len(recent_levels) == _STEPS_PER_PRUNING:
            unvisited_edges = win_edges.join(
                union_all(recent_levels), "username", "left_anti"
            )
            win_edges = materialize(unvisited_edges.select("username", "opponent"))
            pruned_levels = pruned_levels + recent_levels
            recent_levels = []
        recent_levels.append(frontier)
    return (
        matchups.select("username")
        .distinct()
        .join(union_all(pruned_levels + recent_levels), "username", "left")
    )


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players so that wins over strong opponents outweigh many easy wins."""
    return rank_by_wins(load_games(spark, data_dir))


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's distance in the win graph to the player with the most wins."""
    return trace_win_chains(load_games(spark, data_dir))
