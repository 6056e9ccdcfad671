"""Detect communities of players who mostly play each other, such as clubs."""

import logging
from itertools import count
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when, xxhash64

from plybank.graph.edges import EdgeJoin, as_opponent, build_matchup_edges, pinned
from plybank.operators.games import exclude_self_play, load_games
from plybank.operators.matching import force_skew_join_optimization, join_summary
from plybank.sources.scratch import IterationCheckpointer, materialize, materialized

log = logging.getLogger(__name__)


def find_communities(
    games: DataFrame, resolution: float = 1.0, min_gain: float = 1e-3, patience: int = 3
) -> DataFrame:
    """Return each player's community, labelled by its smallest username, and its cohesion.

    Players move to the community with the highest modularity gain, as in the first phase of the
    Louvain method (Blondel et al., 2008). Modularity discounts the games that a high-volume
    community would get by chance, so an account that plays everyone does not merge all
    communities. Iteration stops when no player has a better community, or when modularity improves
    by less than `min_gain` in total over `patience` iterations. The best assignment seen is
    returned. A higher `resolution` gives smaller communities.

    `games_inside` counts the player's games within the community, and `cohesion` is the share of
    such games across all of the community's players.
    """
    edges = build_matchup_edges(games).select("username", "opponent", "games")
    volumes = edges.groupBy("username").agg(F.sum("games").alias("volume"))
    initial_labels = dict.fromkeys(("circle", "best_circle"), col("username"))
    players = materialize(volumes.withColumns(initial_labels))
    total_volume = players.agg(F.sum("volume")).first()[0] or 1
    force_skew_join_optimization(games.sparkSession)
    best_modularities = [-inf] * patience
    with pinned(edges) as join_edges, IterationCheckpointer() as checkpointer:
        for iteration in count():
            with materialized(
                players.groupBy("circle").sum("volume")
            ) as community_volumes:
                updated_players = _sweep(
                    join_edges,
                    players,
                    community_volumes,
                    resolution / total_volume,
                    seed=iteration,
                )
                players = checkpointer.advance(updated_players)
            surplus, unconverged_count = players.agg(
                F.sum("surplus"), count_if("restless")
            ).first()
            best_modularities.append(
                max(best_modularities[-1], (surplus or 0) / total_volume)
            )
            if best_modularities[-1] > best_modularities[-2]:
                players = players.withColumn("best_circle", col("last_circle"))
            if (
                not unconverged_count
                or best_modularities[-1] - best_modularities[-1 - patience] < min_gain
            ):
                log.info(
                    "modularity has settled at %.4f after %d sweeps",
                    best_modularities[-1],
                    iteration + 1,
                )
                return _summarise_communities(
                    join_edges, players.selectExpr("username", "best_circle AS circle")
                )


def _sweep(
    join_edges: EdgeJoin,
    players: DataFrame,
    community_volumes: DataFrame,
    null_model_scale: float,
    seed: int,
) -> DataFrame:
    """Run one synchronous Louvain local-moving iteration over all players.

    Two players who select each other's community would oscillate forever. To prevent this, a move
    to a higher-volume community is always applied, and any other move with a hash-based
    probability of 1/3. `surplus` is a player's games within `last_circle` minus the number
    expected by chance; its sum divided by the total volume is the modularity.
    """
    community_weights = (
        join_edges(as_opponent(players, "circle"))
        .selectExpr("username", "opponent_circle AS choice", "games")
        .unionByName(players.selectExpr("username", "circle AS choice", "0L AS games"))
        .groupBy("username", "choice")
        .agg(F.sum("games").alias("games"))
    )
    # Without the merge hints, Spark would broadcast both tables via the driver on every iteration.
    candidate_volumes = community_volumes.toDF("choice", "choice_volume").hint("merge")
    candidates = community_weights.join(candidate_volumes, "choice").join(
        players.hint("merge"), "username"
    )

    is_current = col("choice") == col("circle")
    volume_without_player = col("choice_volume") - when(
        is_current, col("volume")
    ).otherwise(0)
    gain = col("games") - lit(null_model_scale) * col("volume") * volume_without_player
    best_candidates = candidates.groupBy(
        "username", "volume", "circle", "best_circle"
    ).agg(
        F.min(struct(-gain, ~is_current, "choice", "choice_volume")).alias("best"),
        F.max(when(is_current, col("choice_volume"))).alias("circle_volume"),
        F.max(when(is_current, col("games"))).alias("inside"),
    )
    is_sampled = xxhash64("username", lit(str(seed))) % 3 == 0
    should_move = (col("best.choice_volume") > col("circle_volume")) | is_sampled
    return best_candidates.select(
        "username",
        "volume",
        when(should_move, col("best.choice")).otherwise(col("circle")).alias("circle"),
        (col("best.choice") != col("circle")).alias("restless"),
        col("circle").alias("last_circle"),
        (col("inside") - null_model_scale * col("volume") * col("circle_volume")).alias(
            "surplus"
        ),
        "best_circle",
    )


def _summarise_communities(join_edges: EdgeJoin, players: DataFrame) -> DataFrame:
    internal_games = when(
        col("circle") == col("opponent_circle"), col("games")
    ).otherwise(0)
    members = materialize(
        join_edges(as_opponent(players, "circle"))
        .join(players.hint("merge"), "username")
        .groupBy("username", "circle")
        .agg(F.sum("games").alias("games"), F.sum(internal_games).alias("games_inside"))
    )
    communities = members.groupBy("circle").agg(
        F.min("username").alias("community"),
        F.count("*").alias("community_size"),
        (F.sum("games_inside") / F.sum("games")).alias("cohesion"),
    )
    return join_summary(members.hint("merge"), communities, ["circle"]).select(
        "username", "community", "community_size", "games", "games_inside", "cohesion"
    )


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player to a community of regular opponents."""
    return find_communities(exclude_self_play(load_games(spark, data_dir)))
