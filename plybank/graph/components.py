"""Connected components of the opponent graph, within which ratings are comparable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, min_by, xxhash64

from plybank.graph.edges import build_matchup_edges
from plybank.operators.games import load_games
from plybank.operators.matching import join_summary
from plybank.sources.scratch import IterationCheckpointer, materialize

# Reusing a hash seed lets the leader of a contracted group keep absorbing its new neighbours.
_STEPS_PER_HASH = 4


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` that has a `neighbour` to the `leader` of its connected component.

    `edges` must contain both directions and is read several times. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the smallest hash
    until no edges remain. Each new hash seed removes a constant fraction of the nodes, so even a
    long path takes only a logarithmic number of steps.
    """
    leader_mappings = []
    with IterationCheckpointer() as checkpointer:
        while not leader_mappings or not edges.isEmpty():
            leader_mappings.append(
                _choose_leaders(edges, seed=len(leader_mappings) // _STEPS_PER_HASH)
            )
            edges = checkpointer.advance(_contract_edges(edges, leader_mappings[-1]))
    return _compose_leader_mappings(leader_mappings)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.withColumn("candidate", explode(array("node", "neighbour")))
    leader = min_by("candidate", xxhash64("candidate", lit(seed)))
    return materialize(candidates.groupBy("node").agg(leader.alias("leader")))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders, "node")
        .join(leaders.toDF("neighbour", "neighbour_leader"), "neighbour")
        .filter("leader <> neighbour_leader")
        .selectExpr("leader AS node", "neighbour_leader AS neighbour")
        .distinct()
    )


def _compose_leader_mappings(leader_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node in the first mapping to its final leader, smallest joins first."""
    resolved = leader_mappings[-1]
    for mapping in reversed(leader_mappings[:-1]):
        joined = mapping.join(resolved.toDF("leader", "final_leader"), "leader", "left")
        resolved = joined.selectExpr("node", "coalesce(final_leader, leader) AS leader")
    return resolved


def find_components(games: DataFrame) -> DataFrame:
    """Return each player's connected component, labelled by its smallest username, and its size."""
    edges = build_matchup_edges(games).selectExpr(
        "username AS node", "opponent AS neighbour"
    )
    players = edges.groupBy("node").agg(col("node").alias("leader"))
    leaders = find_connected_components(edges.filter("node <> neighbour"))
    members = materialize(
        _compose_leader_mappings([players, leaders]).toDF("username", "leader")
    )
    components = members.groupBy("leader").agg(
        F.min("username").alias("component"), count("*").alias("component_size")
    )
    return join_summary(members, components, ["leader"]).drop("leader")


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player to a connected component of the opponent graph."""
    return find_components(load_games(spark, data_dir))
