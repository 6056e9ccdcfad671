"""Build and partition the edge lists used by the graph algorithms."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from plybank.operators.games import explode_sides
from plybank.session import overridden, get_shuffle_partitions
from plybank.sources.scratch import materialize

MIN_EDGES_PER_TASK = 50_000
_CELLS_PER_TASK = 4

# Joins a DataFrame with one row per `opponent` to the edges on that key.
EdgeJoin = Callable[[DataFrame], DataFrame]


def build_matchup_edges(games: DataFrame) -> DataFrame:
    """Materialize `games`, `wins` and `points` per (`username`, `opponent`), in both directions."""
    return materialize(
        explode_sides(games)
        .groupBy("username", "opponent")
        .agg(
            count("*").alias("games"),
            count_if(col("score") == 1).alias("wins"),
            F.sum("score").alias("points"),
        )
    )


def as_opponent(players: DataFrame, value: str) -> DataFrame:
    """Select `username` as the join key `opponent`, and `value` as `opponent_<value>`."""
    return players.selectExpr("username AS opponent", f"{value} AS opponent_{value}")


@contextmanager
def pinned(edges: DataFrame) -> Iterator[EdgeJoin]:
    """Partition and cache materialized edges so each iteration shuffles only per-player values.

    Skewed keys (opponents with more than one partition's share of the edges) are salted across all
    partitions. There are fewer skewed keys than partitions. Lost cached partitions are reread from
    storage. Values are shuffled because a broadcast would go through the driver every iteration.
    """
    edge_count = edges.count()
    num_partitions = _edge_partition_count(edges, edge_count)
    skewed_keys = (
        edges.groupBy("opponent")
        .count()
        .filter(col("count") > edge_count / num_partitions)
        .collect()
    )
    num_salts = when(
        col("opponent").isin([row.opponent for row in skewed_keys]), num_partitions
    ).otherwise(1)
    all_salts = explode(sequence(lit(0), num_salts - 1))

    join_keys = ["opponent", "salt"]
    salted_edges = edges.withColumn("salt", pmod(F.hash("username"), num_salts))
    with _cached(
        salted_edges.repartition(num_partitions, *join_keys).sortWithinPartitions(
            join_keys
        )
    ) as cached_edges:
        yield lambda values: cached_edges.join(
            values.withColumn("salt", all_salts).hint("merge"), join_keys
        )


@contextmanager
def pinned_on_grid(
    edges: DataFrame, value: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like `pinned`, but join a per-player `value` to both endpoints of each edge.

    Uses 2D edge partitioning: the hashes of an edge's endpoints select a cell in a square grid.
    Each player's value is replicated to one row and one column of cells, which also spreads skewed
    keys across many partitions.
    """
    spark = edges.sparkSession
    num_partitions = _edge_partition_count(edges, edges.count())
    grid_size = isqrt(_CELLS_PER_TASK * num_partitions)

    def hash_bucket(player_col: str) -> Column:
        return pmod(xxhash64(player_col), lit(grid_size))

    def join_endpoint_values(players: DataFrame) -> DataFrame:
        replicated = players.select(
            "username", value, explode(sequence(lit(0), lit(grid_size - 1)))
        )
        player_bucket = hash_bucket("username")
        other_bucket = col("col")
        player_values = replicated.select(
            (player_bucket * grid_size + other_bucket).alias("cell"), "username", value
        )
        opponent_values = replicated.select(
            other_bucket * grid_size + player_bucket, "username", value
        )
        opponent_values = opponent_values.toDF("cell", "opponent", f"opponent_{value}")
        joined = cached_edges.join(
            player_values.hint("shuffle_hash"), ["cell", "username"]
        )
        return joined.join(opponent_values.hint("shuffle_hash"), ["cell", "opponent"])

    grid_edges = edges.withColumn(
        "cell", hash_bucket("username") * grid_size + hash_bucket("opponent")
    )
    # Without this setting, Spark would reshuffle the edges on the full key of each join.
    with overridden(spark, {"spark.sql.requireAllClusterKeysForCoPartition": False}):
        with _cached(
            grid_edges.repartition(max(num_partitions, 2), "cell")
        ) as cached_edges:
            yield join_endpoint_values


def _edge_partition_count(edges: DataFrame, edge_count: int) -> int:
    return min(
        edge_count // MIN_EDGES_PER_TASK + 1, get_shuffle_partitions(edges.sparkSession)
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    rows.persist()
    try:
        # Populate the cache eagerly; the planner does not know its partitioning until then.
        rows.write.format("noop").mode("overwrite").save()
        yield rows
    finally:
        rows.unpersist()
