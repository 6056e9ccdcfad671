"""Cluster active players into playing styles by their opening moves.

A game's *start* is its first two plies, and a player's feature vector holds the fraction of their
games with each start. Vectors are stored in long format as `(username, start, share)` rows, which
supports any number of distinct starts.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from plybank.functions import moves
from plybank.operators.games import (
    deduplicate_games_with_bare_moves,
    load_staged_games,
    explode_sides,
)
from plybank.sources.scratch import IterationCheckpointer, materialize

# The random projection uses one dimension per bit of a start's hash.
PROJECTED_DIMENSIONS = 64
# Convergence threshold: the maximum fraction of players closer to another cluster's centroid.
MAX_MISPLACED_SHARE = 0.02
SEED = 7
_NEGLIGIBLE = 1e-12


def cluster_styles(
    staged_games: DataFrame, styles: int = 8, min_games: int = 20
) -> DataFrame:
    """Return each active player's `cluster` and squared distance to its centroid.

    Clusters are initialised by k-means on a random projection of the full vectors, then refined
    with exact Lloyd iterations until convergence. Each empty cluster is reseeded with the player
    farthest from their assigned centroid.
    """
    games = deduplicate_games_with_bare_moves(staged_games, depth=2).filter(
        moves.ply_count(col("bare_moves")) == 2
    )
    start = col("bare_moves").alias("start")
    counts = materialize(explode_sides(games).groupBy("username", start).count())
    totals = counts.groupBy("username").agg(F.sum("count").alias("games"))
    active_counts = counts.join(totals.filter(col("games") >= min_games), "username")
    shares = materialize(active_counts.withColumn("share", col("count") / col("games")))
    if shares.isEmpty():
        return shares.selectExpr("username", "games", "0 AS cluster", "0D AS distance")

    assignments = _propose_clusters(shares, styles)
    misplaced_expr = avg((col("nearest") != col("cluster")).cast("int"))
    metrics = [
        misplaced_expr,
        collect_set("cluster"),
        F.max(struct("distance", "username")),
    ]
    with IterationCheckpointer() as checkpointer:
        while True:
            distances = checkpointer.advance(
                _compute_centroid_distances(shares, assignments)
            )
            misplaced_share, used_clusters, outlier = distances.agg(*metrics).first()
            cluster = col("nearest")
            if misplaced_share <= MAX_MISPLACED_SHARE:
                empty_clusters = set(range(styles)) - set(used_clusters)
                if not empty_clusters or outlier.distance <= _NEGLIGIBLE:
                    return materialize(distances.drop("nearest"))
                is_outlier = col("username") == outlier.username
                cluster = when(is_outlier, min(empty_clusters)).otherwise(cluster)
            assignments = distances.select("username", cluster.alias("cluster"))


def _propose_clusters(shares: DataFrame, styles: int) -> DataFrame:
    """Compute initial cluster assignments with k-means on a random projection.

    Each start adds its share to every dimension with a hash-derived sign, which approximately
    preserves relative distances.
    """
    dim_sql = (
        f"sum(share * (getbit(signs, {bit}) - 0.5D))"
        for bit in range(PROJECTED_DIMENSIONS)
    )
    projected = array_to_vector(array(*map(expr, dim_sql))).alias("features")
    hashed = shares.withColumn("signs", xxhash64("start"))
    vectors = materialize(hashed.groupBy("username").agg(projected))
    if vectors.select("features").distinct().limit(2).count() < 2:
        return vectors.select("username", lit(0).alias("cluster"))
    model = KMeans(k=styles, seed=SEED, tol=1e-2, predictionCol="cluster").fit(vectors)
    return materialize(model.transform(vectors).drop("features"))


def _compute_centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each player's exact squared `distance` to their centroid and the `nearest` cluster."""
    sizes = dict(assignments.groupBy("cluster").count().collect())
    share = col("share")
    assigned_shares = shares.join(assignments, "username")
    mean_shares = [
        f"sum(if(cluster = {k}, share, 0)) / {n} AS mean_{k}" for k, n in sizes.items()
    ]
    centroids = materialize(
        assigned_shares.groupBy("start").agg(*map(expr, mean_shares))
    )
    squared_norms = centroids.selectExpr(
        *(f"sum(mean_{k} * mean_{k})" for k in sizes)
    ).first()
    # Expanding |x - m|^2 as x.(x - 2m) + |m|^2 requires only the player's non-zero entries.
    distances = [
        struct(
            (F.sum(share * (share - 2 * col(f"mean_{k}"))) + squared_norm).alias(
                "distance"
            ),
            lit(k).alias("cluster"),
        )
        for k, squared_norm in zip(sizes, squared_norms)
    ]
    by_player = assigned_shares.join(centroids, "start").groupBy(
        "username", "games", "cluster"
    )
    current_dist = F.filter("to_means", lambda x: x["cluster"] == col("cluster"))[0][
        "distance"
    ]
    closest_centroid = array_min("to_means")
    is_closer = closest_centroid["distance"] < current_dist - _NEGLIGIBLE
    nearest_cluster = when(is_closer, closest_centroid["cluster"]).otherwise(
        col("cluster")
    )
    return by_player.agg(array(distances).alias("to_means")).select(
        "username",
        "games",
        "cluster",
        greatest(current_dist, lit(0.0)).alias("distance"),
        nearest_cluster.alias("nearest"),
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players with at least twenty games into eight styles."""
    return cluster_styles(load_staged_games(spark, data_dir))
