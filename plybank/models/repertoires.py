"""Find similar players and recommend openings based on opening repertoires."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    struct,
    year,
    zeroifnull,
)

from plybank.functions.names import opening_family
from plybank.operators.games import load_games, explode_sides
from plybank.operators.matching import join_summary
from plybank.operators.neighbours import BLOCK_SIZE, find_nearest_sets
from plybank.operators.ranking import top_n_per_key
from plybank.sources.schemas import SITE_L
from plybank.sources.scratch import materialize

# Prior strength, in repertoire entries, for smoothing each peer group towards the global average.
PRIOR_ENTRIES = 200


def find_similar_players(
    games: DataFrame,
    top_n: int = 5,
    min_openings: int = 10,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the most similar same-site repertoires for each account with at least `min_openings`.

    Each such account gets `top_n` rows, padded with a null neighbour and similarity 0 if needed. A
    repertoire is a set of opening names, so its size is bounded by the number of distinct openings
    regardless of the player's game count.
    """
    repertoires = materialize(
        explode_sides(games.dropna(subset="opening"))
        .selectExpr(
            "platform AS pool", "username AS item", "xxhash64(opening) AS token"
        )
        .distinct()
        .groupBy("pool", "item")
        .agg(collect_list("token").alias("tokens"))
        .filter(size("tokens") >= min_openings)
    )
    neighbours = find_nearest_sets(
        repertoires.withColumn("side", col("item")), top_n, block_size
    )
    ranks = repertoires.selectExpr(
        "pool", "item", f"explode(sequence(1, {top_n})) AS place"
    )
    return ranks.join(neighbours, ranks.columns, "left").select(
        col("pool").alias("platform"),
        col("item").alias("username"),
        "place",
        "neighbour",
        zeroifnull("similarity").alias("similarity"),
    )


def suggest_openings(
    games: DataFrame, top_n: int = 5, min_games: int = 10
) -> DataFrame:
    """Recommend unplayed openings to each player with at least `min_games`, based on their peers.

    Peers are players with the same most played opening family. Within a peer group, an opening is
    scored by its overall player count times the group's lift for its family. A game with the same
    username on both sides is counted once.

    For a player with n played openings, the first n + `top_n` entries of a ranking include `top_n`
    unplayed ones, so only those are joined. The global ranking is the fallback when the peer
    ranking has too few entries.
    """
    repertoires = materialize(
        explode_sides(games.dropna(subset="opening"))
        .filter("colour = 'white' OR username <> opponent")
        .groupBy("username", "opening")
        .agg(count("*").alias("games"), opening_family(col("opening")).alias("family"))
    )
    players = materialize(
        _assign_peer_groups(repertoires).filter(col("games") >= min_games)
    )
    popularity = repertoires.groupBy("opening", "family").agg(count("*").alias("reach"))

    positions = explode(sequence(lit(1), col("openings") + top_n)).alias("position")
    ranks = players.select("username", "peers", positions)
    peer_candidates = join_summary(
        ranks, _peer_rankings(repertoires, players, popularity), ["peers", "position"]
    )
    global_candidates = join_summary(
        ranks, _rank_openings(popularity, col("reach")), ["position"]
    )
    candidates = (
        peer_candidates.withColumnRenamed("position", "peer_position")
        .unionByName(global_candidates, allowMissingColumns=True)
        .groupBy("username", "opening")
        .agg(
            F.min("peer_position").alias("peer_position"),
            F.min("position").alias("position"),
        )
        .join(repertoires, ["username", "opening"], "left_anti")
    )
    order_by = [asc_nulls_last("peer_position"), "position"]
    recommendations = top_n_per_key(candidates, ["username"], order_by, top_n)
    return recommendations.select("username", "place", "opening")


def _assign_peer_groups(repertoires: DataFrame) -> DataFrame:
    family_counts = repertoires.groupBy("username", "family").agg(
        F.sum("games").alias("games"), count("*").alias("openings")
    )
    return family_counts.groupBy("username").agg(
        max_by("family", struct("games", "family")).alias("peers"),
        F.sum("games").alias("games"),
        F.sum("openings").alias("openings"),
    )


def _peer_rankings(
    repertoires: DataFrame, players: DataFrame, popularity: DataFrame
) -> DataFrame:
    total_entries = popularity.agg(F.sum("reach")).scalar()
    baseline = popularity.groupBy("family").agg(F.sum("reach").alias("entries"))
    baseline = baseline.select(
        "family", (col("entries") / total_entries).alias("average_share")
    )
    peer_openings = repertoires.join(players.select("username", "peers"), "username")
    peer_counts = (
        peer_openings.groupBy("peers", "family").count().join(baseline, "family")
    )
    # Within a peer group, this is proportional to the family's smoothed share / its global share.
    lift = col("count") / col("average_share") + PRIOR_ENTRIES
    return _rank_openings(
        peer_counts.join(popularity, "family"), lift * col("reach"), "peers"
    )


def _rank_openings(openings: DataFrame, score: Column, *keys: str) -> DataFrame:
    """Rank openings by descending score. Each window partition has at most one row per opening."""
    position = row_number().over(
        Window.partitionBy(*keys).orderBy(score.desc(), "opening")
    )
    return openings.select(*keys, "opening", position.alias("position"))


def similar_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar repertoires for each account.

    Useful for finding training partners or possible alternate accounts.
    """
    return find_similar_players(load_games(spark, data_dir))


def recommend_openings(
    spark: SparkSession, data_dir: str, train_before: int = 2021
) -> DataFrame:
    """Recommend five new openings per active site L player, using games before `train_before`."""
    games = load_games(spark, data_dir)
    is_training = (col("platform") == SITE_L) & (year("game_end_time") < train_before)
    return suggest_openings(games.filter(is_training))
