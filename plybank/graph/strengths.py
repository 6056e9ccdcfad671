"""Rate players from both sites on a common scale using only game results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, to_date, trunc

from plybank.functions.results import expected_score, white_score
from plybank.graph.edges import as_opponent, build_matchup_edges, pinned_on_grid
from plybank.operators.games import exclude_self_play, load_games
from plybank.sources.scratch import IterationCheckpointer, materialize

INITIAL_RATING = 1500.0
# With n games in a rating period, the effective K-factor is min(K_FACTOR, MAX_PERIOD_K / n).
K_FACTOR = 20
MAX_PERIOD_K = 700


def replay_elo(games: DataFrame) -> DataFrame:
    """Compute Elo ratings by replaying all games, with calendar quarters as rating periods.

    Every game uses the ratings from the start of its quarter, so each quarter is one parallel step.
    Pairings are partitioned by quarter so that each step reads only its own partition.
    """
    pairings = materialize(
        exclude_self_play(games)
        .groupBy(
            trunc(to_date("game_end_time"), "quarter").alias("quarter"),
            col("white_username").alias("username"),
            col("black_username").alias("opponent"),
        )
        .agg(count("*").alias("games"), F.sum(white_score()).alias("points")),
        partition_by="quarter",
    )
    ratings = pairings.limit(0).selectExpr(
        "username", "0D AS rating", "games", "0 AS periods"
    )
    with IterationCheckpointer() as checkpointer:
        for quarter in sorted(pairings.agg(collect_set("quarter")).first()[0]):
            quarter_pairings = pairings.filter(col("quarter") == quarter)
            ratings = checkpointer.advance(
                _update_ratings_for_period(ratings, quarter_pairings)
            )
        return materialize(ratings)


def _update_ratings_for_period(ratings: DataFrame, pairings: DataFrame) -> DataFrame:
    rated_pairings = (
        pairings.join(ratings.select("username", "rating"), "username", "left")
        .join(as_opponent(ratings, "rating"), "opponent", "left")
        .fillna(INITIAL_RATING, ["rating", "opponent_rating"])
    )
    expected_points = col("games") * expected_score(expr("rating - opponent_rating"))
    residuals = rated_pairings.withColumn(
        "surplus", col("points") - expected_points
    ).selectExpr(
        "stack(2, username, surplus, opponent, -surplus) AS (username, surplus)",
        "games",
        "games AS new_games",
    )
    rating_delta = f"least({K_FACTOR}, {MAX_PERIOD_K} / sum(new_games)) * sum(surplus)"
    return (
        residuals.unionByName(ratings, allowMissingColumns=True)
        .groupBy("username")
        .agg(
            expr(
                f"coalesce(max(rating), {INITIAL_RATING}D) + coalesce({rating_delta}, 0) AS rating"
            ),
            expr("sum(games) AS games"),
            expr("coalesce(max(periods), 0) + int(count(new_games) > 0) AS periods"),
        )
    )


def estimate_strengths(games: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate Bradley-Terry strengths by minorisation-maximisation (Hunter, 2004).

    Each player gets one virtual win and one virtual loss against an anchor opponent of strength 1.
    This keeps the estimates finite for unbeaten and winless players and fixes the scale.
    """
    matchups = build_matchup_edges(exclude_self_play(games))
    pairs = matchups.filter("username < opponent").select(
        "username", "opponent", "games"
    )
    players = materialize(
        matchups.groupBy("username").agg(
            lit(1.0).alias("strength"),
            F.sum("points").alias("points"),
            F.sum("games").alias("games"),
        )
    )
    with pinned_on_grid(
        pairs, "strength"
    ) as join_strengths, IterationCheckpointer() as checkpointer:
        for _ in range(iterations):
            players = checkpointer.advance(
                _update_strengths(players, join_strengths(players))
            )
        return materialize(players)


def _update_strengths(players: DataFrame, pairs: DataFrame) -> DataFrame:
    opponent_terms = pairs.selectExpr(
        "explode(array(username, opponent)) AS username",
        "games / (strength + opponent_strength) AS exposure",
    )
    anchor_terms = players.selectExpr("*", "2 / (strength + 1) AS exposure")
    return (
        opponent_terms.unionByName(anchor_terms, allowMissingColumns=True)
        .groupBy("username")
        .agg(
            expr("(max(points) + 1) / sum(exposure) AS strength"),
            expr("max(points) AS points"),
            expr("max(games) AS games"),
        )
    )


def unified_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one Elo rating per player across both sites, ignoring the sites' own ratings."""
    return replay_elo(load_games(spark, data_dir))


def pairwise_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player strengths jointly from all results, adjusting for opponent strength."""
    return estimate_strengths(load_games(spark, data_dir))
