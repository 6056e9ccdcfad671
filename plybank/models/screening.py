"""Screen accounts for anomalous play, to decide whose games to exclude from a game bank.

Each signal is a z-score: the number of standard deviations by which an account exceeds the expected
value for its game count. A high score warrants review but does not prove cheating.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    log,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from plybank.functions import moves
from plybank.functions.keys import normalise_username
from plybank.functions.results import expected_score
from plybank.operators.accounts import ACCOUNT_KEY
from plybank.operators.games import (
    SIDE_COLUMNS,
    deduplicate_games_with_bare_moves,
    load_staged_games,
    explode_sides,
)
from plybank.operators.matching import join_summary
from plybank.sources.scratch import materialize

QUICK_LOSS_PLIES = 10
# Move sequences of at least this length are assumed not to repeat by chance.
SCRIPTED_PLIES = 20

# SQL predicates for events that are counted per account and compared with the site-wide rate.
_COUNTED_SIGNALS = {
    "quick_losses": f"score = 0 AND plies BETWEEN 1 AND {QUICK_LOSS_PLIES}",
    "scripted_games": "scripted",
    "cheat_forfeits": "score = 0 AND termination = 'cheat'",
}
SIGNALS = ("overperformance", "fed_wins", *_COUNTED_SIGNALS)


def score_accounts(staged_games: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each account's signals, their maximum (`suspicion`) and any that reach `threshold`.

    - `overperformance`: points above the rating-based expectation, e.g. from engine assistance.
    - `fed_wins`: the highest overperformance against any single opponent (boosting).
    - `quick_losses`: losses within a few plies, e.g. from sandbagging.
    - `scripted_games`: games with exactly the same moves as another game.
    - `cheat_forfeits`: games forfeited because the site detected cheating.
    """
    accounts = materialize(_aggregate_account_stats(staged_games))
    site_rates = accounts.groupBy("platform").agg(
        *(
            (F.sum(name) / F.sum("games")).alias(f"{name}_rate")
            for name in _COUNTED_SIGNALS
        )
    )
    z_scores = {
        name: _poisson_excess(col(name), col(f"{name}_rate") * col("games"))
        for name in _COUNTED_SIGNALS
    }
    scored = join_summary(accounts, site_rates, ["platform"]).withColumns(z_scores)
    suspicion = greatest(*SIGNALS)
    reasons = concat_ws(",", *(when(col(name) >= threshold, name) for name in SIGNALS))
    return scored.select(
        *ACCOUNT_KEY,
        "games",
        *SIGNALS,
        suspicion.alias("suspicion"),
        (suspicion >= threshold).alias("flagged"),
        reasons.alias("reasons"),
    )


def _aggregate_account_stats(staged_games: DataFrame) -> DataFrame:
    plies = moves.ply_count(col("bare_moves"))
    games = materialize(
        deduplicate_games_with_bare_moves(staged_games).select(
            "platform",
            *SIDE_COLUMNS,
            "termination",
            plies.alias("plies"),
            xxhash64("bare_moves").alias("move_list"),
        )
    )
    by_move_list = games.filter(col("plies") >= SCRIPTED_PLIES).groupBy("move_list")
    repeated_move_lists = by_move_list.agg((count("*") > 1).alias("scripted")).filter(
        "scripted"
    )
    expected = expected_score(col("rating").cast("double") - col("opponent_rating"))
    matchup_stats = (
        explode_sides(join_summary(games, repeated_move_lists, ["move_list"], "left"))
        .groupBy(
            "platform",
            normalise_username("username").alias("account"),
            normalise_username("opponent"),
        )
        .agg(
            count("*").alias("games"),
            F.sum(col("score") - expected).alias("surplus"),
            F.sum(expected * (1 - expected)).alias("variance"),
            *(
                count_if(expr(event)).alias(name)
                for name, event in _COUNTED_SIGNALS.items()
            ),
        )
    )
    return matchup_stats.groupBy(ACCOUNT_KEY).agg(
        F.sum("games").alias("games"),
        _z_score(F.sum("surplus"), F.sum("variance")).alias("overperformance"),
        F.max(_z_score(col("surplus"), col("variance"))).alias("fed_wins"),
        *(F.sum(name).alias(name) for name in _COUNTED_SIGNALS),
    )


def _z_score(residual: Column, variance: Column) -> Column:
    """Compute a z-score, adding 1 to the variance so a single upset does not score as extreme."""
    return zeroifnull(residual / sqrt(variance + 1))


def _poisson_excess(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, or 0 if `observed` does not exceed `expected`.

    The deviance residual remains approximately normal for rare events.
    """
    deviance = 2 * (observed * log(observed / expected) - observed + expected)
    return when(observed > expected, sqrt(F.abs(deviance))).otherwise(0.0)


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for every account."""
    return score_accounts(load_staged_games(spark, data_dir))
