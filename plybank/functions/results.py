"""Expressions for a game's winner, termination reason and score."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

COLOURS = ("white", "black")

# Decisive endings: normalised reason -> (site L status code, site C termination text suffix).
DECISIVE_ENDINGS = {
    "checkmate": ("mate", "won by checkmate"),
    "resignation": ("resign", "won by resignation"),
    "time": ("outoftime", "won on time"),
    "abandoned": ("timeout", "game abandoned"),
}


def winner_from_results(white_result: Column, black_result: Column) -> Column:
    """Derive the winner from site C's per-side result codes; null for unmapped results."""

    def either_side_has(code: str) -> Column:
        return lit(code).isin(white_result, black_result)

    return (
        when(white_result == "win", "white")
        .when(black_result == "win", "black")
        .when(either_side_has("agree"), "draw")
        .when(either_side_has("stalemate"), "stalemate")
    )


def winner_from_status(winner: Column, status: Column) -> Column:
    """Return site L's winning colour, falling back to `status` if `winner` is an empty string."""
    return when(winner.isin(*COLOURS), winner).when(winner == "", status)


def white_score() -> Column:
    """Return white's score from the `winner` column: 1 for a win, 0 for a loss, otherwise 0.5."""
    winner = col("winner")
    return when(winner == "white", 1.0).when(winner == "black", 0.0).otherwise(0.5)


def count_wins(colour: str) -> Column:
    """Count the games won by `colour`, as an aggregate aliased `<colour>_wins`."""
    return count_if(col("winner") == colour).alias(f"{colour}_wins")


def expected_score(rating_diff: Column) -> Column:
    """Return the Elo expected score of a player rated `rating_diff` above the opponent."""
    return 1 / (1 + F.pow(10.0, -rating_diff / 400))


def termination_reason(termination: Column) -> Column:
    """Map both sites' termination values to a common set of reasons."""
    reason = when(termination.isNull(), "unknown")
    for name, (code, suffix) in DECISIVE_ENDINGS.items():
        reason = reason.when((termination == code) | termination.endswith(suffix), name)
    is_draw = termination.isin("draw", "stalemate") | termination.startswith(
        "Game drawn"
    )
    return reason.when(is_draw, "draw").otherwise("other")
