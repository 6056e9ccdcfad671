"""Impute ratings that are missing from the source data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    second,
    try_divide,
    when,
)

from plybank.functions.keys import normalise_username, game_id
from plybank.functions.times import month_start
from plybank.operators.accounts import ACCOUNT_KEY
from plybank.operators.games import SIDE_COLUMNS, load_games, explode_sides
from plybank.operators.matching import join_summary
from plybank.sources.scratch import materialize

DEFAULT_RATING = 1500.0

_ACCOUNT_MONTH = [*ACCOUNT_KEY, "pool", "month"]


def estimate_ratings(games: DataFrame, is_holdout: Column) -> DataFrame:
    """Estimate a rating for each side whose rating is missing or whose game is in the holdout set.

    Ratings from holdout games are never used, so comparing `rating` with `estimate` measures
    accuracy. The estimate is the account's mean for that time class and month, falling back to its
    time class mean and then its overall mean. An account with no ratings gets the midpoint of its
    opponent's rating and the site mean, since players are paired with similarly rated opponents.
    """
    columns = ("platform", "game_end_time", *SIDE_COLUMNS)
    pool = coalesce("time_class", lit("")).alias("pool")
    flagged_games = materialize(
        games.select(*columns, pool, is_holdout.alias("held_back"))
    )
    sides = explode_sides(flagged_games).withColumns(
        {
            "account": normalise_username("username"),
            "month": month_start(col("game_end_time")),
            "known": when(~col("held_back"), col("rating")),
        }
    )
    site_means = sides.groupBy("platform").agg(
        coalesce(avg("known"), lit(DEFAULT_RATING)).alias("site_mean")
    )
    to_impute = join_summary(
        sides.filter(isnull("known")), _nearest_account_means(sides), _ACCOUNT_MONTH
    )
    midpoint = when(~col("held_back"), (col("opponent_rating") + col("site_mean")) / 2)
    estimate = coalesce("own_mean", midpoint, "site_mean")
    return join_summary(to_impute, site_means, ["platform"]).select(
        game_id().alias("game_id"), "colour", "rating", estimate.alias("estimate")
    )


def _nearest_account_means(sides: DataFrame) -> DataFrame:
    """Return the most specific available mean for each account, pool and month missing a rating."""

    def mean_over(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        return try_divide(
            F.sum("rating_sum").over(window), F.sum("ratings").over(window)
        )

    monthly_stats = sides.groupBy(_ACCOUNT_MONTH).agg(
        F.sum("known").alias("rating_sum"),
        count("known").alias("ratings"),
        bool_or(isnull("known")).alias("wanted"),
    )
    most_specific_mean = coalesce(
        try_divide("rating_sum", "ratings"),
        mean_over(*ACCOUNT_KEY, "pool"),
        "account_mean",
    )
    return (
        monthly_stats.withColumn("account_mean", mean_over(*ACCOUNT_KEY))
        .withColumn("own_mean", most_specific_mean)
        .filter("wanted")
        .select(*_ACCOUNT_MONTH, "own_mean")
    )


def impute_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and holdout ratings, holding out games whose end-time second ends in 0."""
    return estimate_ratings(
        load_games(spark, data_dir), second("game_end_time") % 10 == 0
    )
