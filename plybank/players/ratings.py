"""Platform-reported ratings: monthly history per account and cross-platform conversion."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from plybank.functions.keys import normalise_username
from plybank.functions.times import month_start, calendar_months_between
from plybank.operators.accounts import (
    ACCOUNT_KEY,
    get_account_owners,
    get_tracked_accounts,
)
from plybank.operators.games import load_games, explode_sides
from plybank.sources.inputs import read_input
from plybank.sources.schemas import SITE_C, SITE_L
from plybank.sources.scratch import materialize

MIN_PERSONS_FOR_FIT = 3


def _get_rated_sides(games: DataFrame) -> DataFrame:
    rated_sides = explode_sides(games).dropna(subset=["rating", "time_class"])
    return rated_sides.withColumn("account", normalise_username("username"))


def forward_fill_monthly_ratings(
    games: DataFrame, tracked_players: DataFrame
) -> DataFrame:
    """Return each tracked account's last rating per time class and month, forward-filling gaps."""
    month = col("month")
    active_months = (
        _get_rated_sides(games)
        .groupBy(
            *ACCOUNT_KEY, "time_class", month_start(col("game_end_time")).alias("month")
        )
        .agg(
            count("*").alias("games"),
            F.max(struct("game_end_time", "rating")).alias("last"),
        )
        .join(get_tracked_accounts(tracked_players), ACCOUNT_KEY, "left_semi")
    )
    next_active = lead(month).over(
        Window.partitionBy(*ACCOUNT_KEY, "time_class").orderBy(month)
    )
    spans = active_months.withColumn(
        "idle_months", zeroifnull(calendar_months_between(month, next_active) - 1)
    )
    return spans.withColumn("later", explode(sequence(lit(0), "idle_months"))).select(
        *ACCOUNT_KEY,
        "time_class",
        add_months(month, "later").alias("month_start"),
        when(col("later") == 0, col("games")).otherwise(0).alias("games"),
        "last.rating",
    )


def fit_rating_conversion(games: DataFrame, tracked_players: DataFrame) -> DataFrame:
    """Fit a least-squares regression of mean site L rating on mean site C rating per time class.

    Each person rated on both platforms is one observation, regardless of their game count.
    """
    account_totals = (
        _get_rated_sides(games)
        .groupBy(*ACCOUNT_KEY, "time_class")
        .agg(F.sum("rating").alias("rating_sum"), count("*").alias("ratings"))
    )

    def mean_rating(platform: str) -> Column:
        on_platform = col("platform") == platform
        return F.sum(when(on_platform, col("rating_sum"))) / F.sum(
            when(on_platform, col("ratings"))
        )

    person_ratings = materialize(
        account_totals.join(get_account_owners(tracked_players), ACCOUNT_KEY)
        .groupBy("person_id", "time_class")
        .agg(mean_rating(SITE_C).alias("x"), mean_rating(SITE_L).alias("y"))
        .dropna()
    )
    coefficients = (
        person_ratings.groupBy("time_class")
        .agg(
            count("*").alias("persons"),
            regr_slope("y", "x").alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            (F.min("x") < F.max("x")).alias("spread"),
        )
        .filter(col("spread") & (col("persons") >= MIN_PERSONS_FOR_FIT))
    )
    residual = col("y") - col("intercept") - col("slope") * col("x")
    return (
        person_ratings.join(coefficients, "time_class")
        .groupBy("time_class", "persons", "slope", "intercept")
        .agg(sqrt(avg(residual * residual)).alias("rmse"))
    )


def monthly_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly rating history for each tracked account and time class."""
    tracked_players = read_input(spark, data_dir, "tracked_players")
    return forward_fill_monthly_ratings(load_games(spark, data_dir), tracked_players)


def cross_platform_rating_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a conversion from site C to site L ratings using people rated on both platforms."""
    tracked_players = read_input(spark, data_dir, "tracked_players")
    return fit_rating_conversion(load_games(spark, data_dir), tracked_players)
