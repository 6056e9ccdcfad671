"""Player activity over time: win streaks, sessions and cohort retention.

Games can be heavily skewed towards one account, so no window spans all of a player's games. They
are pre-aggregated by hour, half hour or month, so the time range bounds the rows per player.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lag,
    lit,
    row_number,
    when,
)

from plybank.functions.times import epoch_seconds, month_start, calendar_months_between
from plybank.operators.games import exclude_self_play, load_games, explode_sides
from plybank.operators.ranking import first_per_key

# These games last for days, so their end times do not show when a player was active.
SLOW_TIME_CLASSES = ("daily", "correspondence")
_SECONDS_PER_HOUR = 3600


def find_longest_streaks(games: DataFrame) -> DataFrame:
    """Return each winner's longest win streak across both colours, taking the earliest on ties."""
    player_window = Window.partitionBy("username")
    streak_id = count_if(col("setbacks") > 0).over(
        player_window.orderBy("hour", "setbacks")
    )
    streaks = (
        _compute_hourly_streaks(games)
        .withColumn("streak", streak_id)
        .groupBy("username", "streak")
        .agg(
            F.sum("wins").alias("wins"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
        .filter(col("wins") > 0)
    )
    return first_per_key(streaks, ["username"], [desc("wins"), "streak"]).drop("streak")


def _compute_hourly_streaks(games: DataFrame) -> DataFrame:
    """Return up to three streaks per player and hour, keyed by `setbacks` (non-wins so far).

    Streak 0 continues from earlier hours and the last streak may continue into later ones. The
    streaks in between are complete, so only the longest can affect the result.
    """
    is_win = col("score") == 1
    hour_window = Window.partitionBy("username", "hour")
    ordered_window = hour_window.orderBy(
        "game_end_time", "white_username", "black_username"
    )
    streaks = (
        explode_sides(exclude_self_play(games))
        .withColumn(
            "hour", floor(epoch_seconds(col("game_end_time")) / _SECONDS_PER_HOUR)
        )
        .withColumn("setbacks", count_if(~is_win).over(ordered_window))
        .groupBy("username", "hour", "setbacks")
        .agg(
            count_if(is_win).alias("wins"),
            F.min(when(is_win, col("game_end_time"))).alias("started_at"),
            F.max(when(is_win, col("game_end_time"))).alias("ended_at"),
        )
    )
    is_longest = row_number().over(hour_window.orderBy(desc("wins"), "setbacks")) == 1
    is_boundary = col("setbacks").isin(0, F.max("setbacks").over(hour_window))
    return streaks.withColumn("matters", is_longest | is_boundary).filter("matters")


def sessionize_games(games: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Group each account's live games into sessions with end times at most `max_gap_seconds` apart.

    Games in one time bucket of that length always share a session, so buckets are aggregated first.
    """
    is_slow = coalesce(col("time_class").isin(*SLOW_TIME_CLASSES), lit(False))
    time_bucket = floor(epoch_seconds(col("game_end_time")) / (max_gap_seconds + 1))
    bucket_stats = (
        explode_sides(games.filter(~is_slow))
        .groupBy("platform", "username", time_bucket.alias("slot"))
        .agg(
            F.min("game_end_time").alias("started_at"),
            F.max("game_end_time").alias("ended_at"),
            count("*").alias("games"),
            F.sum("score").alias("points"),
        )
    )
    account_window = Window.partitionBy("platform", "username").orderBy("slot")
    gap_seconds = (col("started_at") - lag("ended_at").over(account_window)).cast(
        "bigint"
    )
    return (
        bucket_stats.withColumn("after_break", gap_seconds > max_gap_seconds)
        .withColumn("session", count_if("after_break").over(account_window))
        .groupBy("platform", "username", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("games").alias("games"),
            F.sum("points").alias("points"),
        )
        .drop("session")
    )


def compute_cohort_retention(games: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of accounts grouped by first active month."""
    month = month_start(col("game_end_time")).alias("month")
    active_months = (
        explode_sides(games).select("platform", "username", month).distinct()
    )
    first_month = F.min("month").over(Window.partitionBy("platform", "username"))
    months_later = calendar_months_between(col("cohort_month"), col("month")).alias(
        "months_later"
    )
    cohorts = (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("platform", "cohort_month", months_later)
        .agg(count("*").alias("active_players"))
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_players").over(
        Window.partitionBy("platform", "cohort_month")
    )
    return cohorts.withColumn("cohort_players", cohort_size).withColumn(
        "retention", col("active_players") / col("cohort_players")
    )


def longest_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest win streak."""
    return find_longest_streaks(load_games(spark, data_dir))


def playing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's sessions with their start and end times, game counts and points."""
    return sessionize_games(load_games(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly player retention by platform and first active month."""
    return compute_cohort_retention(load_games(spark, data_dir))
