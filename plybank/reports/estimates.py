"""Approximate active player counts and rating percentiles from fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    substring_index,
    xxhash64,
)

from plybank.functions.times import month_start
from plybank.operators.games import load_staged_games, load_games
from plybank.sources.warehouse import Warehouse

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8 %.
SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def build_player_sketches(games: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of usernames per platform and month. Duplicates have no effect."""
    usernames = explode(array("white_username", "black_username")).alias("username")
    activity = games.select(
        "platform", month_start(col("game_end_time")).alias("month"), usernames
    )
    # Hash first so that empty usernames are counted; the sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("username"), SKETCH_BITS)
    return activity.dropna().groupBy("platform", "month").agg(sketch.alias("sketch"))


def estimate_players(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct players per platform (or `all`) and period.

    A period is a month, a year or `all`.
    """
    date_str = col("month").cast("string")
    month = substring_index(date_str, "-", 2)
    year = substring_index(date_str, "-", 1)
    periods = array(month, year, lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .withColumn("platform", explode(array("platform", lit("all"))))
        .groupBy("platform", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("players"))
    )


def estimate_percentiles(games: DataFrame) -> DataFrame:
    """Estimate rating percentiles across both colours per platform, year and time class."""
    ratings = games.select(
        "platform",
        F.year("game_end_time").alias("year"),
        "time_class",
        explode(array("white_rating", "black_rating")).alias("rating"),
    ).dropna(subset="rating")
    probabilities = [percent / 100 for percent in PERCENTILES]
    rating_stats = ratings.groupBy("platform", "year", "time_class").agg(
        count("*").alias("ratings"),
        percentile_approx("rating", probabilities, PERCENTILE_ACCURACY).alias("values"),
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "values")
    return rating_stats.select(
        "*", explode(percentile_map).alias("percent", "rating")
    ).select("platform", "year", "time_class", "percent", "ratings", "rating")


def approx_active_players(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the monthly player sketches and use them to estimate active players per period."""
    sketches = build_player_sketches(load_staged_games(spark, data_dir))
    return estimate_players(
        Warehouse.at(spark, output_root).publish("player_sketches", sketches)
    )


def approx_rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate rating percentiles for comparing the platforms' rating scales."""
    return estimate_percentiles(load_games(spark, data_dir))
