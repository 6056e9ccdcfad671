"""Thinking time and time trouble, from the clock comments in site C's games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract,
    transform,
    when,
    zeroifnull,
)

from plybank.functions import pgn
from plybank.operators.ranking import first_per_key
from plybank.sources.inputs import read_input

LOW_CLOCK_TENTHS = 100
# Live games: base seconds and an optional increment. Daily games (`1/86400`) do not match.
_LIVE_TIME_CONTROL_PATTERN = r"\A(\d{1,12})(?:\+(\d{1,12}))?\z"


def compute_clock_usage(raw_c: DataFrame) -> DataFrame:
    """Aggregate clock usage per live game and colour, using each game's earliest fetched record.

    Reports timed moves, total and longest move time, and moves with under ten seconds remaining.
    Move time is the side's previous clock plus the increment minus its new clock, floored at
    zero. Times are in tenths of a second.
    """
    live_games = raw_c.filter(
        isnotnull("pgn") & col("time_control").rlike(_LIVE_TIME_CONTROL_PATTERN)
    )
    base, increment = (
        zeroifnull(
            regexp_extract("time_control", _LIVE_TIME_CONTROL_PATTERN, group).try_cast(
                "bigint"
            )
        )
        * 10
        for group in (1, 2)
    )
    games = first_per_key(
        live_games, ["url"], ["fetched_at", "pgn", "time_control"]
    ).select(
        "url",
        base.alias("base"),
        increment.alias("increment"),
        transform(pgn.clock_readings(col("pgn")), pgn.clock_tenths).alias("clocks"),
    )
    # The games are already partitioned by url, so grouping their moves needs no further shuffle.
    # A non-outer explode would make the optimiser duplicate the clock parsing in a filter.
    readings = posexplode_outer("clocks").alias("ply", "clock")
    moves = games.select("*", readings).dropna(subset="ply")
    previous_clock = coalesce(get("clocks", col("ply") - 2), "base")
    move_time = greatest(previous_clock + col("increment") - col("clock"), lit(0))
    colour = when(col("ply") % 2 == 0, "white").otherwise("black")
    return moves.groupBy("url", colour.alias("colour")).agg(
        count("*").cast("int").alias("timed_moves"),
        F.sum(move_time).alias("total_tenths"),
        F.max(move_time).alias("longest_tenths"),
        count_if(col("clock") < LOW_CLOCK_TENTHS).cast("int").alias("low_clock_moves"),
    )


def clock_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clock usage statistics for each side of site C's live games."""
    return compute_clock_usage(read_input(spark, data_dir, "raw_c"))
