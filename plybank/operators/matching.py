"""Joins on named key columns: a skew-tolerant lookup, and null-safe semi and anti joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from plybank.session import set_conf_if_unset
from plybank.sources.scratch import materialize


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Let adaptive query execution split skewed join partitions even if that adds a shuffle."""
    set_conf_if_unset(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", True)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` to a `summary` aggregated by the join keys.

    Adaptive query execution splits a skewed key across tasks, but not if one side of the join
    comes directly from an aggregation on that key. Materializing the summary avoids this. It also
    gives the planner its actual size, so a small summary is broadcast and `df` is not shuffled.
    """
    force_skew_join_optimization(df.sparkSession)
    return df.join(materialize(summary), list(keys), how)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys occur in `right`, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys do not occur in `right`, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_anti")


def bitmap_prefilter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Approximate a semi join without shuffling `left`, allowing false positives only.

    The key hashes of `right` are broadcast as a bitmap of at most a million 64-bit words. A million
    keys give a 1.5% false positive rate; more keys only make the filter less selective.
    """
    return _filter_by_bitmap(left, right, keys, "left_semi")


def anti_join_with_prefilter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an `anti_join` optimised for few matches: `left` is scanned twice but barely shuffled."""
    false_positives = anti_join(bitmap_prefilter(left, right, keys), right, keys)
    return _filter_by_bitmap(left, right, keys, "left_anti").unionByName(
        false_positives
    )


def _filter_by_bitmap(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_types = [left.schema[key].dataType for key in keys]
    key_hash = xxhash64(
        *(col(key).cast(data_type) for key, data_type in zip(keys, key_types))
    )
    word_index = shiftrightunsigned(key_hash, 44)
    bit_index = pmod(key_hash, lit(64)).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    bitmap = right.groupBy(word_index.alias("_word")).agg(bitmask.alias("_bits"))
    is_set = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    return left.join(broadcast(bitmap), is_set, how)


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.selectExpr([f"`{key}` AS `_other_{key}`" for key in keys])
    join_condition = expr(" AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys))
    return left.join(right_keys, join_condition, how)
