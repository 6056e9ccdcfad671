"""Skew-tolerant ranking and top-N selection.

Spark turns `row_number() <= k` into a group limit that runs before the shuffle, so each input
partition sends at most k rows of a hot key.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from plybank.session import get_shuffle_partitions
from plybank.sources.scratch import materialize

Columns = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Null keys form their own group."""
    return _filter_by_row_number(df, keys, order_by, 1, "_place").drop("_place")


def top_n_per_key(df: DataFrame, keys: Columns, order_by: Columns, n: int) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in the `place` column."""
    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Spark skips the group limit above this threshold, so pre-filter on salted keys.
        salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))
        df = _filter_by_row_number(df, [*keys, salt], order_by, n, "_place").drop(
            "_place"
        )
    return _filter_by_row_number(df, keys, order_by, n, "place")


def top_n(df: DataFrame, order_by: Columns, n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`, numbered from 1 in a leading `place` column."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def with_row_number(df: DataFrame, order_by: Columns, output_col: str) -> DataFrame:
    """Add a zero-based row number over a total order, without shuffling to a single partition."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    # The upper bits hold the partition ID and the lower 33 bits the row index within it.
    partition_id = shiftright(output_col, 33)
    row_idx = col(output_col) % (1 << 33)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    partition_offsets = lit(list(accumulate(ordered_sizes, initial=0)))
    return sorted_df.withColumn(output_col, partition_offsets[partition_id] + row_idx)


def with_rank(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Add `place`, the rank within each key by `score_cols` descending, with gaps after ties.

    A rank window would sort a whole group in one task. Instead, this counts rows per score value
    and runs windows over those counts, one score column at a time. Keys and scores must be
    non-null, and each score column costs an extra scan of `df`.
    """
    ranked = df.withColumn("place", lit(1))
    for i, score_col in enumerate(score_cols):
        group_cols = [*keys, *score_cols[:i]]
        running_count = F.sum("count").over(
            Window.partitionBy(*group_cols).orderBy(desc(score_col))
        )
        counts = df.groupBy(*group_cols, score_col).count()
        offsets = counts.select(
            *group_cols, score_col, (running_count - col("count")).alias("_ahead")
        )
        joined = ranked.join(offsets, [*group_cols, score_col])
        ranked = joined.withColumn("place", col("place") + col("_ahead")).drop("_ahead")
    return ranked.select(*df.columns, col("place").cast("int"))


def _filter_by_row_number(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, output_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)
