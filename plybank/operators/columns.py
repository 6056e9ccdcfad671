"""Helpers for adding columns and unioning DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, blocking predicate pushdown so that later filters do not re-evaluate `expr`.

    The optimiser pushes a filter below a projection by inlining the projection's expression into
    it, which would parse each string several times. It cannot push that filter below a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
