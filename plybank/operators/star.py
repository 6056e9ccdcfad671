"""Split games into fact and dimension rows with hashed surrogate keys, and join them back.

A dimension's key is the SHA-1 of its label, so fact rows get their keys without a lookup and
keys are stable across runs.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, sha1, year

from plybank.functions.keys import game_id
from plybank.sources.schemas import DIMENSION_LABELS

# Fact table foreign keys: key column -> (dimension, source column to hash).
FOREIGN_KEYS = {
    "platform_id": ("platform", "platform"),
    "time_class_id": ("time_class", "time_class"),
    "opening_id": ("opening", "opening"),
    "white_id": ("player", "white_username"),
    "black_id": ("player", "black_username"),
}


def with_game_id(games: DataFrame) -> DataFrame:
    """Add `game_id`, the fact table's primary key."""
    return games.withColumn("game_id", game_id())


def build_fact_rows(games: DataFrame) -> DataFrame:
    """Add the fact table's foreign keys and date columns to games that already have a `game_id`."""
    key_cols = {key: sha1(source_col) for key, (_, source_col) in FOREIGN_KEYS.items()}
    end_date = col("game_end_date")
    date_cols = {
        "year": year(end_date),
        "game_end_date": end_date.cast("timestamp_ntz"),
    }
    return games.withColumns(key_cols | date_cols)


def build_dimension_rows(games: DataFrame, name: str) -> DataFrame:
    """Return one row per distinct label in `games`; a null label produces one all-null row."""
    label_col = DIMENSION_LABELS[name]
    source_cols = [
        source_col
        for dimension, source_col in FOREIGN_KEYS.values()
        if dimension == name
    ]
    labels = games.select(explode(array(*source_cols)).alias(label_col)).distinct()
    return labels.select(sha1(label_col).alias(f"{name}_id"), label_col)


def get_valid_dimension_rows(dimension: DataFrame, name: str) -> DataFrame:
    """Return the distinct (key, label) pairs whose key matches the label's hash."""
    key = f"{name}_id"
    label_col = DIMENSION_LABELS[name]
    return (
        dimension.filter(col(key) == sha1(label_col)).select(key, label_col).distinct()
    )


def count_key_references(fact: DataFrame, name: str) -> DataFrame:
    """Return the dimension keys referenced by the fact table, with reference counts in `uses`."""
    foreign_keys = [
        key for key, (dimension, _) in FOREIGN_KEYS.items() if dimension == name
    ]
    references = fact.select(explode(array(*foreign_keys)).alias(f"{name}_id"))
    return references.groupBy(f"{name}_id").agg(count("*").alias("uses"))


def join_dimensions(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the given dimensions onto the fact table, keeping unmatched games."""
    for key, (dimension, source_col) in FOREIGN_KEYS.items():
        if dimension in dimensions:
            fact = fact.join(dimensions[dimension].toDF(key, source_col), key, "left")
    return fact
