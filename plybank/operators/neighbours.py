"""Approximate nearest neighbour search without an all-pairs comparison.

Spark sorts the items in several *orderings* that bring similar ones close together, and each task
compares fixed-size blocks by matrix multiplication. Blocks overlap by half, so items that sort
within half a block of each other are always compared. Skew from a frequent token or many identical
items only fills more blocks; it cannot increase block size or task memory. The result depends only
on the parameters, not on the session configuration.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from plybank.operators.ranking import Columns, top_n_per_key, with_row_number
from plybank.session import get_shuffle_partitions

BLOCK_SIZE = 512
NUM_ORDERINGS = 16
_HASHES_PER_ORDERING = 5


def find_nearest_sets(
    sets: DataFrame,
    count: int,
    block_size: int = BLOCK_SIZE,
    orderings: int = NUM_ORDERINGS,
) -> DataFrame:
    """Run `find_nearest_in_blocks` on unweighted sets of `tokens`, giving Jaccard similarity.

    Each ordering sorts by a MinHash signature, as in an LSH forest (Bawa, Condie and Ganesan,
    2005). Both the cost per set and recall increase with `block_size` and `orderings`.
    """

    def min_hash(seed: int) -> Column:
        hashes = transform(
            "tokens", lambda token: xxhash64(token, "ordering", lit(seed))
        )
        return array_min(hashes)

    signature = {f"hash_{seed}": min_hash(seed) for seed in range(_HASHES_PER_ORDERING)}
    items = (
        sets.withColumn("weights", array_repeat(lit(1.0), size("tokens")))
        .withColumn("ordering", explode(sequence(lit(1), lit(orderings))))
        .withColumns(signature)
    )
    return find_nearest_in_blocks(items, list(signature), count, block_size)


def find_nearest_in_blocks(
    items: DataFrame, sort_by: Columns, count: int, block_size: int
) -> DataFrame:
    """Return up to `count` neighbours per item: `pool`, `item`, `neighbour`, `similarity`, `place`.

    `items` has one row per position of an item in an `ordering`, with the string columns `pool`,
    `item` (unique in its pool) and `side`, and a sparse vector: `tokens`, an array of distinct
    longs, and their `weights`. Neighbours have the same pool, a different side and at least one
    token in common. The similarity is the vectors' exact Tanimoto coefficient.
    """
    order_by = ["pool", "ordering", *sort_by, xxhash64("item", "ordering"), "item"]
    half_block_id = expr(f"position div {max(block_size // 2, 1)}")
    block_key = ["pool", "ordering", "block"]
    schema = "pool string, item string, neighbour string, similarity double"
    candidates = (
        with_row_number(items, order_by, "position")
        .withColumn("block", explode(array(half_block_id, half_block_id + 1)))
        .select(*block_key, "item", "side", "tokens", "weights")
        .repartition(get_shuffle_partitions(items.sparkSession), *block_key)
        .groupBy(block_key)
        .applyInPandas(_make_block_search_fn(count, block_size), schema)
        .groupBy("pool", "item", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_n_per_key(
        candidates, ["pool", "item"], [desc("similarity"), "neighbour"], count
    )


def _make_block_search_fn(count: int, block_size: int) -> Callable:
    """Build the `applyInPandas` function, nested so executors don't need this package installed."""

    def compute_tanimoto(block: pd.DataFrame) -> np.ndarray:
        row_idx = np.repeat(np.arange(len(block)), block["tokens"].map(len))
        tokens, col_idx = np.unique(
            np.concatenate(block["tokens"].tolist()), return_inverse=True
        )
        weights = np.concatenate(block["weights"].tolist())
        gram = np.zeros((len(block), len(block)), dtype=np.float32)
        for start in range(0, len(tokens), block_size):
            in_chunk = (col_idx >= start) & (col_idx < start + block_size)
            dense = np.zeros(
                (len(block), min(block_size, len(tokens) - start)), dtype=np.float32
            )
            dense[row_idx[in_chunk], col_idx[in_chunk] - start] = weights[in_chunk]
            gram += dense @ dense.T
        squared_norms = gram.diagonal().astype(np.float64)
        return gram / np.maximum(squared_norms[:, None] + squared_norms - gram, 1e-12)

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("item").sort_values("item")
        similarity = compute_tanimoto(block)
        side_codes = pd.factorize(block["side"])[0]
        similarity[side_codes[:, None] == side_codes] = 0
        items = block["item"].to_numpy()
        row_idx = np.arange(len(block))
        matches = []
        for _ in range(count):
            nearest_idx = similarity.argmax(axis=1)
            matches.append(
                block[["pool", "item"]].assign(
                    neighbour=items[nearest_idx],
                    similarity=similarity[row_idx, nearest_idx],
                )
            )
            similarity[row_idx, nearest_idx] = 0
        pairs = pd.concat(matches)
        return pairs[pairs["similarity"] > 0]

    return search_block
