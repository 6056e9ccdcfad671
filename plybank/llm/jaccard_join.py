"""Exact n-gram Jaccard self-join, using a blocked product of the incidence matrix with itself.

Identical rows of the pruned matrix (see `incidence`) are deduplicated into one *node*. Nodes are
partitioned into *blocks* of bounded size, and only block pairs that pass two filters are
multiplied. For a threshold t, a set of n shingles needs an overlap of at least t * n, which gives:

- Length filter: any match has between t * n and n / t shingles.
- Prefix filter: any match overlaps its *prefix*, all but the last ceil(t * n) - 1 columns when
  sorted rarest first.

Each task reduces its overlap counts to link counts and a spanning forest, so the full set of pairs
is never shuffled. A large group of near-duplicates is split across many tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from plybank.graph.components import find_connected_components
from plybank.llm import arrays
from plybank.llm.batches import CHUNK_BYTES, map_batches
from plybank.llm.corpus import wrap_with_row_key
from plybank.llm.incidence import find_shared_shingles
from plybank.operators.matching import join_summary
from plybank.operators.ranking import first_per_key
from plybank.session import overridden, get_shuffle_partitions
from plybank.sources.scratch import materialize

BLOCK_ROWS = 256
_PANEL_COLUMNS = 4096
_RESULTS_PER_BATCH = 10_000
_SPARK_CONF = {
    # Once a step is materialized, its shuffle files are not needed even if an executor is lost.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Workers process one chunk at a time; larger batches would only sit in JVM and Python buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES,
}


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are compared by hash.
    `block_rows` affects only task size, not the result. Returns one row per row of `docs`:

    - `doc_id`, and `n_shingles`, the number of distinct shingles;
    - `component_id`, the minimum id in its connected component, including its own;
    - `n_links`, the number of other rows it matches directly;
    - `is_first`, whether it has the minimum id in its component (ties are broken by text hash);
    - `row_key`, see `corpus.row_key`.

    A text with fewer than `width` words is a single shingle. Null or blank texts have no shingles
    or links. Repeated rows count as duplicates. Null ids are matched normally but sort last.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    with overridden(docs.sparkSession, _SPARK_CONF):
        matrix_rows = materialize(find_shared_shingles(docs, width, min_jaccard))
        candidates = matrix_rows.filter(col("pattern").isNotNull())
        nodes = materialize(_deduplicate_matrix_rows(candidates))
        tiles = _build_tiles(nodes, min_jaccard, block_rows)
        schema = "node long, root long, links long"
        tile_links = materialize(
            map_batches(tiles, partial(_multiply_tiles, share=min_jaccard), schema)
        )
        clustered = join_summary(
            candidates, _assign_components(nodes, tile_links, min_jaccard), ["pattern"]
        )

    clustered = clustered.unionByName(
        matrix_rows.filter(col("pattern").isNull()), allowMissingColumns=True
    )
    is_singleton = coalesce("n_links", lit(0)) == 0
    return clustered.select(
        "doc_id",
        "n_shingles",
        when(is_singleton, col("doc_id"))
        .otherwise(col("first.doc_id"))
        .alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (is_singleton | (col("row_key") == col("first.row_key"))).alias("is_first"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document of each `cluster_near_duplicates` component, with all its columns.

    Blank and null texts are kept. Rows with the same id and text are deduplicated.
    """
    duplicate_keys = (
        cluster_near_duplicates(docs, width, threshold)
        .filter(~col("is_first"))
        .select("row_key")
    )
    distinct_docs = first_per_key(
        wrap_with_row_key(docs), ["row_key"], [xxhash64(to_json("row"))]
    )
    return distinct_docs.join(duplicate_keys.distinct(), "row_key", "left_anti").select(
        "row.*"
    )


def _meets_jaccard_threshold(overlap, size, other_size, share: Fraction):
    """Check Jaccard similarity >= `share` with integer arithmetic, on arrays or Spark columns."""
    return (
        overlap * share.denominator >= (size + other_size - overlap) * share.numerator
    )


def _deduplicate_matrix_rows(candidates: DataFrame) -> DataFrame:
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    nodes = candidates.groupBy("pattern").agg(
        count("*").alias("copies"),
        F.min(sort_key).alias("first"),
        first("n_shingles").alias("n_shingles"),
        first("shared").alias("shared"),
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _assign_blocks(prefixes: DataFrame, block_rows: int) -> DataFrame:
    """Group likely matches into blocks by `anchor`, the minimum node id sharing a prefix column."""
    column_anchors = prefixes.groupBy("column").agg(F.min("node").alias("anchor"))
    prefix_anchors = join_summary(prefixes, column_anchors, ["column"])
    node_anchors = materialize(
        prefix_anchors.groupBy("node").agg(F.min("anchor").alias("anchor"))
    )
    anchor_counts = node_anchors.groupBy("anchor").agg(count("*").alias("crowd"))
    salt = pmod(xxhash64("node"), ceil(col("crowd") / block_rows))
    block = struct("crowd", "anchor", salt.alias("part"))
    return materialize(
        join_summary(node_anchors, anchor_counts, ["anchor"]).select(
            "node", block.alias("block")
        )
    )


def _build_tiles(nodes: DataFrame, share: Fraction, block_rows: int) -> DataFrame:
    """Return each tile's nodes contiguously: one build block (`host`), then its probe blocks.

    In each candidate block pair, the block from the smaller anchor group is the probe side
    (`visiting`). Probe blocks with different salts (`part`) go to different tiles, which splits up
    large groups.
    """
    min_overlap = f"(n_shingles * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    prefix = expr(f"slice(shared, 1, int(size(shared) - {min_overlap} + 1))")
    prefixes = nodes.select("node", "n_shingles", explode(prefix).alias("column"))
    blocks = _assign_blocks(prefixes, block_rows)

    block_prefixes = prefixes.join(blocks, "node").groupBy("column", "block")
    block_prefixes = block_prefixes.agg(
        (F.min("n_shingles") * share.numerator).alias("needs"),
        (F.max("n_shingles") * share.denominator).alias("offers"),
    )
    block_prefixes = materialize(block_prefixes)
    block_pairs = (
        block_prefixes.join(
            block_prefixes.toDF("column", "host", "host_needs", "host_offers"), "column"
        )
        .filter("block < host AND needs <= host_offers AND host_needs <= offers")
        .select("block", "host")
        .union(blocks.select("block", "block"))
    )
    pair_member = explode(array("block", "host")).alias("seated")
    block_tiles = block_pairs.select(
        pair_member, "host", col("block.part").alias("lane")
    ).distinct()
    node_tiles = join_summary(
        blocks, block_tiles.withColumnRenamed("seated", "block"), ["block"]
    ).select(
        "node",
        concat_ws("/", "host.anchor", "host.part", "lane").alias("tile"),
        (col("block") != col("host")).alias("visiting"),
        (col("lane") == col("host.part")).alias("diagonal"),
    )
    return (
        node_tiles.join(nodes.select("node", "n_shingles", "copies", "shared"), "node")
        .repartition(get_shuffle_partitions(nodes.sparkSession), "tile")
        .sortWithinPartitions("tile", "visiting")
    )


class _TileRow(NamedTuple):
    tile: str
    visiting: bool
    diagonal: bool
    node: int
    n_shingles: int
    copies: int
    shared: np.ndarray


class _Block:
    """A sparse block of matrix rows, with entries sorted by column."""

    def __init__(self, rows: Sequence[_TileRow]):
        self.nodes = np.array([row.node for row in rows])
        self.sizes = np.array([row.n_shingles for row in rows])
        self.copies = np.array([row.copies for row in rows])
        entries = np.concatenate([row.shared for row in rows])
        order = np.argsort(entries, kind="stable")
        self._rows = arrays.group_indices(
            arrays.sizes_to_bounds([len(row.shared) for row in rows])
        )[order]
        self._bounds = arrays.run_bounds(entries[order])
        self.columns = entries[order[self._bounds[:-1]]]

    def panel(self, column_indices: np.ndarray) -> np.ndarray:
        """Return the columns at the given indices into `columns` as a dense 0/1 matrix."""
        counts = self._bounds[column_indices + 1] - self._bounds[column_indices]
        rows = self._rows[arrays.concat_ranges(self._bounds[column_indices], counts)]
        panel = np.zeros((len(self.nodes), len(column_indices)), np.float32)
        panel[rows, arrays.group_indices(arrays.sizes_to_bounds(counts))] = 1
        return panel


def _count_overlaps(left: _Block, right: _Block) -> np.ndarray:
    """Count pairwise overlaps by multiplying two blocks over panels of their common columns."""
    _, left_indices, right_indices = np.intersect1d(
        left.columns, right.columns, assume_unique=True, return_indices=True
    )
    overlaps = np.zeros((len(left.nodes), len(right.nodes)), np.int64)
    for start in range(0, len(left_indices), _PANEL_COLUMNS):
        panel = slice(start, start + _PANEL_COLUMNS)
        overlaps += (
            left.panel(left_indices[panel]) @ right.panel(right_indices[panel]).T
        ).astype(np.int64)
    return overlaps


def _find_block_links(
    left: _Block, right: _Block, share: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Yield (node, local component's minimum node id, matching document count) per linked node."""
    adjacency = _meets_jaccard_threshold(
        _count_overlaps(left, right), left.sizes[:, None], right.sizes, share
    )
    if left is right:
        np.fill_diagonal(adjacency, True)
    roots, prev_roots = left.nodes, None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        right_roots = np.minimum(
            right.nodes, np.where(adjacency, roots[:, None], right.nodes).min(0)
        )
        roots = np.minimum(
            roots, np.where(adjacency, right_roots, roots[:, None]).min(1)
        )
    if left is right:
        results = [zip(left.nodes, roots, adjacency @ left.copies - left.copies)]
    else:
        results = [
            zip(left.nodes, roots, adjacency @ right.copies),
            zip(right.nodes, right_roots, left.copies @ adjacency),
        ]
    return (
        (node, root, n_links)
        for side in results
        for node, root, n_links in side
        if n_links
    )


def _iter_tile_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[_TileRow]:
    for batch in batches:
        values, bounds = arrays.from_lists(batch["shared"])
        scalars = [batch[name].to_pylist() for name in _TileRow._fields[:-1]]
        yield from map(_TileRow, *scalars, np.split(values, bounds[1:-1]))


def _find_tile_links(
    rows: Iterator[_TileRow], share: Fraction
) -> Iterator[tuple[int, int, int]]:
    for (_, is_probe, is_diagonal), group in groupby(rows, key=lambda row: row[:3]):
        if is_probe:
            while probe_rows := list(islice(group, BLOCK_ROWS)):
                yield from _find_block_links(build_block, _Block(probe_rows), share)
        else:
            build_block = _Block(list(group))
            if is_diagonal and len(build_block.nodes) > 1:
                yield from _find_block_links(build_block, build_block, share)


def _multiply_tiles(
    batches: Iterable[pa.RecordBatch], share: Fraction
) -> Iterator[pa.RecordBatch]:
    tile_links = _find_tile_links(_iter_tile_rows(batches), share)
    while results := list(islice(tile_links, _RESULTS_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(results).T), names=["node", "root", "links"]
        )


def _assign_components(
    nodes: DataFrame, tile_links: DataFrame, share: Fraction
) -> DataFrame:
    """Return each `pattern` with its per-document `n_links` and its component's `first` row."""
    forest = tile_links.filter("node <> root").selectExpr("node", "root AS neighbour")
    components = find_connected_components(
        forest.union(forest.select("neighbour", "node"))
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    # Documents with the same pattern overlap in exactly their shared columns.
    size = col("n_shingles")
    copies_match = _meets_jaccard_threshold(
        F.size("shared").cast("long"), size, size, share
    )
    intra_node_links = when(copies_match, col("copies") - 1).otherwise(0).alias("twins")
    members = materialize(
        nodes.select("node", "pattern", "first", intra_node_links)
        .join(components, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "pattern",
            "first",
            "coalesce(leader, node) AS leader",
            "twins + coalesce(links, 0) AS n_links",
        )
    )
    representatives = members.groupBy("leader").agg(F.min("first").alias("first"))
    return join_summary(members.drop("first"), representatives, ["leader"]).drop(
        "leader"
    )
