"""Detect benchmark questions in a corpus, even when their numbers, names or units have changed.

Windows of template tokens (see `templates`) are hashed on both sides and joined. Matches with the
same shift between document and item form an *alignment*, whose slots are then compared: a
re-parameterised question substitutes values consistently, whereas a coincidental match does not.
Verbatim windows are also joined, so copies are found regardless of case or slot count. A slot-only
window matches any list, so it is joined only if the document and item also share a window with a
literal (non-slot) word. Insertions and deletions change the shift; the segments around them are
chained into one alignment.

Executors prefilter windows against a fixed-size bitmap, so only candidate matches are shuffled.
The windows that a document shares with the benchmark are its *excerpt*. Before the join, documents
are deduplicated by excerpt and items by text. An instruction that prefixes a thousand items and
appears in a third of the corpus is therefore aligned a thousand times, not once per pair.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    forall,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from plybank.llm import arrays
from plybank.llm.batches import chunks, iter_rows, map_batches
from plybank.llm.chaining import find_longest_chains
from plybank.llm.corpus import wrap_with_row_key, row_key, sanitised_text
from plybank.llm.templates import Canonicaliser, Templates
from plybank.operators.matching import join_summary
from plybank.sources.scratch import materialize

_BITMAP_BITS = 27
_CHAINS_PER_BATCH = 1_000
# Aligned tokens: position in the item, slot value in the item, and slot value in the document.
_TOKENS_SCHEMA = "array<struct<place: int, slot: long, found: long>>"

# Takes templates, a window width and the window hashes; returns the indices of windows to emit.
_WindowSelector = Callable[[Templates, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    An alignment must cover at least `min_tokens` of the item's tokens, or a `min_coverage` fraction
    of them. Slot consistency must reach `min_consistency`; it is the smaller of the two sides'
    distinct value counts, divided by the number of distinct value pairs. Items shorter than
    `window` are matched whole, and items shorter than `min_item_tokens` are ignored.

    Slots alone cannot distinguish a question from a list, so an alignment also needs half a window
    of literal words, in any positions. One is enough if the alignment covers the whole item.
    An alignment can span any number of edits that each insert or delete up to `max_drift` tokens.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.8
    min_item_tokens: int = 5
    max_drift: int = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best alignment for each matching pair of document (`row_key`) and benchmark text.

    `benchmark` must have the columns `item_id` and `text`. In the result, `n_items` counts the
    items sharing that text and `item_id` is their smallest id. Each row also reports `coverage`,
    `matched_tokens`, slot `consistency`, and whether any slot was `reparameterised`. This function
    enumerates every pair, which `flag_contamination` and `drop_contaminated` avoid.
    """
    doc_excerpts, leaks = _match_excerpts(docs, benchmark, matching)
    return join_summary(doc_excerpts, leaks, ["excerpt"]).drop("excerpt")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, `n_items` and the longest leak for each input row.

    The leak columns match those of `find_leaks` and are null for clean documents. Ties are broken
    by the smallest `item_id`. Null and empty texts never match on either side, so an empty
    benchmark flags nothing. Duplicate items count once, and duplicate documents get equal results.
    """
    doc_excerpts, leaks = _match_excerpts(docs, benchmark, matching)
    detail_cols = [name for name in leaks.columns if name not in ("excerpt", "n_items")]
    longest_leak = F.min(struct((-col("matched_tokens")).alias("rank"), *detail_cols))
    excerpt_summary = leaks.groupBy("excerpt").agg(
        F.sum("n_items").alias("n_items"), longest_leak.alias("leak")
    )
    doc_summary = join_summary(doc_excerpts, excerpt_summary, ["excerpt"])
    return (
        docs.select("doc_id", row_key())
        .join(materialize(doc_summary), "row_key", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            *(col("leak")[name].alias(name) for name in detail_cols),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    doc_excerpts, leaks = _match_excerpts(docs, benchmark, matching)
    contaminated = materialize(
        join_summary(doc_excerpts, leaks.select("excerpt").distinct(), ["excerpt"])
    )
    return (
        wrap_with_row_key(docs)
        .join(contaminated, "row_key", "left_anti")
        .select("row.*")
    )


def _match_excerpts(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from `row_key` to `excerpt`, and the leaks for each distinct excerpt."""
    items = (
        benchmark.select(col("item_id").cast("long"), sanitised_text())
        .distinct()
        .groupBy("text")
    )
    items = items.agg(F.min("item_id").alias("item_id"), count("*").alias("n_items"))
    items = items.withColumn("item_key", xxhash64("text"))
    widths = range(min(matching.min_item_tokens, matching.window), matching.window + 1)
    item_windows = materialize(
        _extract_windows(items, widths, _item_window_selector(matching.window))
    )
    doc_windows = materialize(_excerpt_windows(docs, item_windows))
    doc_excerpts = doc_windows.select("row_key", "excerpt").distinct()
    return doc_excerpts, _best_alignments(
        doc_windows.drop("row_key").distinct(), item_windows, matching
    )


def _excerpt_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return each document's windows that match any item, with their combined hash as `excerpt`.

    Positions are relative to the first match, so an excerpt is independent of the surrounding text.
    """
    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    candidates = _extract_windows(
        docs.select(row_key(), sanitised_text()),
        widths,
        _bitmap_window_selector(item_windows),
    )
    first_position = F.min("position").over(Window.partitionBy("row_key", "form"))
    excerpt_hash = bit_xor(xxhash64("hash", "found_at", "slots")).over(
        Window.partitionBy("row_key")
    )
    return (
        join_summary(
            candidates, item_windows.select("hash").distinct(), ["hash"], "left_semi"
        )
        .select("row_key", "form", "hash", "position", "slots")
        .distinct()
        .repartition("row_key")
        .withColumn("found_at", col("position") - first_position)
        .withColumn("excerpt", excerpt_hash)
        .selectExpr("row_key", "excerpt", "hash", "found_at", "slots AS found_slots")
    )


def _join_matching_windows(excerpts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join windows on hash, for excerpt-item pairs that share a window with a literal word."""
    has_word = array_contains("slots", 0)
    seed_matches = excerpts.join(item_windows.where(has_word), "hash")
    candidate_pairs = seed_matches.select("excerpt", "item_key", "form").distinct()
    slot_only_windows = candidate_pairs.join(
        item_windows.where(~has_word), ["item_key", "form"]
    )
    return seed_matches.unionByName(
        slot_only_windows.join(excerpts, ["excerpt", "hash"])
    )


def _best_alignments(
    excerpts: DataFrame, item_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the best alignment that meets the thresholds for each excerpt and benchmark text."""
    shift = (col("found_at") - col("position")).alias("shift")
    positions = sequence("position", col("position") + col("width") - 1)
    tokens = arrays_zip(positions, "slots", "found_slots").cast(_TOKENS_SCHEMA)
    group_keys = ["excerpt", "item_key", "n_items", "item_id"]
    alignments = (
        _join_matching_windows(excerpts, item_windows)
        .groupBy(*group_keys, "n_tokens", "width", "form", shift)
        .agg(sort_array(array_distinct(flatten(collect_list(tokens)))).alias("tokens"))
    )
    alignments = materialize(alignments)
    alignments = alignments.drop("shift").unionByName(
        _chain_alignments(alignments, matching)
    )
    num_matched = size("tokens")
    slots = F.filter("tokens", lambda token: token["slot"] != 0)
    num_words = num_matched - size(slots)
    has_enough_words = (2 * num_words >= col("width")) | (
        (num_words > 0) & (num_matched == col("n_tokens"))
    )
    slot_pairs = array_distinct(
        transform(slots, lambda token: token.dropFields("place"))
    )
    alignments = alignments.where(has_enough_words).withColumn("pairs", slot_pairs)
    distinct_counts = [
        size(array_distinct(col("pairs")[side])) for side in ("slot", "found")
    ]
    consistency = coalesce(try_divide(least(*distinct_counts), size("pairs")), lit(1.0))
    slots_unchanged = forall("pairs", lambda pair: pair["slot"] == pair["found"])
    scored = alignments.select(
        *group_keys,
        num_matched.cast("long").alias("matched_tokens"),
        (num_matched / col("n_tokens")).alias("coverage"),
        consistency.alias("consistency"),
        slots_unchanged.alias("unchanged"),
    )
    is_long_enough = _meets_match_threshold(
        col("matched_tokens"), col("coverage"), matching
    )
    best = F.max(
        struct("coverage", "matched_tokens", "consistency", "unchanged")
    ).alias("best")
    return (
        scored.where(is_long_enough & (col("consistency") >= matching.min_consistency))
        .groupBy(*group_keys)
        .agg(best)
        .selectExpr(*group_keys, "best.*", "NOT best.unchanged AS reparameterised")
        .drop("item_key", "unchanged")
    )


def _meets_match_threshold(
    num_matched: Column, coverage: Column, matching: MatchConfig
) -> Column:
    return (num_matched >= matching.min_tokens) | (coverage >= matching.min_coverage)


def _chain_alignments(alignments: DataFrame, matching: MatchConfig) -> DataFrame:
    """Chain alignments across shifts for excerpt-item pairs that could meet the match threshold."""
    schema = alignments.drop("shift").schema
    group_keys = alignments.drop("shift", "tokens").columns
    arrow_schema = to_arrow_schema(schema)
    positions = flatten(transform("parts", lambda part: part["tokens"]["place"]))
    num_covered = size(array_distinct(positions))
    candidates = (
        alignments.groupBy(*group_keys)
        .agg(collect_list(struct("shift", "tokens")).alias("parts"))
        .where(
            (size("parts") > 1)
            & _meets_match_threshold(
                num_covered, num_covered / col("n_tokens"), matching
            )
        )
        .withColumn("parts", sort_array("parts"))
    )

    def generate_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains = (
            row | {"tokens": tokens}
            for row in iter_rows(batches)
            for tokens in find_longest_chains(row.pop("parts"), matching.max_drift)
        )
        while rows := list(islice(chains, _CHAINS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(candidates, generate_chains, schema)


def _extract_windows(
    texts: DataFrame, widths: Iterable[int], selector: _WindowSelector
) -> DataFrame:
    """Return one row per selected window of `text`, passing through the other columns."""
    canonicaliser = texts.sparkSession.sparkContext.broadcast(Canonicaliser())
    key_schema = texts.drop("text").schema

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            for templates, width in product(
                canonicaliser.value.templates(chunk["text"]), widths
            ):
                hashes = templates.window_hashes(width)
                starts, row_indices = templates.locate(
                    selector(templates, width, hashes), width
                )
                window_cols = {
                    "hash": hashes[starts],
                    "position": (starts - templates.bounds[row_indices]).astype(
                        np.int32
                    ),
                    "width": np.full(len(starts), width, np.int32),
                    "form": np.full(len(starts), templates.form, np.int32),
                    "n_tokens": np.diff(templates.bounds)[row_indices].astype(np.int32),
                    "slots": templates.slots(starts, width),
                }
                yield pa.record_batch(
                    {k: chunk[k].take(row_indices) for k in key_schema.names}
                    | window_cols
                )

    window_ddl = (
        "hash long, position int, width int, form int, n_tokens int, slots array<long>"
    )
    return map_batches(texts, generate_windows, f"{key_schema.toDDL()}, {window_ddl}")


def _item_window_selector(max_width: int) -> _WindowSelector:
    """Build a selector for all windows of an item, in each form that retains a literal word."""

    def select_windows(
        templates: Templates, width: int, hashes: np.ndarray
    ) -> np.ndarray:
        lengths = np.diff(templates.bounds)
        num_slots = np.diff(arrays.sizes_to_bounds(templates.is_slot)[templates.bounds])
        is_eligible = (np.minimum(lengths, max_width) == width) & (num_slots < lengths)
        return np.flatnonzero(np.repeat(is_eligible, lengths)[: len(hashes)])

    return select_windows


def _bitmap_window_selector(item_windows: DataFrame) -> _WindowSelector:
    """Build a selector that prefilters windows with a fixed 16 MB bitmap of item hash prefixes."""
    hash_prefixes = item_windows.select(
        shiftrightunsigned("hash", 64 - _BITMAP_BITS).alias("bit")
    )
    word_expr = bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("word")
    bitmap_words = (
        hash_prefixes.groupBy(shiftright("bit", 6).alias("place"))
        .agg(word_expr)
        .toArrow()
    )
    bitmap = np.zeros(1 << _BITMAP_BITS - 6, np.int64)
    bitmap[bitmap_words["place"].to_numpy()] = bitmap_words["word"].to_numpy()
    broadcast_bitmap = item_windows.sparkSession.sparkContext.broadcast(bitmap)

    def select_windows(
        templates: Templates, width: int, hashes: np.ndarray
    ) -> np.ndarray:
        bit_indices = (hashes.view(np.uint64) >> 64 - _BITMAP_BITS).view(np.int64)
        return np.flatnonzero(
            broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
        )

    return select_windows
