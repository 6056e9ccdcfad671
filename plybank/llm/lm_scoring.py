"""Score documents with a unigram subword language model (Kudo, 2018), over all segmentations.

A text is tokenised into space-prefixed words followed by an end-of-text token. The model treats
pieces as independent, and a text's probability is the sum over all its segmentations. Pieces never
cross word boundaries, so the sum factorises over words and the lattice is built once per distinct
word in the corpus. Every byte is a piece, so every text has non-zero probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from plybank.llm import arrays
from plybank.llm.batches import chunks, map_batches, map_texts
from plybank.llm.corpus import sanitised_text
from plybank.llm.lattice import Lattice, PieceTrie
from plybank.llm.piece_model import NORMAL, SPACE_MARK, PieceModel
from plybank.llm.words import Words
from plybank.session import get_shuffle_partitions
from plybank.sources.scratch import materialize

COMMON_WORDS = 500_000
_COMMON_WORD_BYTES = 64
_LATTICE_BYTES = 256 << 10
# The word table stores end-of-text as the empty word, encoded as a byte that UTF-8 never uses.
_END_MARKER = b"\xff"


@dataclass(frozen=True)
class SubwordModel:
    """A subword vocabulary with the natural log probability of each piece."""

    pieces: list[bytes]
    trie: PieceTrie
    log_weights: np.ndarray

    @classmethod
    def load(cls, path: str) -> "SubwordModel":
        """Load a SentencePiece model, giving any missing byte the weight of the rarest piece.

        Unigram model scores are log probabilities. Scores from other model types only rank the
        pieces, so they are converted to probabilities using Zipf's law.
        """
        model = PieceModel.load(path)
        scores = np.array(model.scores)
        if not model.is_unigram:
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        weights = {
            piece.replace(SPACE_MARK, " ").encode(): score
            for piece, kind, score in zip(model.pieces, model.kinds, scores)
            if kind == NORMAL and SPACE_MARK not in piece[1:]
        }
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        log_weights = np.array(list(weights.values()))
        return cls(
            list(weights),
            PieceTrie(list(weights)),
            log_weights - np.logaddexp.reduce(log_weights),
        )


def score_documents(
    docs: DataFrame,
    model: SubwordModel,
    held_out: Column,
    iterations: int = 2,
    max_common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Fit the model's weights on the rows that are not `held_out`, then score every row.

    Text is split on ASCII whitespace, with A-Z lowercased, and an end-of-text token is appended.
    Runs `iterations` rounds of expectation maximisation (EM) over all training words; with 0, the
    vocabulary's original scores are used. For each row, returns `doc_id`, `held_out` and:

    - `n_tokens`, of which `n_known` occur among the corpus's `train_tokens`;
    - `base_score`, the log10 probability under whole-word counts with add-0.5 smoothing;
    - `score`, the log10 probability under the subword model, and `token_score`, its per-token mean.

    A null or blank text has only the end-of-text token. Duplicate rows each count in training. A
    null `held_out` is treated as false. With no training rows, the weights are unchanged. Up to
    `max_common_words` short words are broadcast and the rest are joined; the limit does not affect
    the result.
    """
    texts = docs.select("doc_id", "text", held_out.eqNullSafe(True).alias("held_out"))
    word_counts = materialize(_count_words(texts))
    for _ in range(iterations):
        model = _run_em_step(model, word_counts.filter("trained > 0"))
    word_scores = materialize(_score_words(word_counts, model))
    train_tokens, vocab_size = word_scores.agg(
        F.sum("trained"), count_if(col("trained") > 0)
    ).first()
    train_tokens = train_tokens or 0

    doc_totals = _sum_over_words(texts, word_scores, max_common_words)
    n_tokens = col("n_tokens")
    return doc_totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_count") - n_tokens * log10(train_tokens + 0.5 * (vocab_size + 1))
        ).alias("base_score"),
        "score",
        (col("score") / n_tokens).alias("token_score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.split(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([""], words.vocabulary.type)]),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count occurrences of each `word` in all rows (`seen`) and in training rows (`trained`)."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            tokens = _tokenize(chunk["text"])
            is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
            train_codes = tokens.codes[np.repeat(is_train, np.diff(tokens.bounds))]
            counts = np.bincount(tokens.codes)
            train_counts = np.bincount(train_codes, minlength=len(counts))
            yield pa.record_batch(
                {"word": tokens.vocabulary, "seen": counts, "trained": train_counts}
            )

    schema = "word string, seen long, trained long"
    partial_counts = map_batches(
        texts.select(sanitised_text(), "held_out"), count_batches, schema
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def _with_spelling(word_counts: DataFrame) -> DataFrame:
    space_prefixed = concat(lit(" "), "word").cast("binary")
    spelling = when(col("word") == "", lit(_END_MARKER)).otherwise(space_prefixed)
    n_partitions = get_shuffle_partitions(word_counts.sparkSession)
    return word_counts.repartition(n_partitions, "word").withColumn(
        "spelling", spelling
    )


def _run_em_step(model: SubwordModel, word_counts: DataFrame) -> SubwordModel:
    """Run one EM step, using the old weights as a prior averaging one pseudocount per piece."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        counts = np.zeros(len(local_model.pieces))
        for chunk in chunks(batches, _LATTICE_BYTES, "spelling"):
            lattice = Lattice(chunk["spelling"], local_model.trie)
            counts += lattice.expected_counts(
                local_model.log_weights, chunk["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = map_batches(
        _with_spelling(word_counts), run_e_step, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.exp(model.log_weights) * len(model.pieces)
    piece_counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    return replace(model, log_weights=np.log(piece_counts / piece_counts.sum()))


def _score_words(word_counts: DataFrame, model: SubwordModel) -> DataFrame:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _LATTICE_BYTES, "spelling"):
            lattice = Lattice(chunk["spelling"], broadcast_model.value.trie)
            scores = lattice.log_marginals(broadcast_model.value.log_weights) / np.log(
                10
            )
            yield chunk.drop_columns("spelling").append_column(
                "score", pa.array(scores)
            )

    schema = "word string, seen long, trained long, score double"
    return map_batches(_with_spelling(word_counts), score_batches, schema)


def _common_words(words: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent short words, using the lowest count cutoff that fits in `limit`."""
    short_words = words.filter(octet_length("word") <= _COMMON_WORD_BYTES)
    histogram = (
        short_words.groupBy("seen").count().orderBy(desc("seen")).limit(limit).toArrow()
    )
    cutoffs = histogram["seen"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return (
        short_words.filter(col("seen") >= int(cutoffs[-1]))
        if len(cutoffs)
        else short_words.limit(0)
    )


def _sum_over_words(
    texts: DataFrame, word_scores: DataFrame, max_common_words: int
) -> DataFrame:
    """Return each text's `n_tokens` and the sums of `known`, `log_count` and `score` over tokens.

    Common words would skew the join, so they are looked up in a broadcast table instead.
    """
    metrics = {
        "known": (col("trained") > 0).cast("double"),
        "log_count": F.log10(col("trained") + 0.5),
        "score": col("score"),
    }
    word_scores = word_scores.withColumns(metrics)
    metric_cols = list(metrics)
    common_words = (
        _common_words(word_scores, max_common_words)
        .select("word", *metric_cols)
        .toArrow()
    )
    broadcast_words = texts.sparkSession.sparkContext.broadcast(
        common_words.combine_chunks()
    )

    def sum_common_words(chunk: pa.RecordBatch) -> list:
        tokens = _tokenize(chunk["text"])
        codes = pc.index_in(broadcast_words.value["word"], value_set=tokens.vocabulary)
        matches = broadcast_words.value.select(metric_cols).filter(codes.is_valid())
        matched_codes = codes.drop_null()
        lookup = np.zeros((len(metric_cols), len(tokens.vocabulary)))
        lookup[:, matched_codes.to_numpy()] = [
            column.to_numpy() for column in matches.columns
        ]
        sums = [arrays.group_sums(row[tokens.codes], tokens.bounds) for row in lookup]
        is_rare = (
            np.bincount(matched_codes.to_numpy(), minlength=lookup.shape[1]) == 0
        )[tokens.codes]
        rare_words = tokens.vocabulary.take(tokens.codes[is_rare])
        rare_bounds = arrays.sizes_to_bounds(is_rare)[tokens.bounds]
        return [np.diff(tokens.bounds), *sums, arrays.to_lists(rare_words, rare_bounds)]

    output_schema = (
        f"n_tokens long, {' double, '.join(metric_cols)} double, rare array<string>"
    )
    common_sums = map_texts(
        texts, sum_common_words, output_schema, ["doc_id", "held_out"]
    )
    common_sums = materialize(
        common_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_sums = (
        common_sums.select("row", explode("rare").alias("word"))
        .join(word_scores, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in metric_cols))
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0.0)) for name in metric_cols
    }
    return common_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
