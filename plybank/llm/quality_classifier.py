"""A quality classifier: a factorisation machine (Rendle, 2010) over three kinds of features.

Each document is a sparse vector of hashed words, text statistics and metadata. Every feature has a
linear weight and a short vector of latent factors, and each pairwise interaction is weighted by the
dot product of the two vectors. All interactions are summed in linear time, because

    sum over i < j of (v_i . v_j) x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    lit,
    log2,
    pmod,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from plybank.llm import arrays
from plybank.llm.batches import map_texts
from plybank.llm.corpus import named
from plybank.llm.training import Adam, bounded_sample, minibatches
from plybank.llm.words import Words, string_hashes
from plybank.operators.ranking import first_per_key
from plybank.session import get_shuffle_partitions

WORD_FEATURES = 1 << 15
METADATA_FEATURES = 1 << 10

# Each character set yields one statistic: the fraction of the text's bytes in that set.
_CHARACTER_SETS = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "#*$%&|<>{}[]=_",
)
_NUM_STATISTICS = len(_CHARACTER_SETS) + 4
_NUM_BINS = 16
_NUM_FEATURES = WORD_FEATURES + METADATA_FEATURES + _NUM_STATISTICS * _NUM_BINS
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row i is the slice `bounds[i]:bounds[i + 1]` of `features` and `values`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = np.diff(self.bounds)[row_indices]
        positions = arrays.concat_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.features[positions],
            self.values[positions],
            arrays.sizes_to_bounds(sizes),
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters and the names of the `metadata` columns used in training."""

    metadata: tuple[str, ...]
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, weight_decay: float
    ) -> list[np.ndarray]:
        """Return mean log loss gradients for the bias, weights and factors, with weight decay."""
        probabilities, terms, sums = self._forward(rows)
        logit_grads = (probabilities - labels) / len(labels)
        row_indices = arrays.group_indices(rows.bounds)
        linear_grads = logit_grads[row_indices] * rows.values
        interaction_grads = [
            linear_grads * other_terms for other_terms in (sums[row_indices] - terms).T
        ]
        weight_grads, *factor_grads = (
            np.bincount(rows.features, g, _NUM_FEATURES)
            for g in [linear_grads, *interaction_grads]
        )
        return [
            logit_grads.sum(keepdims=True),
            weight_grads + weight_decay * self.weights,
            np.column_stack(factor_grads) + weight_decay * self.factors,
        ]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = arrays.group_sums(terms, rows.bounds)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", terms, terms) / 2
        )
        logits = (
            self.bias
            + arrays.group_sums(unary_terms, rows.bounds)
            + (sums * sums).sum(1) / 2
        )
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums


def _metadata_features(docs: DataFrame, column_names: Sequence[str]) -> Column:
    """Hash each column to one feature, first bucketing numeric values by order of magnitude."""

    def hash_column(name: str) -> Column:
        value = named(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * ceil(log2(F.abs(value.cast("double")) + 1))
        return pmod(xxhash64(lit(name), value), lit(METADATA_FEATURES))

    return array(*map(hash_column, column_names)).cast("array<int>").alias("metadata")


def _text_statistics(
    texts: pa.Array, words: Words, n_distinct_words: np.ndarray
) -> np.ndarray:
    """Compute `_NUM_STATISTICS` statistics per text, mostly in the range 0 to 1."""
    data, bounds = arrays.from_binary(texts)
    text_bytes = np.split(data, bounds[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    n_bytes = np.maximum(np.diff(bounds), 1)
    n_words = np.maximum(np.diff(words.bounds), 1)
    char_ratios = [
        histograms[:, list(chars.encode())].sum(1) / n_bytes
        for chars in _CHARACTER_SETS
    ]
    is_adjacent_repeat = ~(
        arrays.run_start_mask(words.codes)
        | arrays.run_start_mask(arrays.group_indices(words.bounds))
    )
    return np.column_stack(
        [
            *np.sqrt(char_ratios),
            np.diff(arrays.sizes_to_bounds(is_adjacent_repeat)[words.bounds]) / n_words,
            n_distinct_words / n_words,
            n_bytes / n_words / _NUM_BINS,
            np.log2(n_words) / _NUM_BINS,
        ]
    )


def _featurise(chunk: pa.RecordBatch) -> SparseRows:
    """Encode words as square-root term frequencies; one-hot encode metadata and binned statistics."""
    words = Words.split(pc.ascii_lower(chunk["text"]))
    word_buckets = (string_hashes(words.vocabulary) % WORD_FEATURES).astype(np.int32)
    flat_indices = np.sort(
        arrays.group_indices(words.bounds) * WORD_FEATURES + word_buckets[words.codes]
    )
    run_bounds = arrays.run_bounds(flat_indices)
    row_indices, features = np.divmod(flat_indices[run_bounds[:-1]], WORD_FEATURES)
    values = np.sqrt(
        np.diff(run_bounds) / np.diff(words.bounds)[row_indices], dtype=np.float32
    )
    sizes = np.bincount(row_indices, minlength=len(chunk))

    bins = np.minimum(
        _text_statistics(chunk["text"], words, sizes) * _NUM_BINS, _NUM_BINS - 1
    ).astype(int)
    metadata = arrays.from_lists(chunk["metadata"])[0].reshape(len(chunk), -1)
    one_hot_features = np.hstack(
        [metadata, METADATA_FEATURES + np.arange(_NUM_STATISTICS) * _NUM_BINS + bins]
    )
    insert_positions = np.repeat(np.cumsum(sizes), one_hot_features.shape[1])
    return SparseRows(
        np.insert(features, insert_positions, WORD_FEATURES + one_hot_features.ravel()),
        np.insert(values, insert_positions, 1.0),
        arrays.sizes_to_bounds(sizes + one_hot_features.shape[1]),
    )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = ("n_chars",),
    max_examples: int = 12_000,
    rank: int = 8,
    steps: int = 300,
    weight_decay: float = 1e-3,
    seed: int = 0,
) -> FactorisationMachine:
    """Train the model on at most `max_examples` documents labelled 0 or 1 in `labels`.

    Other labels, null ids and labels without a matching document are ignored. A document with both
    labels yields one example per label, and documents are deduplicated by id. With no training
    examples, every text scores 0.5.
    """
    binary_labels = labels.select("doc_id", named(label_col).cast("int").alias("label"))
    binary_labels = binary_labels.filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).distinct()
    candidates = docs.select("doc_id", "text", _metadata_features(docs, metadata))
    # Safe to broadcast: the sample has at most `max_examples` rows of two numeric columns.
    sampled_docs = candidates.join(
        broadcast(bounded_sample(binary_labels, max_examples)), "doc_id"
    )
    sampled_docs = first_per_key(
        sampled_docs, ["doc_id", "label"], [xxhash64("text", "metadata")]
    )

    def vectorise_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        rows = _featurise(chunk)
        return [
            arrays.to_lists(column, rows.bounds)
            for column in (rows.features, rows.values)
        ]

    repartitioned = sampled_docs.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id", "label"
    )
    output_schema = "features array<int>, values array<float>"
    examples = map_texts(
        repartitioned,
        vectorise_chunk,
        output_schema,
        ["doc_id", "label"],
        [col("metadata")],
    )
    examples = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    features, bounds = arrays.from_lists(examples["features"].combine_chunks())
    rows = SparseRows(
        features, arrays.from_lists(examples["values"].combine_chunks())[0], bounds
    )
    targets = examples["label"].to_numpy()

    rng = np.random.default_rng(seed)
    factors = rng.normal(0, 0.01 * bool(len(targets)), (_NUM_FEATURES, rank)).astype(
        np.float32
    )
    parameters = [np.zeros(1, np.float32), np.zeros(_NUM_FEATURES, np.float32), factors]
    model = FactorisationMachine(tuple(metadata), *parameters)
    optimiser = Adam(parameters, 0.02, steps)
    for batch in minibatches(len(targets), 128, steps, rng):
        optimiser.step(model.gradients(rows.take(batch), targets[batch], weight_decay))
    return model


def classify_quality(
    docs: DataFrame,
    model: FactorisationMachine,
    threshold: float = 0.7,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0).

    Null text is scored as empty text, using only its statistics and metadata. Null metadata is
    treated as a separate category.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
        scores = broadcast_model.value.probabilities(_featurise(chunk))
        return [scores, (scores >= threshold).astype(np.int32)]

    metadata = _metadata_features(docs, model.metadata)
    return map_texts(
        docs, score_chunk, "score double, predicted int", keep, [metadata], _CHUNK_BYTES
    )
