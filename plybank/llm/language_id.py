"""Language identification with a byte-level convolutional network (based on Kim, 2014).

Each text is split into fixed-length windows. Each window is convolved with filters of several
widths, the activations are max-pooled, and a softmax layer converts them to probabilities.
The input is one-hot, so a convolution is a sum of table lookups, one per byte under the filter.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, greatest, length, lit, substring

from plybank.llm import arrays
from plybank.llm.batches import map_texts
from plybank.llm.corpus import named, sanitised_text
from plybank.llm.training import Adam, bounded_sample, minibatches

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_EXAMPLE = 4
# This byte never occurs in UTF-8, so it is safe for padding a text's last window.
_PADDING = 0xFF
_WINDOWS_PER_STEP = 64
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN: one (width, 256, filters) array per filter width, then a softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a probability distribution over languages for each byte window."""
        pooled = np.empty((len(windows), len(self.weights)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            pooled[batch] = np.hstack(
                [_convolve(bank, windows[batch]).max(0) for bank in self.filters]
            )
        return self._softmax(pooled)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients for each filter bank, `weights` and `bias`."""
        feature_maps = [_convolve(bank, windows) for bank in self.filters]
        pooled = np.hstack([feature_map.max(0) for feature_map in feature_maps])
        logit_grad = self._softmax(pooled)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)

        gradients = []
        pooled_grads = np.hsplit(logit_grad @ self.weights.T, len(self.filters))
        for bank, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            # Max pooling passes gradient only to the bytes under each filter's maximum activation.
            max_positions = feature_map.argmax(0)
            gradient = np.zeros_like(bank)
            for offset, table in enumerate(gradient):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(table, (input_bytes, np.arange(table.shape[1])), pooled_grad)
            gradients.append(gradient)
        return [*gradients, pooled.T @ logit_grad, logit_grad.sum(0)]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the (position, window, filter) activations for a bank of equal-width filters."""
    by_position = np.ascontiguousarray(windows.T, np.intp)
    n_positions = len(by_position) - len(bank) + 1
    activations = bank[0].take(by_position[:n_positions], axis=0)
    for offset in range(1, len(bank)):
        activations += bank[offset].take(
            by_position[offset : offset + n_positions], axis=0
        )
    return activations


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows; return the windows and each text's window bounds."""
    data, bounds = arrays.from_binary(texts)
    lengths = np.diff(bounds)
    padded = np.insert(data, np.repeat(bounds[1:], -lengths % WINDOW_BYTES), _PADDING)
    return padded.reshape(-1, WINDOW_BYTES), arrays.sizes_to_bounds(
        -(-lengths // WINDOW_BYTES)
    )


def train_language_id(
    docs: DataFrame,
    label_col: str = "lang",
    max_examples: int = 12_000,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 32,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on at most `max_examples` documents, balanced across languages.

    Each document contributes four evenly spaced windows, which bounds the sample's size in bytes.
    Rows with no label or no letters are skipped. If none remain, the network has no languages.
    """
    text_bytes = sanitised_text().cast("binary")
    max_offset = greatest(length(text_bytes) - WINDOW_BYTES, lit(0))
    fractions = (np.arange(WINDOWS_PER_EXAMPLE) + 0.5) / WINDOWS_PER_EXAMPLE
    excerpts = [
        substring(text_bytes, (max_offset * frac).cast("int") + 1, WINDOW_BYTES)
        for frac in fractions
    ]
    labelled = docs.filter(col("text").rlike(_LETTER)).select(
        "doc_id",
        named(label_col).cast("string").alias("label"),
        array(*excerpts).alias("excerpts"),
    )
    sample = bounded_sample(labelled, max_examples, balanced=True)
    examples = sample.select("label", explode("excerpts").alias("excerpt")).toArrow()
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    windows, _ = _byte_windows(examples["excerpt"].combine_chunks())

    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    network = ByteNetwork(
        languages.tolist(),
        [init_weights(width, 256, filters_per_width) for width in widths],
        init_weights(len(widths) * filters_per_width, len(languages)),
        np.zeros(len(languages), np.float32),
    )
    optimiser = Adam([*network.filters, network.weights, network.bias], 0.02, steps)
    for batch_indices in minibatches(len(windows), _WINDOWS_PER_STEP, steps, rng):
        optimiser.step(network.gradients(windows[batch_indices], labels[batch_indices]))
    return network


def identify_languages(
    docs: DataFrame, network: ByteNetwork, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each text's most likely language, `lang_pred`, with a `score` from 0 to 1.

    The score is the language's mean probability over the text's windows, weighted by byte count.
    Ties go to the language that sorts first. Null texts and texts with no letters get `und` with a
    score of 0, as do all texts if the network has no languages.
    """
    labels = np.array([*network.languages, UNDETERMINED])

    def predict(chunk: pa.RecordBatch) -> list[np.ndarray]:
        label_ids = np.full(len(chunk), -1)
        scores = np.zeros(len(chunk))
        is_valid = chunk["has_letter"].to_numpy(zero_copy_only=False)
        if network.languages:
            windows, bounds = _byte_windows(chunk["text"].filter(is_valid))
            byte_counts = (windows != _PADDING).sum(1, keepdims=True)
            prob_sums = arrays.group_sums(
                network.probabilities(windows) * byte_counts, bounds
            )
            label_ids[is_valid], scores[is_valid] = prob_sums.argmax(1), prob_sums.max(
                1
            ) / prob_sums.sum(1)
        return [labels[label_ids], scores]

    has_letter = col("text").rlike(_LETTER).eqNullSafe(True).alias("has_letter")
    return map_texts(
        docs, predict, "lang_pred string, score double", keep, [has_letter]
    )
