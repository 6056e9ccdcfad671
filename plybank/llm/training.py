"""Shared classifier training utilities: bounded sampling of labelled rows and an optimiser."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

MAX_LABELS = 1_000
_DRAWS = 1 << 53


def bounded_sample(df: DataFrame, max_rows: int, balanced: bool = False) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows with a non-null `label`.

    If `balanced`, each label gets an equal share of the sample, limited by its row count. Rows
    are filtered by hash within their partitions, so only about `max_rows` of them are shuffled.
    """
    df = df.filter(col("label").isNotNull())
    label_counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    if not label_counts:
        return df
    total = sum(count for _, count in label_counts)
    fractions = [
        max_rows / (count * len(label_counts) if balanced else total)
        for _, count in label_counts
    ]
    fraction = map_from_arrays(
        lit([label for label, _ in label_counts]), lit(fractions)
    )[col("label")]
    sample_key = pmod(xxhash64(*df.columns), lit(_DRAWS)) / _DRAWS / fraction
    return df.filter(sample_key < 1).orderBy(sample_key).limit(max_rows)


def minibatches(
    n_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield `steps` minibatches of row indices, reshuffling the rows for each epoch."""
    pending = np.zeros(0, np.int64)
    for _ in range(steps if n_rows else 0):
        if len(pending) < batch_size:
            pending = np.concatenate([pending, rng.permutation(n_rows)])
        yield pending[:batch_size]
        pending = pending[batch_size:]


class Adam:
    """Adam (Kingma and Ba, 2015) with linear learning rate decay to zero. Updates in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to every parameter."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        learning_rate *= (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        state = zip(self._parameters, self._means, self._squares, gradients)
        for parameter, first_moment, second_moment, gradient in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
