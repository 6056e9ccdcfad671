"""A random forest (Breiman, 2001) for binary classification, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomForest:
    """A binary classifier whose nodes route to the second child if a feature exceeds the threshold.

    Leaves point to themselves, so every traversal takes `depth` steps. `shares` holds each node's
    fraction of positive samples.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    depth: int

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        depth: int = 14,
        seed: int = 0,
    ) -> "RandomForest":
        """Fit each tree on a bootstrap sample, using a random third of the features per split."""
        rng, nodes = np.random.default_rng(seed), []

        def build_tree(indices: np.ndarray, remaining_depth: int) -> int:
            node_id = len(nodes)
            positive_rate = labels[indices].mean()
            nodes.append((0, 0.0, (node_id, node_id), positive_rate))
            if remaining_depth and 0 < positive_rate < 1:
                feature_subset = rng.permutation(samples.shape[1])[
                    : -(-samples.shape[1] // 3)
                ]
                if split := _best_split(
                    samples[np.ix_(indices, feature_subset)], labels[indices]
                ):
                    feature = feature_subset[split[0]]
                    threshold = split[1]
                    right_mask = samples[indices, feature] > threshold
                    children = build_tree(
                        indices[~right_mask], remaining_depth - 1
                    ), build_tree(indices[right_mask], remaining_depth - 1)
                    nodes[node_id] = feature, threshold, children, positive_rate
            return node_id

        roots = [
            build_tree(rng.integers(len(samples), size=len(samples)), depth)
            for _ in range(trees)
        ]
        return cls(np.array(roots), *map(np.array, zip(*nodes)), depth)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's positive-class probability, averaged over the trees."""
        nodes = np.tile(self.roots, (len(samples), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(samples, self.features[nodes], axis=1)
            nodes = self.children[nodes, (values > self.thresholds[nodes]).astype(int)]
        return self.shares[nodes].mean(1)


def _best_split(features: np.ndarray, labels: np.ndarray) -> tuple[int, float] | None:
    """Return the column and threshold minimising Gini impurity, or None if all rows are equal."""
    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    num_left = np.arange(1, len(labels))[:, None]
    positives_left = np.cumsum(labels[order], axis=0)[:-1]
    num_right = len(labels) - num_left
    positives_right = labels.sum() - positives_left
    impurity = positives_left * (1 - positives_left / num_left) + positives_right * (
        1 - positives_right / num_right
    )
    impurity[sorted_values[1:] == sorted_values[:-1]] = np.inf
    split_index, column = np.unravel_index(impurity.argmin(), impurity.shape)
    if np.isinf(impurity[split_index, column]):
        return None
    low, high = sorted_values[split_index : split_index + 2, column]
    return column, min((low + high) / 2, np.nextafter(high, low))
