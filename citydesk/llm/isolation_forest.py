"""Isolation forest anomaly detection: samples isolated by few random splits are anomalous.

See Liu, Ting and Zhou, "Isolation forest" (2008). A tree trained on normal samples splits only
within their range, so a distant outlier would follow the same path as the most extreme normal
sample. To avoid this, as in random cut forests, an out-of-range sample terminates at a node with
the probability that a split over the extended range would separate it from the training samples.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NODE_DTYPE = np.dtype(
    [
        ("feature", np.intp),
        ("low", float),
        ("high", float),
        ("cut", float),
        ("length", float),
    ]
)


@dataclass(frozen=True)
class IsolationForest:
    nodes: np.ndarray  # One tree per row; the children of node i are 2i + 1 and 2i + 2
    usual_length: float

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        num_trees: int = 100,
        samples_per_tree: int = 256,
        seed: int = 0,
    ) -> Self:
        """Fit each tree on its own random subsample. Requires at least two ``samples``."""
        rng = np.random.default_rng(seed)
        samples_per_tree = min(samples_per_tree, len(samples))
        num_levels = int(np.ceil(np.log2(samples_per_tree))) + 1
        nodes = np.zeros((num_trees, 2**num_levels - 1), _NODE_DTYPE)
        nodes["low"], nodes["high"] = -np.inf, np.inf
        for tree in nodes:
            _grow_tree(
                tree, 0, rng.choice(samples, samples_per_tree, replace=False), rng
            )
        return cls(nodes, _average_path_length(samples_per_tree))

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, near 1 for outliers."""
        num_trees, nodes_per_tree = self.nodes.shape
        feature, low, high, threshold, length = (
            self.nodes[name].ravel() for name in _NODE_DTYPE.names
        )
        tree_offsets = np.arange(num_trees) * nodes_per_tree
        node_index = np.zeros((len(samples), num_trees), np.intp)
        reach_prob = np.ones(node_index.shape)
        path_lengths = np.zeros(node_index.shape)
        for _ in range(nodes_per_tree.bit_length()):
            flat_index = tree_offsets + node_index
            path_lengths += reach_prob * length[flat_index]
            value = np.take_along_axis(samples, feature[flat_index], axis=1)
            node_min = low[flat_index]
            node_max = high[flat_index]
            gap = np.maximum(np.maximum(node_min - value, value - node_max), 0)
            reach_prob *= 1 - gap / np.maximum(gap + node_max - node_min, 1e-12)
            node_index = 2 * node_index + 1 + (value > threshold[flat_index])
        return 2 ** -(path_lengths.mean(axis=1) / self.usual_length)


def _grow_tree(
    tree: np.ndarray, node_index: int, samples: np.ndarray, rng: np.random.Generator
) -> None:
    if len(samples) < 2 or 2 * node_index + 1 >= len(tree):
        tree["length"][node_index] = _average_path_length(len(samples))
        return
    feature = rng.integers(samples.shape[1])
    values = samples[:, feature]
    low, high = values.min(), values.max()
    threshold = rng.uniform(low, high)
    tree[node_index] = feature, low, high, threshold, 1
    _grow_tree(tree, 2 * node_index + 1, samples[values <= threshold], rng)
    _grow_tree(tree, 2 * node_index + 2, samples[values > threshold], rng)


def _average_path_length(num_samples: int) -> float:
    """Return the expected number of splits needed to isolate one of ``num_samples`` samples."""
    if num_samples < 3:
        return max(num_samples - 1, 0)
    return (
        2 * (np.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )
