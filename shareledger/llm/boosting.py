"""Gradient-boosted trees for binary classification, small enough to serialize with every task.

The trees are oblivious: all nodes at one level use the same split. The split outcomes form the bits
of a row's leaf index, so a whole batch is scored with a few vectorized comparisons per tree.
"""

from dataclasses import dataclass

import numpy as np

from shareledger.llm.arrays import logistic

_BINS = 16
_LEAF_PENALTY = 3.0
_FEATURE_FRACTION = 0.4
_ROWS_PER_TREE = 6000


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's split feature and threshold per level, and its leaf values."""

    tested: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 220,
        depth: int = 6,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Minimize the logistic loss with Newton steps. `features` has one row per feature."""
        rng = np.random.default_rng(0)
        bin_edges = np.array([_compute_bin_edges(feature) for feature in features])
        binned = np.array(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(bin_edges, features)
            ]
        )
        log_odds, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            predictions = logistic(log_odds)
            residuals, hessians = labels - predictions, predictions * (1 - predictions)
            # Choose splits on a sample that favors large residuals, reweighted to remove the bias.
            sample_probs = np.minimum(
                1,
                _ROWS_PER_TREE * np.abs(residuals) / (np.abs(residuals).sum() + 1e-12),
            )
            rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            weighted = (
                residuals[rows] / sample_probs[rows],
                hessians[rows] / sample_probs[rows],
            )
            split_features, split_bins = _choose_splits(
                binned[:, rows], *weighted, depth, rng
            )
            leaf = _get_leaf_indices(binned, split_features, split_bins)
            totals = [
                np.bincount(leaf, weights, 1 << depth)
                for weights in (residuals, hessians)
            ]
            leaf_values = learning_rate * totals[0] / (totals[1] + _LEAF_PENALTY)
            log_odds += leaf_values[leaf]
            trees.append(
                (
                    split_features,
                    bin_edges[split_features, split_bins],
                    leaf_values.astype(np.float32),
                )
            )
        return cls(*map(np.array, zip(*trees)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(features.shape[1], np.float32)
        for split_features, thresholds, leaf_values in zip(
            self.tested, self.thresholds, self.leaves
        ):
            total += leaf_values.take(
                _get_leaf_indices(features, split_features, thresholds)
            )
        return total


def _compute_bin_edges(feature: np.ndarray) -> np.ndarray:
    values = np.unique(feature)
    if len(values) >= _BINS:
        values = np.unique(
            np.quantile(feature, np.linspace(0, 0.98, _BINS - 1), method="lower")
        )
    return np.pad(values, (0, _BINS - 1 - len(values)), constant_values=np.inf)


def _get_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf = np.zeros(
        features.shape[1], np.min_scalar_type((1 << len(split_features)) - 1)
    )
    for feature, threshold in zip(split_features, thresholds):
        leaf += leaf + (features[feature] > threshold)
    return leaf


def _choose_splits(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Greedily choose the split feature and bin with the highest gain at each level."""
    leaf = np.zeros(binned.shape[1], np.int64)
    splits = []
    for level in range(depth):
        candidates = []
        for feature in rng.permutation(len(binned))[
            : int(len(binned) * _FEATURE_FRACTION) + 1
        ]:
            histogram_index = leaf * _BINS + binned[feature]
            residual_sums, hessian_sums = (
                np.bincount(histogram_index, weights, _BINS << level)
                .reshape(-1, _BINS)
                .cumsum(axis=1)
                for weights in (residuals, hessians)
            )
            gain = _gain(residual_sums, hessian_sums)
            gain += _gain(
                residual_sums[:, -1:] - residual_sums,
                hessian_sums[:, -1:] - hessian_sums,
            )
            candidates.append((gain[:-1].max(), feature, gain[:-1].argmax()))
        _, feature, split_bin = max(candidates)
        splits.append((feature, split_bin))
        leaf += leaf + (binned[feature] > split_bin)
    return np.array(splits).T


def _gain(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
    return (residual_sums**2 / (hessian_sums + _LEAF_PENALTY)).sum(axis=0)
