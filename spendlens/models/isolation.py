"""Isolation forest (Liu, Ting and Zhou, 2008): anomalous days take fewer random splits to isolate."""

import math

import numpy as np
from pyspark.sql import Column

from spendlens.models.batches import fit_per_project

# Smaller differences between standardised values are rounding error, e.g. the cosines of Tuesday and Sunday.
_MIN_FEATURE_RANGE = 1e-7


def isolation_scores(
    training_features: Column,
    new_features: Column,
    n_features: int,
    n_trees: int,
    contamination: float,
    seed: int,
) -> Column:
    """Return an array of scores for the training days followed by the new days; negative scores are outliers.

    Both inputs are flattened row-major arrays with ``n_features`` values per day. Scores are offset so that the
    fraction ``contamination`` of the training days falls below zero.
    """

    def score_project(
        training_values: np.ndarray, new_values: np.ndarray
    ) -> np.ndarray:
        samples = np.concatenate([training_values, new_values]).reshape(-1, n_features)
        training_size = len(training_values) // n_features
        if training_size < 2:
            return np.zeros(len(samples))
        raw_scores = _compute_isolation_scores(
            samples, training_size, n_trees, np.random.default_rng(seed)
        )
        return np.quantile(raw_scores[:training_size], 1 - contamination) - raw_scores

    def fit(training_values: np.ndarray, new_values: np.ndarray) -> list[np.ndarray]:
        return [np.stack(list(map(score_project, training_values, new_values)))]

    return fit_per_project(
        fit, [training_features, new_features], {"scores": "ARRAY<DOUBLE>"}
    )["scores"]


def _compute_isolation_scores(
    samples: np.ndarray, training_size: int, n_trees: int, rng: np.random.Generator
) -> np.ndarray:
    """Score samples by growing all trees level by level on the full training set, tracking only each sample's node."""
    training_values = np.tile(samples[:training_size].T, n_trees)
    node_ids = np.repeat(np.arange(n_trees)[:, None], len(samples), axis=1)
    depth = np.zeros(node_ids.shape)
    max_depth = math.ceil(math.log2(training_size))
    for level in range(max_depth):
        feature, threshold = _sample_splits(
            training_values, node_ids[:, :training_size].ravel(), n_trees << level, rng
        )
        depth += np.isfinite(threshold)[node_ids]
        node_ids = 2 * node_ids + (
            samples[np.arange(len(samples)), feature[node_ids]] > threshold[node_ids]
        )
    leaf_sizes = np.bincount(
        node_ids[:, :training_size].ravel(), minlength=n_trees << max_depth
    )
    avg_path_lengths = _average_path_lengths(training_size)
    return 2.0 ** -(
        (depth + avg_path_lengths[leaf_sizes[node_ids]]).mean(axis=0)
        / avg_path_lengths[training_size]
    )


def _sample_splits(
    values: np.ndarray, node_ids: np.ndarray, n_nodes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a non-constant feature and a uniform threshold in its range per node; leaves get an infinite threshold."""
    low = np.full((len(values), n_nodes), np.inf)
    high = np.full((len(values), n_nodes), -np.inf)
    for index, column in enumerate(values):
        np.minimum.at(low[index], node_ids, column)
        np.maximum.at(high[index], node_ids, column)
    feature = np.where(
        high - low > _MIN_FEATURE_RANGE, rng.random(low.shape), -1.0
    ).argmax(axis=0)
    low = low[feature, np.arange(n_nodes)]
    high = high[feature, np.arange(n_nodes)]
    can_split = high - low > _MIN_FEATURE_RANGE
    return feature, np.where(can_split, low, np.inf) + rng.random(n_nodes) * np.where(
        can_split, high - low, 0.0
    )


def _average_path_lengths(max_size: int) -> np.ndarray:
    """Return the mean depth of a random binary tree on n points, 2 H(n - 1) - 2 (n - 1) / n, for n in [0, max_size]."""
    sizes = np.arange(2, max_size + 1)
    return np.concatenate(
        [[0.0, 0.0], 2 * np.cumsum(1 / (sizes - 1)) - 2 * (sizes - 1) / sizes]
    )
