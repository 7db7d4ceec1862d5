"""Improved consistent weighted sampling (Ioffe, ICDM 2010) and weighted Jaccard similarity."""

import numpy as np

from lootline.llm.arrays import hash_rows, find_sorted_indices

_NUM_UNIFORM_DRAWS = 5
_FEATURES_PER_BATCH = 256


class WeightedSampler:
    """Computes ``num_samples`` hashes per vector. Each hash's collision probability is the weighted Jaccard similarity."""

    def __init__(self, num_samples: int, seed: int = 1):
        multipliers = np.random.default_rng(seed).integers(
            1 << 32, size=(_NUM_UNIFORM_DRAWS, num_samples, 1), dtype=np.uint32
        )
        self._multipliers = multipliers | np.uint32(1)
        self._samples = np.arange(num_samples)

    def _uniforms(self, features: np.ndarray) -> np.ndarray:
        """Return five uniform draws in (0, 1) per sample and feature. A feature gets the same draws in every vector."""
        seeds = hash_rows(
            np.arange(_NUM_UNIFORM_DRAWS)[:, None, None], features
        ).astype(np.uint32)
        uniforms = (
            ((seeds * self._multipliers) >> 8 | 1).view(np.int32).astype(np.float32)
        )
        uniforms *= np.float32(2**-24)
        return uniforms

    def signature(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sample's selected feature and quantization level. Weights must be positive."""
        min_log_a = np.full(len(self._samples), np.inf, np.float32)
        selected = np.zeros((2, len(self._samples)), np.int64)
        log_weights = np.log(weights).astype(np.float32)
        for start in range(0, len(features), _FEATURES_PER_BATCH):
            batch = slice(start, start + _FEATURES_PER_BATCH)
            u1, u2, u3, u4, beta = self._uniforms(features[batch])
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            level = np.floor(log_weights[batch] / r + beta)
            log_a = np.log(c) - r * (level - beta + 1)

            min_indices = log_a.argmin(axis=1)
            improved = np.flatnonzero(log_a[self._samples, min_indices] < min_log_a)
            min_log_a[improved] = log_a[improved, min_indices[improved]]
            selected[0, improved] = features[batch][min_indices[improved]]
            selected[1, improved] = level[improved, min_indices[improved]]
        return hash_rows(*selected)


def weighted_intersection(
    features: np.ndarray,
    weights: np.ndarray,
    other_features: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the element-wise minimum of two vectors (the weighted Jaccard numerator). Features must be sorted."""
    indices = find_sorted_indices(other_features, features)
    return float(np.minimum(weights, other_weights[indices])[indices >= 0].sum())
