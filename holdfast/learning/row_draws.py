"""Row sampling for tree training. Most cells hold a single row and are sampled directly from raw random bits."""

from __future__ import annotations

import math

import numpy as np

_UNIFORM_LEVELS = 1 << 16
_POISSON_CUMULATIVE = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_QUANTILES = np.searchsorted(
    _POISSON_CUMULATIVE, (np.arange(_UNIFORM_LEVELS) + 0.5) / _UNIFORM_LEVELS
).astype(np.uint8)


def _random_uint16(rng: np.random.Generator, size: int) -> np.ndarray:
    return rng.bit_generator.random_raw(size // 4 + 1).view(np.uint16)[:size]


def resample(
    rng: np.random.Generator, row_counts: np.ndarray, trees: int
) -> np.ndarray:
    """Return Poisson bootstrap sample counts of shape ``(trees, cells)``, given each cell's row count."""
    sample_counts = _POISSON_QUANTILES.take(
        _random_uint16(rng, trees * len(row_counts)), mode="clip"
    )
    sample_counts = sample_counts.reshape(trees, len(row_counts)).astype(np.int64)
    non_singletons = np.flatnonzero(row_counts != 1)
    sample_counts[:, non_singletons] = rng.poisson(
        row_counts[non_singletons], (trees, len(non_singletons))
    )
    return sample_counts


def subsample(
    rng: np.random.Generator, row_counts: np.ndarray, fraction: float
) -> np.ndarray:
    """Return each cell's Bernoulli sample count, selecting every row with probability ``fraction``."""
    sample_counts = row_counts * (
        _random_uint16(rng, len(row_counts)) < math.ceil(fraction * _UNIFORM_LEVELS)
    )
    multi_row_cells = np.flatnonzero(row_counts > 1)
    sample_counts[multi_row_cells] = rng.binomial(row_counts[multi_row_cells], fraction)
    return sample_counts
