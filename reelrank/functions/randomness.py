"""Deterministic pseudorandom values, computed by hashing a seed with each row's keys.

Unlike `rand()`, they do not depend on partitioning or row order, so a task that is retried
after an executor failure produces exactly the same values.
"""

from __future__ import annotations

import numpy as np


def hashed_uniform(seed: int, *keys: str) -> str:
    """Return SQL for a uniform value in (0, 1), determined by the seed and key expressions."""
    bits = f"shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(keys)}), 12)"
    return f"(({bits} + 0.5D) / {2**52})"


def hashed_integers(bounds: np.ndarray, *keys: int | np.ndarray) -> np.ndarray:
    """Return uniform integers in [0, bounds), using NumPy broadcasting across all arguments."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        # One SplitMix64 step (Steele, Lea and Flood, 2014) per key.
        state = state ^ np.asarray(key, np.int64).view(np.uint64)
        state += 0x9E3779B97F4A7C15
        state ^= state >> 30
        state *= 0xBF58476D1CE4E5B9
        state ^= state >> 27
        state *= 0x94D049BB133111EB
        state ^= state >> 31
    return (state % bounds.astype(np.uint64)).view(np.int64)


def hashed_normals(*keys: int | np.ndarray) -> np.ndarray:
    """Return standard normal values via the Box-Muller transform, broadcasting across the keys."""
    u1, u2 = (
        (hashed_integers(np.array(2**52), n, *keys) + 0.5) / 2**52 for n in (1, 2)
    )
    return np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)
