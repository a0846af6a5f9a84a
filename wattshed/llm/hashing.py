"""A vectorized 64-bit integer hash."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with SplitMix64. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * _GAMMA % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_FIRST)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_SECOND)
    return mixed ^ (mixed >> 31)
