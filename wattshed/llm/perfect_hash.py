"""Minimal perfect hash function for 128-bit keys, using a few bits per key.

Implemented as a cascade of bitmaps (Limasset et al., "Fast and Scalable Minimal Perfect Hashing for
Massive Key Sets"). A key that hashes to a collision-free position sets that bit, and colliding keys
fall through to the next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from dataclasses import dataclass

import numpy as np

from wattshed.llm.hashing import mix64
from wattshed.llm.words import lengths_to_offsets

_WORD_BITS = 64
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """One-to-one mapping from ``n`` keys to the slots 0 to ``n - 1``.

    Attributes:
        bitmap: concatenated 64-bit words of all levels.
        levels: word offsets of the level boundaries in ``bitmap``.
        ranks: number of set bits before each word.
    """

    bitmap: np.ndarray
    levels: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, bitmap: np.ndarray, levels: np.ndarray) -> "PerfectHash":
        return cls(bitmap, levels, lengths_to_offsets(np.bitwise_count(bitmap)))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash from one or more distinct keys, given as unsigned high and low 64-bit halves."""
        bitmaps = []
        while len(high):
            num_bits = -(-len(high) * _BITS_PER_KEY // _WORD_BITS) * _WORD_BITS
            positions = _bit_positions(high, low, len(bitmaps), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            bitmaps.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            collided = ~is_unique[positions]
            high, low = high[collided], low[collided]
        return cls.of(
            np.concatenate(bitmaps),
            lengths_to_offsets([len(bitmap) for bitmap in bitmaps]),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key returns either -1 or another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, end) in enumerate(zip(self.levels, self.levels[1:])):
            positions = _bit_positions(
                high[pending], low[pending], level, int(end - start) * _WORD_BITS
            )
            word_indices = start + positions // _WORD_BITS
            bit_masks = np.uint64(1) << (positions % _WORD_BITS).astype(np.uint64)
            words = self.bitmap[word_indices]
            found = (words & bit_masks) != 0
            slots[pending[found]] = (
                self.ranks[word_indices] + np.bitwise_count(words & (bit_masks - 1))
            )[found]
            pending = pending[~found]
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, num_bits: int
) -> np.ndarray:
    return (mix64(high ^ mix64(low, level)) % np.uint64(num_bits)).astype(np.int64)
