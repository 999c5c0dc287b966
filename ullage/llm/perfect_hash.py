"""A minimal perfect hash that maps n distinct keys to slots 0 to n - 1, at about 5 bits per key.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (SEA 2017).
Each level is a bit array with a bit set at every position that exactly one key hashes to. Colliding
keys move to the next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from dataclasses import dataclass

import numpy as np

from ullage.llm.arrays import prefix_sums, splitmix64

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = splitmix64(splitmix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(n_bits)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Per-level bit arrays concatenated as 64-bit words. Each key is a row of two 64-bit halves."""

    words: np.ndarray
    level_words: np.ndarray
    marks_before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for the given keys, which must be distinct."""
        levels = []
        while len(keys):
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(np.uint64))
            keys = keys[~is_unique[positions]]
        words = np.concatenate([np.zeros(0, np.uint64), *levels])
        level_words = np.array([len(level) for level in levels], np.int64)
        return cls(words, level_words, prefix_sums(np.bitwise_count(words), np.uint32))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            positions = _bit_positions(keys[unresolved], level, 64 * n_words)
            word_indices = word_offset + positions // 64
            words = self.words[word_indices]
            bit_masks = np.uint64(1) << (positions % 64).astype(np.uint64)
            ranks = self.marks_before[word_indices] + np.bitwise_count(
                words & (bit_masks - 1)
            )
            is_set = words & bit_masks != 0
            slots[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
            word_offset += n_words
        return slots
