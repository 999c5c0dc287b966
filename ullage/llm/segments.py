"""Pigeonhole filter for the Jaccard similarity join, applied to the sets within one task.

See Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (VLDB 2015).
The hash range is partitioned into segments shared by all sets in a size band. Two sets whose
subsets of a segment do not match differ by at least one token there, and by at least two if they
also have no match in the one-deletion neighbourhood. Probes that guarantee more differences than
the threshold allows therefore find every similar set.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ullage.llm.arrays import Ragged, prefix_sums, splitmix64

# Segments per required difference. The headroom lets probe allocation skip expensive segments.
_HEADROOM_FACTOR = 1.15


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity in percent. Above 50, similar sets are at most one band apart."""

    percent: int

    def __post_init__(self):
        if not 50 < self.percent <= 100:
            raise ValueError("The similarity must be above 50 percent and at most 100")

    def is_met(self, overlap, size, other_size):
        """Check if sets sharing `overlap` tokens meet the threshold. Accepts arrays or Columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * 100 // self.percent

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each size's band (up to 2 ** band) and whether matches can be in the next band.

        Each pair is searched for in the band of its larger set.
        """
        size_bands = np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
        return size_bands, self._largest_partner(sizes) > 1 << size_bands

    def differences_to_prove(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set and a match in a band, plus one."""
        combined_sizes = sizes + np.minimum(self._largest_partner(sizes), 1 << bands)
        return combined_sizes * (100 - self.percent) // (100 + self.percent) + 1

    def n_segments(self, bands: np.ndarray) -> np.ndarray:
        """Return the number of segments in each band."""
        return (_HEADROOM_FACTOR * self.differences_to_prove(1 << bands, bands)).astype(
            np.int64
        ) + 2


class Segments:
    """Sorted sets of token hashes, partitioned into the segments of their own or the next band.

    `members` holds the indices of the included sets. A subset's signature is the sum of its tokens
    plus a hash of its band and segment, so a token can be deleted by subtracting it.
    """

    def __init__(self, sets: Ragged, threshold: JaccardThreshold, next_band: bool):
        bands, reaches_next = threshold.bands(sets.lengths)
        is_member = reaches_next if next_band else sets.lengths > 0
        self.members = np.flatnonzero(is_member)
        sizes = sets.lengths[is_member]
        bands = bands[is_member] + next_band
        self.bands = bands
        self.needed = threshold.differences_to_prove(sizes, bands)
        self._tokens = sets.values[sets.spread(is_member)]

        counts = threshold.n_segments(bands)
        offsets = prefix_sums(counts)
        fraction = (self._tokens >> np.uint64(33)).view(np.int64)
        self._homes = np.repeat(offsets[:-1], sizes) + (
            fraction * np.repeat(counts, sizes) >> 31
        )
        subset_sizes = np.bincount(self._homes, minlength=offsets[-1])
        self._subsets = Ragged(self._tokens, prefix_sums(subset_sizes))
        segment_ids = np.arange(offsets[-1]) + np.repeat(
            (bands << 40) - offsets[:-1], counts
        )
        signatures = self._subsets.sums(self._tokens, np.uint64) + splitmix64(
            segment_ids.view(np.uint64)
        )
        self.whole = Ragged(signatures.view(np.int64), offsets)

    @cached_property
    def filled(self) -> Ragged:
        """The signatures of each member's non-empty segments."""
        return self.whole.where(self._subsets.lengths > 0)

    @cached_property
    def deletions(self) -> np.ndarray:
        """The signature of each token's segment with that token deleted."""
        return self.whole.values[self._homes] - self._tokens.view(np.int64)

    def cheapest_probes(self, cost_fn) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe signatures for the full-subset index and for the one-deletion index.

        `cost_fn(signatures)` returns their posting list lengths in the two indexes. Per segment, an
        exact lookup guarantees one difference and a neighbourhood lookup guarantees a second. Each
        member greedily selects the cheapest lookups until it reaches the required count.
        """
        exact_cost, superset_cost = cost_fn(self.whole.values)
        subset_cost = self._subsets.sums(cost_fn(self.deletions)[0], np.int64)
        # The second difference depends on the first, so it must never sort before it.
        costs = np.stack(
            [exact_cost, np.maximum(exact_cost, superset_cost + subset_cost)]
        )
        selected = np.zeros(costs.shape, bool)
        bounds = self.whole.offsets.tolist()
        for start, end, n_required in zip(bounds, bounds[1:], self.needed.tolist()):
            cheapest = np.argsort(costs[:, start:end], axis=None, kind="stable")[
                :n_required
            ]
            level, segment = np.divmod(cheapest, end - start)
            selected[level, start + segment] = True
        exact_mask, neighbour_mask = selected
        subset_probes = np.concatenate(
            [self.whole.values[exact_mask], self.deletions[neighbour_mask[self._homes]]]
        )
        return subset_probes, self.whole.values[neighbour_mask]


def segment_for_both_bands(sets: Ragged, threshold: JaccardThreshold) -> list[Segments]:
    """Segment the sets for both their own size band and the next one."""
    return [Segments(sets, threshold, next_band) for next_band in (False, True)]


def count_intersections(
    left: Ragged, right: Ragged, tokens: np.ndarray, chunk_size: int = 2048
) -> np.ndarray:
    """Count how many of the sorted `tokens` each left set shares with each right set."""

    def sorted_coordinates(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        columns = np.searchsorted(tokens, sets.values).clip(max=len(tokens) - 1)
        matches = np.flatnonzero(tokens[columns] == sets.values)
        matches = matches[np.argsort(columns[matches])]
        return sets.owners[matches], columns[matches]

    def incidence_matrix(
        n_sets: int, rows: np.ndarray, columns: np.ndarray, start: int
    ) -> np.ndarray:
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        matrix = np.zeros((n_sets, min(chunk_size, len(tokens) - start)), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    sides = [
        (len(sets), *sorted_coordinates(sets)) for sets in (left, right) if len(tokens)
    ]
    for start in range(0, len(tokens), chunk_size):
        left_matrix, right_matrix = (incidence_matrix(*side, start) for side in sides)
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps
