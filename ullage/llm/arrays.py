"""Vectorised NumPy and Arrow helpers for processing a batch of texts within a task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_SHORT_STRING_BYTES = 32


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the cumulative sums of `values`, with a leading zero."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=totals[1:])
    return totals


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists stored contiguously: list i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Create a ragged array from an Arrow list array, treating nulls as empty lists."""
        return cls(
            lists.flatten(), prefix_sums(lists.value_lengths().fill_null(0).to_numpy())
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return self.spread(np.arange(len(self), dtype=np.int32))

    @cached_property
    def places(self) -> np.ndarray:
        """The position of each value within its list."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def spread(self, per_list: np.ndarray) -> np.ndarray:
        """Broadcast one item per list to every value in that list."""
        return np.repeat(per_list, self.lengths)

    def sums(self, per_value: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum `per_value`, which is aligned with `values`, within each list."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each list using a boolean mask over `values`."""
        is_numpy = isinstance(self.values, np.ndarray)
        values = self.values[mask] if is_numpy else self.values.filter(mask)
        return Ragged(values, prefix_sums(self.sums(mask, np.int64)))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate each list of numbers."""
        sorted_lists = Ragged(self.values.copy(), self.offsets)
        for values in sorted_lists:
            values.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.offsets] = True
        return sorted_lists.where(is_first[:-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijective hash of unsigned 64-bit integers."""
    mixed = values + _GOLDEN_RATIO
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def get_string_bytes(strings: pa.Array) -> Ragged:
    """Return a zero-copy view of each string's bytes. The array must not contain nulls."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_words(texts: pa.Array) -> Ragged:
    """Split each text into words on ASCII whitespace, dropping empty tokens."""
    tokens = Ragged.from_arrow(pc.ascii_split_whitespace(texts))
    return tokens.where(pc.binary_length(tokens.values).to_numpy() > 0)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash per string. Short strings are hashed in vectorised 8-byte chunks."""
    string_bytes = get_string_bytes(strings)
    starts = string_bytes.offsets[:-1]
    lengths = string_bytes.lengths
    padded = np.concatenate([string_bytes.values, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def read_chunk(rows: np.ndarray | slice, offset: int) -> np.ndarray:
        return windows[starts[rows] + offset] & _BYTE_PREFIX_MASKS.take(
            lengths[rows] - offset, mode="clip"
        )

    hashes = splitmix64(
        lengths.view(np.uint64) * _GOLDEN_RATIO ^ read_chunk(slice(None), 0)
    )
    for offset in range(8, _SHORT_STRING_BYTES, 8):
        rows = np.flatnonzero(lengths > offset)
        hashes[rows] = splitmix64(hashes[rows] ^ read_chunk(rows, offset))
    for row in np.flatnonzero(lengths > _SHORT_STRING_BYTES):
        hashes[row] = xxhash.xxh3_64_intdigest(
            padded[starts[row] : starts[row] + lengths[row]]
        )
    return hashes


def hash_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text after ASCII lowercasing."""
    words = split_words(pc.ascii_lower(texts))
    return Ragged(hash_strings(words.values), words.offsets)


def hash_ngrams(tokens: Ragged, ngram_size: int) -> Ragged:
    """Hash each n-gram of token hashes. A non-empty list shorter than an n-gram yields one hash."""
    n_tokens = len(tokens.values)
    remaining = tokens.spread(tokens.lengths) - tokens.places
    padded = np.concatenate([tokens.values, np.zeros(ngram_size, np.uint64)])
    hashes = tokens.values.copy()
    for offset in range(1, ngram_size):
        hashes *= _GOLDEN_RATIO
        hashes += padded[offset : offset + n_tokens] * (remaining > offset)
    is_start = (remaining >= ngram_size) | (tokens.places == 0)
    return Ragged(splitmix64(hashes), tokens.offsets).where(is_start)


def merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along `src`-`dst` edges (union-find), labelling each by its smallest node."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (compressed := labels[labels])).any():
            labels = compressed
    return labels
