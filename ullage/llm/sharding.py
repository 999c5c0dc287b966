"""Byte-balanced sharding by histogram sort, using only built-in Spark functions.

See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (ICPP 1993). Probes split the
key space into bins, and one aggregation computes exact byte and row counts per bin. Bins that are
too coarse to locate a splitter are refined. The documents are then shuffled once, by bin, and the
exact row counts map positions within a bin to contiguous positions within a shard.
"""

import json
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ullage.llm.frames import materialize, text_or_empty, unique_column_name
from ullage.storage.scratch import scratch_scope

ROW_OVERHEAD = 8

# A key has 44 bits of text hash and 16 of id hash. The bins of each pass are 2 ** shift wide.
_ID_BITS = 16
_SHIFTS = (48, 40, 32, _ID_BITS, 8, 0)
_LAYOUT_SCHEMA = "array<struct<start: long, shard: int, slot: long>>"


class _HistogramBin(NamedTuple):
    start: int
    size: int
    rows: int
    largest: int


def _row_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD


def _sort_key() -> Column:
    """Build a pseudorandom key that keeps duplicate texts adjacent but splittable by id."""
    text_hash = shiftrightunsigned(xxhash64(text_or_empty()), 20)
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    return shiftleft(text_hash, _ID_BITS) + id_hash


def _bin_start(key: Column, refined_bins: list[set[int]]) -> Column:
    """Return the lower bound of a key's bin, given the bins refined in each pass."""
    starts = [key.bitwiseAND(-1 << shift) for shift in _SHIFTS]
    start = starts[len(refined_bins)]
    for coarse_start, refined_starts in reversed(list(zip(starts, refined_bins))):
        start = when(coarse_start.isin(sorted(refined_starts)), start).otherwise(
            coarse_start
        )
    return start


def _count_bins(keys: DataFrame, refined_bins: list[set[int]]) -> list[_HistogramBin]:
    key = col("key")
    if refined_bins:
        keys = keys.where(
            key.bitwiseAND(-1 << _SHIFTS[len(refined_bins) - 1]).isin(
                sorted(refined_bins[-1])
            )
        )
    bin_stats = keys.groupBy(_bin_start(key, refined_bins)).agg(
        F.sum("size"), count("*"), F.max("size")
    )
    return [_HistogramBin(*row) for row in bin_stats.collect()]


class _Histogram:
    """Non-empty bins in key order, with the target cumulative byte count for each splitter."""

    def __init__(self, bins: list[_HistogramBin], n_shards: int):
        self.cells = sorted(bins)
        self.bytes_below = [0, *accumulate(bin_.size for bin_ in self.cells)]
        self.rows_below = [0, *accumulate(bin_.rows for bin_ in self.cells)]
        self.shard_bytes = self.bytes_below[-1] / n_shards
        self.goals = [self.shard_bytes * shard for shard in range(1, n_shards) if bins]

    def _cell_at(self, target: float) -> int:
        return bisect_right(self.bytes_below, target) - 1

    def _nearer(self, target: float, *splits: int) -> tuple[float, int]:
        return min((abs(self.bytes_below[split] - target), split) for split in splits)

    def coarse_cells(self, tolerance: float, n_tasks: int) -> set[int]:
        """Return the starts of bins too coarse for a splitter or over one task's share of rows."""
        coarse_bins = [
            bin_ for bin_ in self.cells if bin_.rows * n_tasks > self.rows_below[-1]
        ]
        for target in self.goals:
            index = self._cell_at(target)
            if (
                2 * self._nearer(target, index, index + 1)[0]
                > tolerance * self.shard_bytes
            ):
                coarse_bins.append(self.cells[index])
        return {bin_.start for bin_ in coarse_bins if bin_.rows > 1}

    def cuts(self, tolerance: float) -> list[int]:
        """Return each shard's first bin index. Duplicate texts are split only to keep balance."""
        text_hashes = [bin_.start >> _ID_BITS for bin_ in self.cells]
        max_error = (
            max([tolerance * self.shard_bytes, *(bin_.largest for bin_ in self.cells)])
            / 2
        )
        splits = [0]
        for target in self.goals:
            index = self._cell_at(target)
            text_hash = text_hashes[index]
            error, split = self._nearer(
                target,
                bisect_left(text_hashes, text_hash),
                bisect_right(text_hashes, text_hash),
            )
            splits.append(
                split
                if error <= max_error
                else self._nearer(target, index, index + 1)[1]
            )
        return sorted(splits)

    def layout(self, tolerance: float) -> Column:
        """Return each bin's start, shard and first slot as a single array literal."""
        splits, assignments = self.cuts(tolerance), []
        for index, bin_ in enumerate(self.cells):
            shard = bisect_right(splits, index) - 1
            slot = self.rows_below[index] - self.rows_below[splits[shard]]
            assignments.append({"start": bin_.start, "shard": shard, "slot": slot})
        return from_json(lit(json.dumps(assignments)), _LAYOUT_SCHEMA)


def _refine_histogram(
    keys: DataFrame, n_shards: int, tolerance: float
) -> tuple[_Histogram, list[set[int]]]:
    n_tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    final_bins, refined_bins = [], []
    while True:
        new_bins = _count_bins(keys, refined_bins)
        histogram = _Histogram(final_bins + new_bins, n_shards)
        coarse_starts = histogram.coarse_cells(tolerance, n_tasks)
        if not coarse_starts or len(refined_bins) + 1 == len(_SHIFTS):
            return histogram, refined_bins
        final_bins += [bin_ for bin_ in new_bins if bin_.start not in coarse_starts]
        refined_bins.append(coarse_starts)


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add each document's `size`, `shard` and `slot` (its zero-based position in the shard).

    The size is the text's UTF-8 byte length (0 for null) plus `ROW_OVERHEAD`. A shard's size
    differs from the mean by at most `tolerance` times the mean or the largest document's size,
    whichever is greater. Duplicate texts get adjacent slots and share a shard unless that would
    violate this bound. Rows with the same id (including null) and text always share a shard, but
    get distinct slots. Other columns are preserved, and empty input returns no rows.

    The number of histogram bins is bounded by the shard and shuffle partition counts, regardless
    of the corpus. No task sorts an entire shard.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    with scratch_scope():
        keys = materialize(
            docs.select(_sort_key().alias("key"), _row_size().alias("size"))
        )
        histogram, refined_bins = _refine_histogram(keys, n_shards, tolerance)
    key_col = unique_column_name(docs, "key")
    bin_col = unique_column_name(docs, "cell")
    layout = docs.sparkSession.tvf.inline(histogram.layout(tolerance)).toDF(
        bin_col, "shard", "slot"
    )
    keyed = docs.drop("size", "shard", "slot").withColumns(
        {"size": _row_size(), key_col: _sort_key()}
    )
    assigned = keyed.join(
        broadcast(layout), _bin_start(col(key_col), refined_bins) == col(bin_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy(bin_col).orderBy(key_col, "doc_id")
    )
    return assigned.withColumn("slot", col("slot") + row_number - 1).drop(
        key_col, bin_col
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.002
) -> None:
    """Write documents to a new Parquet table partitioned by shard, each file sorted by slot."""
    sharded = assign_shards(docs, n_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
