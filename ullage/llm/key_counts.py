"""Corpus-wide word and n-gram count tables, with exact lookups that avoid a large join.

These tables grow with the corpus and cannot be broadcast, but a bounded number of frequent keys
accounts for nearly all occurrences. Those keys are broadcast to the tasks. Only occurrences of the
remaining keys are joined, so the join has no hot keys.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    log2,
    posexplode,
    zeroifnull,
)

from ullage.llm.arrays import Ragged
from ullage.llm.frames import (
    derive_columns,
    map_partitions,
    row_keys,
    materialize,
    text_or_empty,
)
from ullage.operators.keyed import join_large

KeyExtractor = Callable[[pa.Array], Ragged]

_MAX_KEYS_PER_TASK = 1 << 19


def _value_counts(keys: np.ndarray | pa.Array) -> Sequence:
    """Return distinct keys and their counts. For numbers, sorting is much faster than hashing."""
    if isinstance(keys, np.ndarray):
        return np.unique(keys, return_counts=True)
    return pc.value_counts(keys).flatten()


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
    sums = grouped.aggregate([("occurrences", "sum"), ("marked", "sum")])
    return sums.rename_columns(["key", "occurrences", "marked"])


def count_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    marked: Column | bool = False,
    key_type: str = "long",
) -> DataFrame:
    """Count each `key` across all documents (`occurrences`) and across the `marked` documents.

    Each task pre-aggregates its counts in a buffer, which it flushes whenever it grows too large.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tables = []
        for batch in batches:
            for is_marked in pc.unique(batch["marked"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["marked"], is_marked))
                keys, counts = _value_counts(extract_keys(texts).values)
                marked_counts = pc.multiply(counts, int(is_marked))
                tables.append(
                    pa.table(
                        {"key": keys, "occurrences": counts, "marked": marked_counts}
                    )
                )
            if sum(map(len, tables[1:])) > _MAX_KEYS_PER_TASK:
                tables = [_merge_counts(tables)]
            if len(tables[0]) > _MAX_KEYS_PER_TASK:
                yield from (chunk.columns for chunk in tables.pop(0).to_batches())
        if tables:
            yield from (chunk.columns for chunk in _merge_counts(tables).to_batches())

    input_df = docs.select(
        text_or_empty(), lit(marked).eqNullSafe(True).alias("marked")
    )
    counts = map_partitions(
        input_df, count_partition, f"key {key_type}, occurrences long, marked long"
    )
    return counts.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )


def collect_most_frequent(df: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` rows with the most `occurrences`, using a histogram to avoid a sort."""
    frequency_bucket = floor(8 * log2("occurrences"))
    remaining, cutoff_bucket = limit, -1
    for bucket, n_rows in sorted(
        df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        remaining -= n_rows
        if remaining < 0:
            cutoff_bucket = bucket
            break
    return df.where(frequency_bucket > cutoff_bucket).toArrow()


def sum_values(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    value_columns: Sequence[str],
    max_broadcast_keys: int,
) -> DataFrame:
    """Return each document's `doc_id`, `n_keys` and the sums of `value_columns` over its keys.

    `lookup_df` must have a long `key` and its `occurrences`; missing keys contribute zero. At most
    `max_broadcast_keys` rows are broadcast, and this limit does not affect the result.
    """
    frequent = collect_most_frequent(
        lookup_df.select("key", "occurrences", *value_columns), max_broadcast_keys
    )
    key_index = pd.Index(frequent["key"].to_numpy())
    value_arrays = [np.append(frequent[name].to_numpy(), 0.0) for name in value_columns]

    def sum_frequent(batch: pa.RecordBatch) -> list:
        keys = extract_keys(batch["text"])
        indices = key_index.get_indexer(keys.values)
        sums = [keys.sums(values[indices]) for values in value_arrays]
        return [keys.lengths, keys.where(indices < 0).to_arrow(), *sums]

    schema = ", ".join(
        ["n_keys long, rare array<long>", *(f"{name} double" for name in value_columns)]
    )
    texts = docs.select("doc_id", text_or_empty()).withColumns(
        row_keys("id", "version")
    )
    partial_sums = materialize(
        derive_columns(texts, sum_frequent, schema, dropping=["text"])
    )
    rare_keys = partial_sums.select(
        "id", "version", posexplode("rare").alias("place", "key")
    )
    # Duplicate rows look up the same keys, so divide their sums by the number of copies.
    n_copies = count_if(col("place") == 0)
    rare_sums = join_large(rare_keys, lookup_df, "key", "left").groupBy("id", "version")
    rare_sums = rare_sums.agg(
        *[(F.sum(name) / n_copies).alias(f"rare_{name}") for name in value_columns]
    )
    totals = [
        (col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in value_columns
    ]
    return join_large(partial_sums, rare_sums, ["id", "version"], "left").select(
        "doc_id", "n_keys", *totals
    )
