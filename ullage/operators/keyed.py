"""Skew-tolerant deduplication, join and explode helpers."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ullage.functions.values import as_column

Keys = str | list[str]

_RANGE_CHUNK_SIZE = 10_000
_SLOT_BYTES = 8


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order`.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key, even
    for hot keys. This requires a sort by the keys, which is fastest if the first key is a
    timestamp or number.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row in `order`; see `first_per_key`."""
    return first_per_key(df, keys, [as_column(column).desc() for column in order])


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: a fixed-width slot plus any variable-length data."""
    if isinstance(data_type, ArrayType | MapType | StructType):
        value, data_type = to_json(value), StringType()
    is_fixed_width = not isinstance(data_type, StringType | BinaryType)
    return (
        lit(_SLOT_BYTES)
        if is_fixed_width
        else _SLOT_BYTES + zeroifnull(octet_length(value))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows, as measured, are within `spark.sql.autoBroadcastJoinThreshold`.

    The optimizer's estimate goes by compressed files, and can be a hundredth of the true size.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if threshold < 0:
        return False
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    row_limit = threshold // (_SLOT_BYTES * len(df.columns)) + 1
    return sum(size for (size,) in df.select(row_bytes).take(row_limit)) <= threshold


def materialize_if_small(
    df: DataFrame, select_subset: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Select a subset for repeated lookups, materialized as a local relation if `df` is small."""
    if not fits_broadcast(df):
        return select_subset(df)
    subset_df = select_subset(df.coalesce(1))
    return df.sparkSession.createDataFrame(subset_df.toArrow(), subset_df.schema)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that grows with the fleet.

    Measures the lookup table, which triggers a Spark action, and broadcasts it if it is small
    enough. Otherwise, falls back to `join_large`.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    return join_large(df, lookup_df, on, how)


def join_lookup_unsorted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Like `join_lookup`, for data much larger than the lookup table, such as readings.

    Above the broadcast threshold, uses a shuffle hash join with the lookup table as the build
    side. Sorting `df` instead would need many times the compressed bytes used to size the tasks.
    Setting `tasks` fixes the partition count, but skewed partitions are then no longer split.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    return _join_shuffled(df, lookup_df.hint("shuffle_hash"), on, how, tasks)


def join_large(
    left_df: DataFrame, right_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data. Neither is ever broadcast.

    Adaptive query execution (AQE) splits skewed partitions only if neither side is pre-partitioned
    and no downstream step relies on the join's output partitioning. Adding a hash of the keys as
    an extra join key, then dropping it, guarantees both conditions.
    """
    return _join_shuffled(left_df.hint("merge"), right_df, on, how)


def _join_shuffled(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Keys,
    how: str,
    tasks: int | None = None,
) -> DataFrame:
    join_keys = [on] if isinstance(on, str) else on
    left_types = dict(left_df.dtypes)
    key_hash = xxhash64(*[col(key).try_cast(left_types[key]) for key in join_keys])
    left, right = (
        side.withColumn("_key_hash", key_hash) for side in (left_df, right_df)
    )
    if tasks:
        left, right = (
            side.repartition(tasks, "_key_hash", *join_keys) for side in (left, right)
        )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def explode_range(
    df: DataFrame,
    output_col: str,
    first: Column | str,
    last: Column | str,
    spread: bool = False,
) -> DataFrame:
    """Explode each row into one row per integer in [`first`, `last`], stored in `output_col`.

    Ranges are exploded in chunks, so no range has to fit in a single array. Set `spread` to
    repartition the chunks first, which helps when a few input rows produce many output rows.
    """
    first = as_column(first)
    last = as_column(last)
    chunk_start = col("_chunk")
    chunk_starts = when(first <= last, sequence(first, last, lit(_RANGE_CHUNK_SIZE)))
    chunks = df.withColumn("_chunk", explode(chunk_starts))
    if spread:
        chunks = chunks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    values = sequence(chunk_start, least(chunk_start + (_RANGE_CHUNK_SIZE - 1), last))
    return chunks.withColumn(output_col, explode(values)).drop("_chunk")


def explode_dates(df: DataFrame, output_col: str, dates: Iterable[date]) -> DataFrame:
    """Explode each row into one row per date in `dates`, stored in `output_col`."""
    date_array = array(*[lit(day) for day in dates]).cast("array<date>")
    return df.withColumn(output_col, explode(date_array))
