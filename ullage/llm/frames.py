"""DataFrame utilities shared by the corpus operators."""

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ullage.operators.keyed import Keys, join_large
from ullage.storage.scratch import create_scratch_folder, scratch_scope, store

BROADCAST_THRESHOLD_BYTES = 64 << 20
NULL_ID_SENTINEL = -(1 << 63)

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config for jobs run inside the `with` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, releasing upstream shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return store(df, f"{folder or create_scratch_folder(df.sparkSession)}/rows")


def saves_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate tables."""

    @functools.wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return materialize(step(df, *args, **kwargs), folder)

    return wrapper


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table of fixed-width columns, broadcasting it if it is small.

    Runs a count to estimate the table's size. Above `BROADCAST_THRESHOLD_BYTES`, falls back to a
    shuffle join that splits hot keys.
    """
    if (
        lookup_df.count() * 8 * (len(lookup_df.columns) + 2)
        <= BROADCAST_THRESHOLD_BYTES
    ):
        return df.join(broadcast(lookup_df), on, how)
    return join_large(df, lookup_df, on, how)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def power_of_two(exponent: Column) -> Column:
    """Return `1 << exponent` as a long, for exponents from 0 to 63."""
    return call_function("shiftleft", lit(1).cast("long"), exponent.cast("int"))


def row_keys(id_name: str, version_name: str) -> dict[str, Column]:
    """Return two join keys that distinguish different rows even with null or duplicate ids."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return {id_name: non_null_id, version_name: xxhash64("text")}


def uniform(salt: str, seed: int) -> Column:
    """Return a uniform value in (0, 1), hashed from `doc_id` so task retries are deterministic."""
    bits = shiftrightunsigned(xxhash64(lit(salt), lit(seed), "doc_id"), 12)
    return (bits + 0.5) / 2.0**52


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Map each partition's Arrow batches with `func`, which yields batches as column sequences.

    Intermediate arrays are tens of times larger than the input text, so this lowers the
    session's Arrow batch size to 1 MB unless it is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, "1m"))
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str | StructType
) -> DataFrame:
    """Like `map_partitions`, but call `func` once per batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_rows(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Like `map_partitions`, but each row is a unit of work that `func` maps to an output batch."""

    def process_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield from map(func, *batch.columns)

    return map_partitions(df, process_rows, schema)


def derive_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    dropping: Sequence[str] = (),
) -> DataFrame:
    """Append columns computed per batch, removing same-named columns and those in `dropping`."""
    new_fields = StructType.fromDDL(schema)
    dropped_names = {name.lower() for name in (*dropping, *new_fields.names)}
    keep_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped_names
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in keep_indices), *new_fields]
    ).toNullable()
    return map_batches(
        df,
        lambda batch: [*batch.select(keep_indices).columns, *func(batch)],
        output_schema,
    )
