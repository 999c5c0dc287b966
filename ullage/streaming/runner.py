"""Shared streaming utilities: triggers, checkpointing and the input journal."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ullage.functions.times import utc_date
from ullage.operators.keyed import join_lookup
from ullage.operators.series import row_sized_tasks
from ullage.storage import files
from ullage.storage.partitioned import PartitionedTable
from ullage.storage.scratch import materialize, scratch_scope

# Sentinel partition date for open-ended rows that have no successor yet.
OPEN_END_DATE = date(9999, 1, 1)


@dataclass(frozen=True)
class Schedule:
    """Batch size and trigger settings. By default, the stream processes all available data and stops."""

    files_per_batch: int | None = None
    every_seconds: int | None = None


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table_path: str,
    schedule: Schedule,
) -> None:
    """Run `process_batch` on each micro-batch, resuming from the target table's checkpoint.

    An interrupted batch is replayed with the same rows and batch ID.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    if schedule.every_seconds is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{schedule.every_seconds} seconds"}
    query = (
        stream.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode("update")
        .option("checkpointLocation", f"{table_path}_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def assign_end_date_partition(df: DataFrame, end_ts: Column | str) -> DataFrame:
    """Set `data_date` to the UTC date of `end_ts`, or to `OPEN_END_DATE` for open-ended rows."""
    return df.withColumn("data_date", coalesce(utc_date(end_ts), lit(OPEN_END_DATE)))


def get_earliest_date(df: DataFrame, date_column: Column | str) -> date:
    """Return the earliest date in `date_column`, or `OPEN_END_DATE` if there is none."""
    return df.agg(F.min(date_column)).first()[0] or OPEN_END_DATE


class Journal:
    """Input history, partitioned by `data_date` and key bucket. Replaying a batch replaces its rows."""

    def __init__(self, spark: SparkSession, path: str, input_schema: str, key: str):
        schema = f"{input_schema}, batch_id bigint, data_date date"
        self._table = PartitionedTable(spark, path, schema, bucket_by=key)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to the journal and return its rows as stored.

        Partitions that need compaction, or that may hold partial output from an interrupted attempt,
        are first rewritten without this batch's rows. A batch can be the whole backlog, and each
        task sorts its rows in memory, so larger batches are written with more tasks.
        """
        table = self._table
        batch_id_column = col("batch_id")
        df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if batch_id == 0:
            with row_sized_tasks(df.sparkSession):
                table.overwrite(df)
            return table.read().drop("batch_id")
        table.recover()
        df = materialize(df)
        marker_path = f"{table.path}/_BEGUN"
        is_replay = files.read_marker(table.spark, marker_path) == str(batch_id)
        partitions_to_rewrite = [
            name for name in table.touched_by(df) if is_replay or table.is_crowded(name)
        ]
        table.rewrite(
            table.read(partitions_to_rewrite).where(batch_id_column != batch_id),
            partitions_to_rewrite,
        )
        files.write_marker(table.spark, marker_path, str(batch_id))
        with row_sized_tasks(df.sparkSession):
            table.append(df)
        return df.drop("batch_id")

    def read(self, partitions: Iterable[str]) -> DataFrame:
        """Read all rows from the given partitions."""
        return self._table.read(partitions).drop("batch_id")

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching `keys_df`, which must include the bucket key and `data_date`."""
        stored_df = self.read(self._table.touched_by(keys_df))
        return join_lookup(stored_df, keys_df, keys_df.columns, "left_semi")
