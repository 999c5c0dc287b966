"""Hourly statistics of the live sample stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ullage.functions.times import HOUR, floor_time, utc_date
from ullage.functions.values import to_number
from ullage.operators.events import mean_min_max
from ullage.operators.quality import get_good_numeric_samples
from ullage.operators.series import Series
from ullage.sources.tables import Tables
from ullage.storage.partitioned import PartitionedTable
from ullage.storage.scratch import materialize, resolve_output_folder
from ullage.streaming.runner import Journal, Schedule, run_stream

_NUMERIC_SAMPLES_SCHEMA = (
    "tag string, ts timestamp, raw_value string, hour_start timestamp"
)
_HOURLY_STATS_SCHEMA = """
    tag string, hour_start timestamp, n_samples bigint, number_mean double, number_min double,
    number_max double, data_date date"""
_TAG_HOUR_KEY = ["tag", "hour_start", "data_date"]


def _compute_hourly_stats(samples: DataFrame) -> DataFrame:
    """Deduplicate journal samples and compute statistics per tag and hour.

    Deduplication and aggregation share one shuffle by tag and hour. Deduplication gets a separate
    shuffle to spread the load only if an hour is too large for a single task.
    """
    series = Series(_TAG_HOUR_KEY, ["ts", "raw_value"]).measured_on(samples)
    prepared_samples = series.arrange(samples) if series.is_long is None else samples
    return (
        prepared_samples.distinct()
        .withColumn("number", to_number("raw_value"))
        .groupBy(*_TAG_HOUR_KEY)
        .agg(count("*").alias("n_samples"), *mean_min_max("number", "number"))
    )


def stream_hourly_tag_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Maintain `hourly_tag_stats`: count, mean, min and max of good-quality values per tag and hour.

    Duplicates can arrive at any time, so the hours affected by a batch are recomputed from the
    journal rather than updated incrementally.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/hourly_tag_stats"
    stats_table = PartitionedTable(spark, path, _HOURLY_STATS_SCHEMA, bucket_by="tag")
    journal = Journal(spark, f"{path}_input", _NUMERIC_SAMPLES_SCHEMA, "tag")

    def process_batch(samples: DataFrame, batch_id: int) -> None:
        numeric_samples = get_good_numeric_samples(samples).select(
            "tag", "ts", "raw_value"
        )
        time_columns = {
            "hour_start": floor_time("ts", HOUR),
            "data_date": utc_date("ts"),
        }
        new_samples = journal.append(
            numeric_samples.withColumns(time_columns), batch_id
        )
        if batch_id == 0:
            stats_table.overwrite(_compute_hourly_stats(new_samples))
            return
        affected_hours = materialize(new_samples.select(*_TAG_HOUR_KEY).distinct())
        stats_table.replace(
            _compute_hourly_stats(journal.matching(affected_hours)), affected_hours
        )

    stream = Tables(spark, data_dir).stream("tag_samples", schedule.files_per_batch)
    run_stream(stream, process_batch, path, schedule)
    return stats_table.read().drop("data_date")
