"""Streaming alarms for level gauges that stop reporting or report out-of-range values."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from ullage.functions.times import to_micros, utc_date
from ullage.functions.values import finite, is_valid_level, sum_where
from ullage.operators.intervals import bucket_instants, merge_stretches
from ullage.operators.keyed import join_lookup
from ullage.operators.master_data import filter_by_tags, get_tank_tags
from ullage.operators.quality import filter_good_quality
from ullage.sources.tables import Tables
from ullage.storage.partitioned import PartitionedTable
from ullage.storage.scratch import materialize, resolve_output_folder
from ullage.streaming.runner import (
    Schedule,
    get_earliest_date,
    assign_end_date_partition,
    run_stream,
)

_INTERVAL_SCHEMA = "time_first timestamp, time_last timestamp"
_ACTIVITY_SCHEMA = (
    f"tag string, {_INTERVAL_SCHEMA}, resumed_at timestamp, data_date date"
)
_CLOCK_SCHEMA = "latest_ts timestamp, data_date date"
_ALERTS_SCHEMA = (
    "tank string, last_seen timestamp, resumed_at timestamp, data_date date"
)
_EPISODES_SCHEMA = f"""
    tank string, {_INTERVAL_SCHEMA}, n_faults bigint, level_min double, level_max double, batch_id bigint,
    data_date date"""


def _latest_per_day(clock: DataFrame) -> DataFrame:
    return clock.groupBy("data_date").agg(F.max("latest_ts").alias("latest_ts"))


def find_activity_gaps(
    activity: DataFrame, now_micros: int | None, max_gap: timedelta
) -> DataFrame:
    """Return gaps between each tag's activity intervals, plus any ongoing gap over `max_gap`."""
    gaps = activity.select(
        "tag", col("time_last").alias("last_seen"), "resumed_at", "data_date"
    )
    is_overdue = lit(now_micros) - unix_micros("last_seen") > to_micros(max_gap)
    return gaps.where(col("resumed_at").isNotNull() | is_overdue)


def stream_silent_gauges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
    silent_hours: float = 2,
) -> DataFrame:
    """Maintain `silent_gauges`: gaps over `silent_hours` in a tank's good-quality level samples.

    The only per-gauge state is its activity intervals, with an alert between each consecutive pair.
    Late samples extend or merge intervals, which shortens or retracts the alert between them.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/silent_gauges"
    alerts = PartitionedTable(spark, path, _ALERTS_SCHEMA, bucket_by="tank")
    activity = PartitionedTable(
        spark, f"{path}_heard", _ACTIVITY_SCHEMA, bucket_by="tag"
    )
    clock = PartitionedTable(spark, f"{path}_clock", _CLOCK_SCHEMA)
    max_gap = timedelta(hours=silent_hours)

    def process_batch(samples: DataFrame, batch_id: int) -> None:
        max_ts_df = samples.agg(F.max("ts").alias("latest_ts")).dropna()
        clock.upsert(assign_end_date_partition(max_ts_df, "latest_ts"), _latest_per_day)
        latest_day_df = clock.read(clock.partitions()[-1:])
        now_micros = latest_day_df.agg(unix_micros(F.max("latest_ts"))).first()[0]

        gauges = get_tank_tags(Tables(spark, data_dir).registry, "level").drop("signal")
        good_samples = filter_by_tags(filter_good_quality(samples), gauges)
        incoming = materialize(bucket_instants(good_samples, "tag", max_gap))
        tags = incoming.select("tag").distinct()
        since = get_earliest_date(incoming, utc_date("time_first"))
        activity.recover()
        combined = (
            activity.read_keys(tags, since).select(*incoming.columns).union(incoming)
        )
        resumed_at = lead("time_first").over(
            Window.partitionBy("tag").orderBy("time_first")
        )
        intervals = merge_stretches(combined, "tag", max_gap).withColumn(
            "resumed_at", resumed_at
        )
        activity.sync(assign_end_date_partition(intervals, "resumed_at"), tags, since)

        gaps = find_activity_gaps(
            activity.read_buckets(gauges, since), now_micros, max_gap
        )
        alerts.sync(
            join_lookup(gaps, gauges, "tag").drop("tag"), gauges.select("tank"), since
        )

    stream = Tables(spark, data_dir).stream("tag_samples", schedule.files_per_batch)
    run_stream(stream, process_batch, path, schedule)
    return alerts.read().drop("data_date")


def stream_level_faults(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
    gap_minutes: float = 20,
) -> DataFrame:
    """Maintain `level_faults`: episodes of out-of-range levels, which drop events from the report.

    Each batch's faults are merged with existing episodes within `gap_minutes`, so a late fault can
    merge two episodes into one. Each episode stores the ID of the last batch applied to it, which
    makes replaying that batch idempotent.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/level_faults"
    max_gap = timedelta(minutes=gap_minutes)
    episodes = PartitionedTable(spark, path, _EPISODES_SCHEMA, bucket_by="tank")

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        level = finite("level_pct")
        level_aggs = F.min("level_min").alias("level_min"), F.max("level_max").alias(
            "level_max"
        )
        faults = readings.where(~is_valid_level(level))
        faults = faults.withColumns({"level_min": level, "level_max": level})
        buckets = bucket_instants(
            faults, "tank", max_gap, count("*").alias("n_faults"), *level_aggs
        )
        incoming = materialize(buckets)
        lookback_ts = timestamp_micros(unix_micros("time_first") - to_micros(max_gap))
        tanks = incoming.select("tank").distinct()
        since = get_earliest_date(incoming, utc_date(lookback_ts))

        episodes.recover()
        combined = episodes.read_keys(tanks, since).unionByName(
            incoming, allowMissingColumns=True
        )
        existing_count = sum_where(col("batch_id").isNotNull(), "n_faults")
        n_faults = when(F.max("batch_id") == batch_id, existing_count).otherwise(
            F.sum("n_faults")
        )
        merged = merge_stretches(
            combined, "tank", max_gap, n_faults.alias("n_faults"), *level_aggs
        )
        updates = merged.withColumn("batch_id", lit(batch_id).cast("bigint"))
        episodes.sync(assign_end_date_partition(updates, "time_last"), tanks, since)

    stream = Tables(spark, data_dir).stream("tank_readings", schedule.files_per_batch)
    run_stream(stream, process_batch, path, schedule)
    return episodes.read().drop("batch_id", "data_date")
