"""Time-weighted statistics over raw samples, using sample-and-hold semantics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_seconds

from ullage.functions.times import DAY, HOUR, utc_date
from ullage.functions.values import sum_where
from ullage.operators.intervals import held_until, split_by_period
from ullage.operators.keyed import join_lookup
from ullage.operators.master_data import filter_by_tags, get_tank_tags
from ullage.operators.quality import prepare_clean_series, select_numeric_samples
from ullage.operators.series import previous_non_null
from ullage.sources.tables import Tables


def _interval_seconds() -> Column:
    return unix_seconds("piece_end") - unix_seconds("piece_start")


def time_weighted_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's hourly time-weighted average, which is not biased by bursts of samples.

    Each clean numeric value is carried forward to the tag's next one, even across hours without
    samples. `covered_seconds` is below 3600 only in a tag's first and last hour.
    """
    samples, series = prepare_clean_series(Tables(spark, data_dir).samples)
    intervals = series.scan(select_numeric_samples(samples), until=held_until())
    seconds = _interval_seconds()
    return (
        split_by_period(intervals, "ts", "until", HOUR)
        .where(seconds > 0)
        .groupBy("tag", col("period_start").alias("hour_start"))
        .agg(
            F.sum(seconds).alias("covered_seconds"),
            (F.sum(seconds * col("number")) / F.sum(seconds)).alias("weighted_mean"),
            F.min("number").alias("held_min"),
            F.max("number").alias("held_max"),
        )
    )


def pump_duty_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unload pump's daily start count and seconds spent on, off and in other states.

    Maintenance is scheduled by start count and running time. Both are computed from raw samples,
    since two-minute resampling misses short runs. A start is a transition from 0 to 1.
    """
    tables = Tables(spark, data_dir)
    state = col("number")
    tags = get_tank_tags(tables.registry, "pump")
    samples, series = prepare_clean_series(filter_by_tags(tables.samples, tags))
    intervals = series.scan(
        select_numeric_samples(samples),
        until=held_until(),
        before=previous_non_null(state),
    )
    seconds = _interval_seconds()
    is_start = (state == 1) & (col("before") == 0) & (col("piece_start") == col("ts"))
    daily_stats = (
        split_by_period(intervals, "ts", "until", DAY)
        .groupBy("tag", utc_date("period_start").alias("data_date"))
        .agg(
            sum_where(state == 1, seconds).alias("run_seconds"),
            sum_where(state == 0, seconds).alias("off_seconds"),
            sum_where((state != 0) & (state != 1), seconds).alias("other_seconds"),
            count_if(is_start).alias("n_starts"),
        )
    )
    return join_lookup(daily_stats, tags, "tag").select(
        "tank", *daily_stats.drop("tag").columns
    )
