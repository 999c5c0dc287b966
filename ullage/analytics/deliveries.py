"""Delivery analytics based on the report's Unloading events.

When `reports_dir` is set, jobs read published reports from it instead of recomputing the events.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from ullage.functions.times import HOUR, MINUTE, elapsed
from ullage.operators.intervals import split_by_period
from ullage.operators.keyed import join_large, join_lookup_unsorted
from ullage.operators.master_data import pump_links
from ullage.plans.report import continuous_events, load_or_build_events
from ullage.signals import UNLOADING
from ullage.sources.tables import Tables
from ullage.storage.scratch import materialize

# Level and rate differences below these tolerances are treated as floating-point noise.
_LEVEL_EPSILON = 1e-6
_RATE_EPSILON = 1e-9


def filter_deliveries(report: DataFrame) -> DataFrame:
    """Return the Unloading events. Each lasts over 20 minutes, so a tank has under 72 per day."""
    return report.where(col("event_type") == UNLOADING)


def largest_unloadings(
    spark: SparkSession, data_dir: str, places: int = 10, reports_dir: str | None = None
) -> DataFrame:
    """Rank each day's largest deliveries across all tanks, with their share of the day's tonnes.

    Ties are broken by tank name. Deliveries without a quantity are excluded.
    """
    events = filter_deliveries(
        load_or_build_events(Tables(spark, data_dir), reports_dir)
    )
    detail_cols = ["tank", "event_id", "quantity", "railcars", "minutes"]
    measured_events = materialize(
        events.select("data_date", *detail_cols).dropna(subset="quantity")
    )
    # Spark applies the rank limit before the shuffle, so no task receives a full day of events.
    rank_window = Window.partitionBy("data_date").orderBy(
        F.round("quantity", 6).desc(), "tank", "event_id"
    )
    ranked = measured_events.withColumn("place", row_number().over(rank_window))
    daily_totals = measured_events.groupBy("data_date").agg(
        F.sum("quantity").alias("day_quantity")
    )
    share = try_divide("quantity", "day_quantity").alias("share_of_day")
    top_deliveries = ranked.where(col("place") <= places).join(
        daily_totals, "data_date"
    )
    return top_deliveries.select("data_date", "place", *detail_cols, share)


def delivery_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between each tank's deliveries and the stock cover left at each delivery.

    `hours_since` and `points_used` are measured from the end of the tank's previous delivery.
    `cover_hours` is how long the remaining level would have lasted at that consumption rate: a low
    value indicates a near stockout, and a high value an early delivery.
    """
    tank_window = Window.partitionBy("tank").orderBy("event_id")
    intervals = filter_deliveries(continuous_events(spark, data_dir)).withColumns(
        {
            "hours_since": elapsed(
                lag("time_last").over(tank_window), "time_first", HOUR
            ),
            "points_used": lag("level_max").over(tank_window) - col("level_min"),
        }
    )
    hours = col("hours_since")
    points_used = col("points_used")
    cover_hours = when(
        points_used > _LEVEL_EPSILON, col("level_min") * hours / points_used
    ).alias("cover_hours")
    return intervals.select(
        "tank", "event_id", "quantity", hours, points_used, cover_hours
    )


def peak_concurrent_unloadings(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Compute the delivery count, total unloading minutes and peak concurrency per hour.

    `peak` is the maximum number of concurrent deliveries, and therefore the number of unloading
    spots and crews needed. `peak_at` is when it was first reached. Hours without deliveries are
    omitted.
    """
    events = filter_deliveries(
        load_or_build_events(Tables(spark, data_dir), reports_dir)
    )
    hourly_intervals = split_by_period(events, "time_first", "time_last", HOUR)
    minutes = elapsed("piece_start", "piece_end", MINUTE).alias("minutes")
    is_start = col("end") == "piece_start"
    # Pre-aggregate starts and ends by timestamp so window partitions do not grow with tank count.
    boundary_counts = (
        hourly_intervals.unpivot(
            ["period_start", minutes], ["piece_start", "piece_end"], "end", "moment"
        )
        .groupBy(col("period_start").alias("hour_start"), "moment")
        .agg(
            count_if(is_start).alias("begun"),
            count_if(~is_start).alias("ended"),
            F.sum(when(is_start, col("minutes"))).alias("minutes"),
        )
    )
    cumulative_window = Window.partitionBy("hour_start").orderBy("moment")
    return (
        boundary_counts.withColumn(
            "running", F.sum(col("begun") - col("ended")).over(cumulative_window)
        )
        .groupBy("hour_start")
        .agg(
            F.sum("begun").alias("n_events"),
            F.sum("minutes").alias("unloading_minutes"),
            F.max("running").alias("peak"),
            min_by("moment", struct(-col("running"), "moment")).alias("peak_at"),
        )
    )


def shared_pump_overlaps(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Find overlapping deliveries in two tanks where one is configured to use the other's pump.

    The report counts such a pump run for both tanks, though only one may have received the load.
    Compare the two quantities to determine which.
    """
    tables = Tables(spark, data_dir)
    detail_cols = ["tank", "event_id", "time_first", "time_last", "quantity"]
    report = load_or_build_events(tables, reports_dir)
    events = materialize(filter_deliveries(report).select("data_date", *detail_cols))
    pump_events = events.withColumnsRenamed(
        {column: f"pump_{column}" for column in detail_cols}
    )
    linked_events = join_lookup_unsorted(events, pump_links(tables.config), "tank")
    pairs = join_large(linked_events, pump_events, ["pump_tank", "data_date"])
    overlap = elapsed(
        greatest("time_first", "pump_time_first"),
        least("time_last", "pump_time_last"),
        MINUTE,
    )
    return pairs.where((col("tank") != col("pump_tank")) & (overlap > 0)).select(
        *("tank", "event_id", "pump_tank", "pump_event_id"),
        overlap.alias("overlap_minutes"),
        *("quantity", "pump_quantity"),
    )


def unloading_rate_outliers(
    spark: SparkSession,
    data_dir: str,
    min_deliveries: int = 5,
    reports_dir: str | None = None,
) -> DataFrame:
    """Score each delivery's rate in median absolute deviations (MAD) from its tank's median.

    Slow deliveries have negative scores; consecutive low scores suggest a weak pump or a blocked
    line. Medians are used because faulty deliveries would bias the mean.
    """
    rate = col("rate_approx")
    median = col("median_rate")
    tank_window = Window.partitionBy("tank")
    return (
        filter_deliveries(load_or_build_events(Tables(spark, data_dir), reports_dir))
        .select("tank", "event_id", rate)
        .where(rate.isNotNull())
        .withColumns(
            {
                "median_rate": F.median(rate).over(tank_window),
                "n": count("*").over(tank_window),
            }
        )
        .where(col("n") >= min_deliveries)
        .withColumn("mad", F.median(F.abs(rate - median)).over(tank_window))
        .withColumn(
            "score", when(col("mad") >= _RATE_EPSILON, (rate - median) / col("mad"))
        )
        .drop("n")
    )
