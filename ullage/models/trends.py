"""Segment tank level history into filling, drawing and idle periods."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, min_by, signum, struct, when

from ullage.functions.times import HOUR, MINUTE, elapsed, period_number
from ullage.models.features import SLOPE_EPSILON, SLOT_DURATION, resample_to_slots
from ullage.operators.gaps import local_median
from ullage.operators.intervals import value_runs
from ullage.operators.series import Series
from ullage.sources.tables import Tables

# Gaps in the level data longer than this are labelled 'unknown'.
MAX_GAP = timedelta(minutes=30)
# Window half-widths, in slots, for spike removal, slope estimation and trend smoothing.
_DESPIKE_HALF_WINDOW = 2
_SLOPE_HALF_WINDOW = 2
_VOTE_HALF_WINDOW = 2


def compute_level_trends(readings: DataFrame, idle_points_per_hour: float) -> DataFrame:
    """Split each tank's history into contiguous segments, each with a `trend` and level change."""
    n_slots = (
        period_number(F.max("ts"), SLOT_DURATION)
        - period_number(F.min("ts"), SLOT_DURATION)
        + 1
    )
    series = Series(["tank"], ["ts"]).measured_on(readings, at_most=n_slots)
    levels = resample_to_slots(readings).select("tank", "ts", "level_pct").dropna()
    despiked = local_median(
        series.arrange(levels), series, "level_pct", _DESPIKE_HALF_WINDOW
    )
    point = struct("ts", coalesce("local_median", "level_pct").alias("level"))
    points = series.surroundings(
        despiked.withColumn("point", point), "near", "point", _SLOPE_HALF_WINDOW
    )

    # Each row represents the interval to the next row. Its slope uses a slightly wider window.
    window_points = [col("near")[i] for i in range(1, 2 * _SLOPE_HALF_WINDOW + 1)]
    start = coalesce(*window_points)
    end = coalesce(*reversed(window_points))
    next_point = window_points[_SLOPE_HALF_WINDOW]
    slope = (end["level"] - start["level"]) / elapsed(start["ts"], end["ts"], HOUR)
    is_changing = F.abs(slope) > idle_points_per_hour + SLOPE_EPSILON
    intervals = points.where(next_point.isNotNull()).withColumns(
        {
            "direction": when(is_changing, signum(slope)).otherwise(0),
            "is_gap": elapsed("ts", next_point["ts"], MAX_GAP) > 1,
            "level_start": col("point.level"),
            "level_end": next_point["level"],
            "time_end": next_point["ts"],
        }
    )
    direction = coalesce("local_median", "direction")
    trend = (
        when(col("is_gap"), "unknown")
        .when(direction > 0, "filling")
        .when(direction < 0, "drawing")
        .otherwise("idle")
    )
    smoothed = local_median(
        intervals, series, "direction", _VOTE_HALF_WINDOW
    ).withColumn("trend", trend)
    segments = value_runs(
        smoothed,
        series,
        "trend",
        F.max("time_end").alias("time_end"),
        min_by("level_start", "ts").alias("level_start"),
        max_by("level_end", "ts").alias("level_end"),
    ).withColumnRenamed("time_first", "time_start")
    level_change = col("level_end") - col("level_start")
    return segments.select(
        *("tank", "time_start", "time_end", "trend", "level_start", "level_end"),
        elapsed("time_start", "time_end", MINUTE).alias("minutes"),
        (level_change / elapsed("time_start", "time_end", HOUR)).alias(
            "points_per_hour"
        ),
    )


def segment_level_trends(
    spark: SparkSession, data_dir: str, idle_points_per_hour: float = 0.8
) -> DataFrame:
    """Split each tank's history into 'filling', 'drawing' and 'idle' segments using only levels.

    This isolates the idle time included in Discharge events. Long gaps are labelled 'unknown'.
    """
    return compute_level_trends(Tables(spark, data_dir).readings, idle_points_per_hour)
