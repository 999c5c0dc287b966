"""Tank usage models: hourly draw and run-out forecasts, and clustering of daily usage profiles."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    first,
    get,
    greatest,
    lead,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from ullage import defaults
from ullage.functions.times import HOUR, elapsed, midnight, period_number, utc_date
from ullage.functions.values import exceeds, is_valid_level, sum_where
from ullage.models.features import HOURS, hourly_draws
from ullage.operators.events import READING_ORDER
from ullage.operators.resampling import Grid
from ullage.sources.tables import Tables
from ullage.storage.scratch import materialize

# Weight of a tank's overall mean draw in the forecast, in observations of the target hour.
_MEAN_WEIGHT = 1.0
# Gauge noise tolerance, in level points. A larger rise indicates filling, regardless of the pump.
_NOISE_POINTS = 0.5


def forecast_draws(draws: DataFrame, day: date, smoothing_hours: float) -> DataFrame:
    """Predict each tank's hourly draws for `day` using kernel regression on the hour of day.

    Most tanks have only a few days of history, so each estimate is smoothed over neighbouring
    hours (wrapping at midnight) and shrunk towards the tank's mean.
    """
    distances = [min(offset, len(HOURS) - offset) for offset in HOURS]
    kernel = lit(
        [math.exp(-0.5 * (distance / smoothing_hours) ** 2) for distance in distances]
    )
    past_draw = when(col("data_date") < day, col("draw"))
    hourly_stats = draws.groupBy("tank", "hour").agg(
        F.sum(past_draw).alias("total"),
        count(past_draw).alias("n"),
        F.max(when(col("data_date") == day, col("draw"))).alias("actual"),
    )
    weight = get(kernel, pmod(col("target") - col("hour"), len(HOURS)))
    mean_draw = try_divide(F.sum("total"), F.sum("n"))
    weighted_sum = F.sum(weight * col("total")) + _MEAN_WEIGHT * mean_draw
    forecast = (
        hourly_stats.withColumn("target", explode(lit(list(HOURS))))
        .groupBy(
            "tank",
            Grid(midnight(day), interval=HOUR).time_of("target").alias("hour_start"),
        )
        .agg(
            (weighted_sum / (F.sum(weight * col("n")) + _MEAN_WEIGHT)).alias(
                "predicted_draw"
            ),
            F.max(when(col("target") == col("hour"), col("actual"))).alias(
                "actual_draw"
            ),
        )
    )
    return forecast.dropna(subset="predicted_draw")


def forecast_hourly_draw(
    spark: SparkSession,
    data_dir: str,
    day: date = defaults.PREDICTION_DATE,
    smoothing_hours: float = 2.5,
) -> DataFrame:
    """Return each tank's predicted and actual draw for every hour of `day`.

    Draw is the drop in level points within the hour. The forecast helps schedule deliveries.
    `predicted_draw` uses only data from before `day`.
    """
    return forecast_draws(
        hourly_draws(Tables(spark, data_dir).readings), day, smoothing_hours
    )


def forecast_run_out(
    spark: SparkSession, data_dir: str, reserve_level: float = 10, recent_days: int = 7
) -> DataFrame:
    """Estimate the hours until each tank reaches its reserve level, assuming no deliveries.

    The draw rate is the tank's total level drop over its most recent days divided by the elapsed
    time. Both exclude hours in which its pump ran or its level rose. The estimate is 0 for a tank
    at or below its reserve, and null for a tank above its reserve with no draw.
    """
    readings = Tables(spark, data_dir).readings.where(is_valid_level("level_pct"))
    is_pumping = col("pump").eqNullSafe(1)
    reading = struct(*READING_ORDER, "level_pct", is_pumping.alias("is_pumping"))
    hourly_readings = readings.groupBy(
        "tank", period_number("ts", HOUR).alias("hour")
    ).agg(
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
        F.max(is_pumping).alias("pumped"),
    )
    # Pre-aggregation limits each window partition to one row per hour, whatever the sampling rate.
    latest_first_window = Window.partitionBy("tank").orderBy(desc("hour"))
    start = coalesce(lead("last").over(latest_first_window), "first")
    intervals = hourly_readings.withColumns(
        {"start": start, "latest": first("last").over(latest_first_window)}
    )

    level_drop = col("start.level_pct") - col("last.level_pct")
    is_filling = (
        col("pumped") | col("start.is_pumping") | exceeds(-level_drop, _NOISE_POINTS)
    )
    is_eligible = ~is_filling & (
        datediff(utc_date("latest.ts"), utc_date("last.ts")) < recent_days
    )
    total_drop = greatest(F.round(sum_where(is_eligible, level_drop), 6), lit(0.0))
    draw_rate = try_divide(
        total_drop, sum_where(is_eligible, elapsed("start.ts", "last.ts", HOUR))
    )
    usable_points = col("latest.level_pct") - reserve_level
    hours_to_reserve = when(usable_points <= 0, 0.0).otherwise(
        try_divide(usable_points, draw_rate)
    )
    forecast = intervals.groupBy("tank", "latest").agg(
        draw_rate.alias("draw_per_hour"), hours_to_reserve.alias("hours_to_reserve")
    )
    latest_reading_cols = col("latest.ts").alias("measured_at"), "latest.level_pct"
    return forecast.select(
        "tank", *latest_reading_cols, "draw_per_hour", "hours_to_reserve"
    )


def build_usage_profiles(draws: DataFrame) -> DataFrame:
    """Compute `total_draw` and a `profile` of hourly shares for each tank-day with any draw."""
    total_draw = F.sum("draw")
    hourly_totals = [
        F.sum(when(col("hour") == hour, col("draw")).otherwise(0)) for hour in HOURS
    ]
    profile = array(*[try_divide(draw, total_draw) for draw in hourly_totals]).alias(
        "profile"
    )
    daily_profiles = draws.groupBy("tank", "data_date").agg(
        total_draw.alias("total_draw"), profile
    )
    return daily_profiles.where(col("total_draw") > 0)


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def cluster_usage_profiles(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster tank-days using k-means on their 24 hourly shares of the daily draw.

    Normalizing to shares makes tanks of different sizes comparable, so clusters reflect usage
    patterns: continuous, shift-based or batch. A large `distance` from the cluster centroid
    indicates an outlier day.
    """
    profiles = materialize(
        build_usage_profiles(hourly_draws(Tables(spark, data_dir).readings))
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_no", lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector(col("profile")))
        k_means = KMeans(
            k=n_clusters, maxIter=40, tol=1e-3, seed=1, predictionCol="cluster_no"
        )
        clustered = k_means.fit(features).transform(features)
    mean_profile = array(*[avg(col("profile")[hour]) for hour in HOURS])
    # One row per cluster, so this is always small enough to broadcast.
    centroids = broadcast(
        clustered.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    )
    distance = _euclidean_distance("profile", "centre").alias("distance")
    return clustered.join(centroids, "cluster_no").select(
        "tank", "data_date", "total_draw", "cluster_no", distance
    )
