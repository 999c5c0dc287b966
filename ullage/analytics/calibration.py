"""Tank calibration: mass per percentage point of level."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    lit,
    month,
    sequence,
    stddev_pop,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
    year,
)

from ullage.functions.times import DAY, elapsed, to_micros, period_number
from ullage.functions.values import finite
from ullage.operators.events import (
    TANK_SERIES,
    add_capacity_ratios,
    prepare_daily_series,
    mean_min_max,
)
from ullage.operators.gaps import interpolate_linear
from ullage.operators.keyed import join_lookup
from ullage.operators.master_data import (
    select_configured_tanks,
    filter_by_tags,
    get_tank_tags,
)
from ullage.operators.quality import get_clean_numeric_samples
from ullage.operators.series import Series, previous_non_null
from ullage.sources.tables import Tables
from ullage.storage.scratch import materialize

# Outlier threshold: this many standard deviations from the mean, plus a tolerance in kilograms.
OUTLIER_DEVIATIONS = 3
OUTLIER_SLACK_KG = 0.001


def _compute_daily_calibration(tables: Tables) -> DataFrame:
    readings, series = prepare_daily_series(tables.readings)
    configured_readings = series.arrange(
        select_configured_tanks(readings, tables.config)
    )
    interpolated = interpolate_linear(
        configured_readings, series, ["level_pct", "kilos", "density"]
    )
    aggregations = [
        *mean_min_max("kg_per_pct", "kg_per_pct"),
        *mean_min_max("capacity", "capacity"),
        avg("density").alias("density_mean"),
    ]
    return (
        add_capacity_ratios(interpolated)
        .groupBy("tank", "data_date")
        .agg(*aggregations)
        .dropna()
    )


def daily_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily kilograms per percentage point of level, capacity and density for each tank.

    These metrics convert level changes to tonnes, so an error affects every event of the tank.
    They use all interpolated readings of each configured tank and day, regardless of pump state.
    Days missing any metric are dropped.
    """
    daily_stats = _compute_daily_calibration(Tables(spark, data_dir))
    return daily_stats.select(
        "tank",
        year("data_date").alias("year"),
        month("data_date").alias("month"),
        dayofmonth("data_date").alias("day_of_month"),
        *daily_stats.drop("tank", "data_date").columns,
    )


def calibration_drift(
    spark: SparkSession, data_dir: str, baseline_days: int = 7
) -> DataFrame:
    """Compare each day's mean `kg_per_pct` with its trailing average and the configured factor.

    A `baseline_ratio` that deviates from 1 indicates gauge drift or a material change. A
    `factor_ratio` that persistently deviates from 1 means the manually maintained factor is stale.
    """
    tables = Tables(spark, data_dir)
    daily_mean = col("kg_per_pct_mean")
    tank_window = Window.partitionBy("tank").orderBy(unix_date("data_date"))
    baseline_window = tank_window.rangeBetween(-baseline_days, -1)
    daily_stats = _compute_daily_calibration(tables).select(
        "tank",
        "data_date",
        daily_mean,
        count("*").over(baseline_window).cast("int").alias("n_prior"),
        avg(daily_mean).over(baseline_window).alias("baseline"),
    )
    return daily_stats.join(tables.factors, "tank", "left").select(
        *daily_stats.columns,
        try_divide(daily_mean, "baseline").alias("baseline_ratio"),
        try_divide(daily_mean, "factor").alias("factor_ratio"),
    )


def raw_capacity_ratios(
    spark: SparkSession, data_dir: str, max_age_seconds: int = 120
) -> DataFrame:
    """Compute capacity ratios by as-of joining raw mass samples to levels, without resampling.

    Resampling can pair a recent mass with a level forward-filled for hours, which distorts the
    ratio. Here the ratios are null if the level is older than `max_age_seconds`.
    """
    tables = Tables(spark, data_dir)
    tags = get_tank_tags(tables.registry, "level", "kilos")
    numeric_samples = join_lookup(
        get_clean_numeric_samples(filter_by_tags(tables.samples, tags)), tags, "tag"
    )
    # Matching is partitioned by day, so replicate levels still valid after midnight to that day.
    is_mass = col("signal") == "kilos"
    max_age = timedelta(seconds=max_age_seconds)
    expiry = timestamp_micros(
        unix_micros("ts") + when(is_mass, 0).otherwise(to_micros(max_age))
    )
    days = sequence(period_number("ts", DAY), period_number(expiry, DAY))
    samples_by_day = numeric_samples.select(
        "tank", "ts", "number", is_mass.alias("is_mass"), explode(days).alias("day")
    )
    series = Series(["tank", "day"], ["ts", "is_mass"])
    is_level = ~col("is_mass")
    matched = series.scan(
        series.arrange(samples_by_day),
        level_ts=previous_non_null(when(is_level, col("ts"))),
        level_pct=previous_non_null(when(is_level, col("number"))),
    )
    is_fresh = elapsed("level_ts", "ts") <= max_age_seconds
    level_cols = [
        when(is_fresh, col(name)).alias(name) for name in ("level_ts", "level_pct")
    ]
    pairs = matched.where("is_mass").select(
        "tank", "ts", col("number").alias("kilos"), *level_cols
    )
    return add_capacity_ratios(pairs)


def _is_outlier(capacity_col: str) -> Column:
    threshold = OUTLIER_DEVIATIONS * col("deviation") + OUTLIER_SLACK_KG
    return F.abs(col(capacity_col) - col("robust_mean")) > threshold


def _sigma_clip_with_windows(capacities: DataFrame, max_passes: int) -> DataFrame:
    """Sigma-clip tanks that fit in a window partition; all passes share one shuffle and sort."""
    flagged = capacities.withColumn("removed_in", lit(None).cast("int"))
    tank_window = Window.partitionBy("tank")
    inlier = when(col("removed_in").isNull(), col("capacity"))
    stats = {
        "robust_mean": avg(inlier).over(tank_window),
        "deviation": stddev_pop(inlier).over(tank_window),
    }
    is_outlier = _is_outlier("capacity")
    for iteration in range(1, max_passes + 1):
        removed_in = coalesce("removed_in", when(is_outlier, iteration)).alias(
            "removed_in"
        )
        flagged = flagged.withColumns(stats).select("tank", "capacity", removed_in)
    return flagged.groupBy("tank").agg(
        count("*").alias("n_readings"),
        avg("capacity").alias("plain_mean"),
        count(inlier).alias("n_kept"),
        avg(inlier).alias("robust_mean"),
        coalesce(F.max("removed_in"), lit(0)).alias("n_rounds"),
    )


def _summarize_capacities(capacities: DataFrame, *passthrough_cols: str) -> DataFrame:
    return capacities.groupBy("tank", *passthrough_cols).agg(
        count("*").alias("n_kept"),
        avg("capacity").alias("robust_mean"),
        stddev_pop("capacity").alias("deviation"),
        F.min("capacity").alias("lowest"),
        F.max("capacity").alias("highest"),
    )


def _sigma_clip_with_aggregations(capacities: DataFrame, max_passes: int) -> DataFrame:
    """Sigma-clip tanks too large for a window partition, using one aggregation per pass.

    Stops early once all tanks converge. A tank's inliers always form a contiguous value range,
    so its bounds are enough to identify them in the next pass.
    """
    initial_stats = {"n_readings": col("n_kept"), "plain_mean": col("robust_mean")}
    tank_stats = _summarize_capacities(capacities).withColumns(
        {**initial_stats, "n_rounds": lit(0)}
    )
    has_outliers = _is_outlier("lowest") | _is_outlier("highest")
    is_inlier = col("capacity").between(col("lowest"), col("highest")) & ~_is_outlier(
        "capacity"
    )
    for iteration in range(1, max_passes + 1):
        tank_stats = materialize(tank_stats)
        if tank_stats.where(has_outliers).isEmpty():
            break
        inliers = join_lookup(capacities, tank_stats.where(has_outliers), "tank").where(
            is_inlier
        )
        clipped_stats = _summarize_capacities(inliers, *initial_stats).withColumn(
            "n_rounds", lit(iteration)
        )
        tank_stats = tank_stats.where(~has_outliers).unionByName(clipped_stats)
    return tank_stats.drop("deviation", "lowest", "highest")


def robust_tank_capacity(
    spark: SparkSession, data_dir: str, max_passes: int = 10
) -> DataFrame:
    """Estimate each tank's capacity using iterative outlier removal (sigma clipping).

    A single level near 0 gives a very large capacity and biases `plain_mean`. Each pass drops
    capacities more than three standard deviations from the mean of the remaining values.
    `n_rounds` counts the passes that removed at least one value.
    """
    readings = Tables(spark, data_dir).readings
    ratio = try_divide(100 * finite("kilos"), finite("level_pct"))
    capacities = readings.select("tank", ratio.alias("capacity")).dropna()
    is_long = TANK_SERIES.measured_on(readings).is_long
    if is_long is None:
        return _sigma_clip_with_windows(capacities, max_passes)
    long_series_stats = _sigma_clip_with_aggregations(
        materialize(capacities.where(is_long)), max_passes
    )
    return _sigma_clip_with_windows(capacities.where(~is_long), max_passes).unionByName(
        long_series_stats
    )
