"""Fixed-interval aggregates of the readings, whose size is independent of reporting frequency."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
)

from ullage.functions.times import HOUR, floor_time, period_number, utc_date
from ullage.functions.values import finite, is_valid_level
from ullage.operators.events import READING_ORDER
from ullage.operators.series import Series
from ullage.signals import READING_INTERVAL_MS

SLOT_DURATION = timedelta(milliseconds=READING_INTERVAL_MS)
DAILY_SLOT_SERIES = Series(["tank", "data_date"], ["ts"])
HOURS = range(24)
# Floating-point tolerance for comparing slopes, in level points per hour.
SLOPE_EPSILON = 5e-7


def resample_to_slots(
    readings: DataFrame, keys: Sequence[str] = ("tank",)
) -> DataFrame:
    """Return mean valid level and mass and pump on/off counts per tank and two-minute slot `ts`."""
    valid_level = when(is_valid_level("level_pct"), col("level_pct"))
    return readings.groupBy(*keys, floor_time("ts", SLOT_DURATION).alias("ts")).agg(
        avg(valid_level).alias("level_pct"),
        avg(finite("kilos")).alias("kilos"),
        count_if(col("pump") == 1).alias("n_on"),
        count_if(col("pump") == 0).alias("n_off"),
    )


def build_daily_slots(
    readings: DataFrame, reading_series: Series | None = None
) -> DataFrame:
    """Resample to slots partitioned by `DAILY_SLOT_SERIES`, with at most 720 rows per tank and day.

    Given a daily `reading_series` with size statistics, each task gets a bounded number of rows.
    Resampling barely reduces the row count, so it then runs after the shuffle, unless a tank's
    readings are heavily skewed.
    """
    dated = readings.withColumn("data_date", utc_date("ts"))
    slot_series = (
        DAILY_SLOT_SERIES.sized(reading_series.n_rows)
        if reading_series
        else DAILY_SLOT_SERIES
    )
    if reading_series and reading_series.is_long is None:
        return resample_to_slots(slot_series.arrange(dated), slot_series.keys)
    return slot_series.arrange(resample_to_slots(dated, slot_series.keys))


def hourly_draws(readings: DataFrame) -> DataFrame:
    """Return the level drop (`draw`) for each tank, `data_date` and `hour` with a valid level."""
    order_key = struct(*READING_ORDER)
    level_drop = min_by("level_pct", order_key) - max_by("level_pct", order_key)
    return (
        readings.where(is_valid_level("level_pct"))
        .groupBy(floor_time("ts", HOUR).alias("hour_start"), "tank")
        .agg(greatest(level_drop, lit(0.0)).alias("draw"))
        .select(
            "tank",
            utc_date("hour_start").alias("data_date"),
            pmod(period_number("hour_start", HOUR), len(HOURS))
            .cast("int")
            .alias("hour"),
            "draw",
        )
    )
