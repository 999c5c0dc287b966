"""Intermediate steps of the event report, each returning one row per reading."""

from pyspark.sql import DataFrame, SparkSession

from ullage.operators.events import prepare_daily_series
from ullage.operators.gaps import fill_gaps, add_level_changes
from ullage.operators.pumps import (
    combine_pumps,
    cycle_start,
    label_phases,
    fill_own_pumps,
)
from ullage.sources.tables import Tables

_READING_COLUMNS = ("reading_id", "tank", "ts")


def fill_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill sensor gaps per tank-day by interpolating measures and forward-filling the pump state.

    Without this, a dropout would shrink an event's level range or split a pump run in two.
    Interpolation is linear by row position, regardless of timestamps. Leading nulls stay null, and
    the last value is forward-filled to the end of the day.
    """
    raw_readings = Tables(spark, data_dir).readings
    readings, series = prepare_daily_series(raw_readings)
    return fill_gaps(series.arrange(readings), series).select(*raw_readings.columns)


def compute_level_rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's previous level, level rate of change and previous rate.

    `roc` is 100 times the change between consecutive rows within a tank-day. It is computed from
    measured levels only and then interpolated, so it reflects the gauge's behaviour around a gap.
    """
    readings, series = prepare_daily_series(Tables(spark, data_dir).readings)
    level_changes = add_level_changes(series.arrange(readings), series)
    return level_changes.select(*_READING_COLUMNS, "prev_level", "roc", "prev_roc")


def combine_extra_pumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each configured tank's own and extra pumps into one pump state per reading.

    A tank with several unloading points fills whenever any of their pumps runs. Using only its own
    pump would misclassify those deliveries as draining events.
    """
    tables = Tables(spark, data_dir)
    readings, series = prepare_daily_series(tables.readings, counted=True)
    return combine_pumps(readings, tables.config, series).select(
        *_READING_COLUMNS, "pump"
    )


def assign_pump_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with the cycle and phase of its tank's own pump, per tank-day.

    `is_start` flags the day's first reading and each pump start, and `event_id` is the timestamp of
    the latest flagged row. A pump stop only changes `event_type`, so a delivery and the following
    draining phase have the same `event_id`.
    """
    readings, series = prepare_daily_series(Tables(spark, data_dir).readings)
    labelled = label_phases(
        series.scan(fill_own_pumps(readings, series), event_id=cycle_start())
    )
    return labelled.select(
        *_READING_COLUMNS, "pump", "is_start", "event_id", "event_type"
    )
