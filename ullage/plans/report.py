"""Build the report of filling and draining events from stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, date_sub

from ullage.functions.times import utc_date
from ullage.operators import events
from ullage.operators.events import (
    TANK_SERIES,
    Plant,
    prepare_daily_series,
    build_tank_events,
)
from ullage.operators.keyed import join_large
from ullage.operators.master_data import deduplicate_tanks
from ullage.operators.pumps import combine_pumps
from ullage.operators.quality import mask_non_finite
from ullage.sources.report_files import ReportFiles, write_report_csv
from ullage.sources.tables import Tables
from ullage.storage.partitioned import collect_distinct_values
from ullage.storage.scratch import resolve_output_folder, store


def build_daily_events(tables: Tables, plant: Plant = Plant()) -> DataFrame:
    """Return each tank-day's events, with `data_date` as the first column. Writes no output."""
    readings, series = prepare_daily_series(tables.readings, counted=True)
    return build_tank_events(readings, tables.config, tables.factors, series, plant)


def load_or_build_events(tables: Tables, reports_dir: str | None = None) -> DataFrame:
    """Load the input events for analytics from the reports published in `reports_dir`, if given.

    Otherwise compute them from the stored readings, which costs far more than any analysis.
    """
    if reports_dir is None:
        return build_daily_events(tables)
    reports = ReportFiles(tables.spark, reports_dir)
    if not (run_dates := reports.finished()):
        raise ValueError(f"{reports_dir} holds no finished report")
    data_date = date_sub("run_date", 1).alias("data_date")
    return reports.read(run_dates).select(data_date, *events.REPORT_COLUMNS)


def tank_event_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plant: Plant = Plant(),
) -> DataFrame:
    """Report each configured tank's daily filling and draining events, with tonnes and rates.

    Writes the events to `event_report` as CSV, and configured tanks that have no readings to
    `tanks_without_readings`.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    readings, series = prepare_daily_series(tables.readings, counted=True)
    missing_tanks = join_large(
        deduplicate_tanks(tables.config), series.lengths, "tank", "left_anti"
    )
    store(
        missing_tanks.select("tank", "line_no"), f"{output_path}/tanks_without_readings"
    )
    report = build_tank_events(readings, tables.config, tables.factors, series, plant)
    return write_report_csv(report.drop("data_date"), f"{output_path}/event_report")


def continuous_events(
    spark: SparkSession, data_dir: str, plant: Plant = Plant()
) -> DataFrame:
    """Report events over each tank's full history, without splitting them at midnight.

    The columns and filters match the daily report, but gaps are filled and capacity is averaged
    across days. Use this when an overnight delivery must count as a single event.
    """
    tables = Tables(spark, data_dir)
    readings = mask_non_finite(tables.readings)
    series = TANK_SERIES.counted_on(readings)
    return build_tank_events(readings, tables.config, tables.factors, series, plant)


def phase_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per pump phase, with a `verdict` on why the report keeps or drops it.

    Use this to debug events that are missing from the report. The verdict is 'too_short',
    'bad_level' or 'reported', and masses are still in kilograms.
    """
    tables = Tables(spark, data_dir)
    readings, series = prepare_daily_series(tables.readings, counted=True)
    with_pump_state = combine_pumps(readings, tables.config, series)
    labelled = events.label_readings(with_pump_state, series, with_roc=True)
    return events.phase_stats(
        labelled, series, *events.mean_min_max("roc", "roc")
    ).select(
        *("tank", "event_id", "event_type", "n_readings", "time_first", "time_last"),
        *("level_mean", "level_min", "level_max"),
        *("roc_mean", "roc_min", "roc_max"),
        *("temp_mean", "temp_min", "temp_max"),
        *("kg_per_pct_mean", "capacity_mean", "density_mean", "discharge_mean"),
        events.verdict().alias("verdict"),
    )


def export_report_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plant: Plant = Plant(),
) -> DataFrame:
    """Publish events from the stored readings as sorted daily CSV files, and read them back.

    Each day's events go to `reports/run_date=<next day>`; `row_no` is their position in the file.
    """
    tables = Tables(spark, data_dir)
    reports = ReportFiles(spark, f"{resolve_output_folder(spark, output_dir)}/reports")
    reading_run_dates = tables.readings.select(
        date_add(utc_date("ts"), 1).alias("run_date")
    )
    run_dates = collect_distinct_values(reading_run_dates, "run_date")
    report = build_daily_events(tables, plant).withColumn(
        "run_date", date_add("data_date", 1)
    )
    reports.write(report, tables.config, dict.fromkeys(run_dates, ""))
    return reports.read_numbered(run_dates)
