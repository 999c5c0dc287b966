"""Nightly runs with a run log, so a run that skips every tank is not mistaken for a success."""

import time
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    exists,
    explode,
    isnotnull,
    lit,
    when,
)

from ullage import defaults
from ullage.functions.times import DAY, date_range
from ullage.operators.events import Plant
from ullage.operators.keyed import explode_dates, join_large
from ullage.operators.master_data import deduplicate_tanks, get_tank_tags
from ullage.operators.quality import cast_measures
from ullage.plans.nightly import DAYS_PER_PASS, NightlyRun, passes
from ullage.signals import DISCHARGE, SIGNAL_COLUMNS, UNLOADING
from ullage.sources.tables import Tables
from ullage.storage.partitioned import PartitionedTable
from ullage.storage.scratch import materialize, resolve_output_folder, scratch_scope

_COUNT_COLUMNS = [
    *("n_configured", "n_skipped", "n_reported", "n_quiet"),
    *("n_unloadings", "n_discharges", "n_empty_tags"),
]
_LOG_SCHEMA = f"""
    status string, {", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)},
    extraction_seconds double, transformation_seconds double, run_date date"""
_EMPTY_TAGS_SCHEMA = "tag string, run_date date"


def _extract_states(run: NightlyRun, data_dates: Sequence[date]) -> DataFrame:
    """Cast and materialize the states, listing signals with any non-null raw value in `filled`."""
    non_null_signals = [
        when(exists(column, isnotnull), signal)
        for signal, column in SIGNAL_COLUMNS.items()
    ]
    states = run.states(data_dates).withColumn(
        "filled", array_compact(array(*non_null_signals))
    )
    return materialize(cast_measures(states.drop("gcas")))


def _find_empty_tags(
    states: DataFrame, registry: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return the registered tags that have no value in any reading of a run."""
    run_date = date_add("data_date", 1).alias("run_date")
    populated = states.select("tank", run_date, explode("filled").alias("signal"))
    expected = explode_dates(get_tank_tags(registry), "run_date", run_dates)
    missing = join_large(expected, populated, populated.columns, "left_anti")
    return missing.select("tag", "run_date").distinct()


def _summarize_runs(
    run: NightlyRun, empty_tags: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Compute each run's status and counts from its stored outputs."""
    n_tanks = count_distinct("tank")
    event_type = col("event_type")
    counts = [
        run.skipped_tanks.read(run_dates)
        .groupBy("run_date")
        .agg(n_tanks.alias("n_skipped")),
        empty_tags.groupBy("run_date").agg(count("*").alias("n_empty_tags")),
        run.reports.read(run_dates)
        .groupBy("run_date")
        .agg(
            n_tanks.alias("n_reported"),
            count_if(event_type == UNLOADING).alias("n_unloadings"),
            count_if(event_type == DISCHARGE).alias("n_discharges"),
        ),
    ]
    configured_count = deduplicate_tanks(run.tables.config).agg(
        count("*").alias("n_configured")
    )
    runs = explode_dates(configured_count, "run_date", run_dates)
    summary = reduce(
        lambda acc, df: acc.join(df, "run_date", "left"), counts, runs
    ).fillna(0)
    n_configured = col("n_configured")
    n_skipped = col("n_skipped")
    status = when(n_skipped == n_configured, "failed").when(n_skipped > 0, "partial")
    n_quiet = n_configured - n_skipped - col("n_reported")
    return summary.withColumns(
        {"status": status.otherwise("complete"), "n_quiet": n_quiet}
    )


def nightly_run_log(
    spark: SparkSession,
    data_dir: str,
    first_run_date: date = defaults.FIRST_RUN_DATE,
    last_run_date: date = defaults.LAST_RUN_DATE,
    output_dir: str | None = None,
    plant: Plant = Plant(),
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Publish the reports for a range of run dates, and log each run's status and counts.

    A run is 'complete', 'partial' if it skipped some tanks, or 'failed' if it skipped all of them.
    `n_quiet` counts tanks with readings but no events. In addition to the outputs of
    `daily_report_job`, `empty_tags` lists tags with no value all day, and `run_log` also records
    extraction and transformation durations, shared by all dates in a batch. Rerunning a date
    overwrites only that date's rows.
    """
    run = NightlyRun(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir), plant
    )
    log_table = PartitionedTable(
        spark, f"{run.output}/run_log", _LOG_SCHEMA, "run_date"
    )
    empty_tags = PartitionedTable(
        spark, f"{run.output}/empty_tags", _EMPTY_TAGS_SCHEMA, "run_date"
    )
    run_dates = date_range(first_run_date, last_run_date)
    for batch in passes(run_dates, days_per_pass):
        with scratch_scope():
            started_at = time.monotonic()
            states = _extract_states(run, [run_date - DAY for run_date in batch])
            extracted_at = time.monotonic()
            run.from_states(states, dict.fromkeys(batch, ""))
            durations = {
                "extraction_seconds": lit(extracted_at - started_at),
                "transformation_seconds": lit(time.monotonic() - extracted_at),
            }
            empty_tags.overwrite(
                _find_empty_tags(states, run.tables.registry, batch), batch
            )
            log_table.overwrite(
                _summarize_runs(run, empty_tags.read(batch), batch).withColumns(
                    durations
                )
            )
    return log_table.read(run_dates).select("run_date", "status", *_COUNT_COLUMNS)
