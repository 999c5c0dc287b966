"""Detection of unload pump runs in the live sample stream."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, unix_seconds, when

from ullage.functions.times import midnight, utc_date
from ullage.operators.keyed import join_lookup
from ullage.operators.master_data import filter_by_tags, get_tank_tags
from ullage.operators.quality import (
    TAG_SERIES,
    get_clean_numeric_samples,
    filter_good_quality,
    first_per_second,
)
from ullage.operators.series import Series, next_non_null, latest, previous_non_null
from ullage.sources.tables import Tables
from ullage.storage.partitioned import PartitionedTable
from ullage.storage.scratch import materialize, resolve_output_folder
from ullage.streaming.runner import (
    Journal,
    Schedule,
    get_earliest_date,
    assign_end_date_partition,
    run_stream,
)

_SAMPLES_SCHEMA = (
    "sample_id bigint, tag string, ts timestamp, raw_value string, quality int"
)
_TRANSITIONS_SCHEMA = """
    tag string, ts timestamp, number double, started_at timestamp, next_ts timestamp,
    next_number double, data_date date"""
_RUNS_SCHEMA = "tank string, started_at timestamp, stopped_at timestamp, seconds bigint, data_date date"
_TAG_DAY_SERIES = Series(["tag", "data_date"], ["ts"])


def find_daily_transitions(samples: DataFrame) -> DataFrame:
    """Return each tag-day's first clean value and later changes, which suffice to detect runs."""
    states = get_clean_numeric_samples(samples).withColumn("data_date", utc_date("ts"))
    with_previous = _TAG_DAY_SERIES.scan(
        _TAG_DAY_SERIES.arrange(states), before=previous_non_null(col("number"))
    )
    return with_previous.where(~col("number").eqNullSafe(col("before"))).select(
        *states.columns
    )


def link_transitions(transitions: DataFrame, start_date: date) -> DataFrame:
    """Annotate each transition with the next transition and the start time of its run, if any.

    A run starts on a change from 0 to 1. Transitions before `start_date` keep their stored
    `started_at`, because their predecessors are not loaded.
    """
    series = TAG_SERIES.measured_on(transitions)
    state, ts = col("number"), col("ts")
    df = series.scan(
        series.arrange(transitions),
        before=previous_non_null(state),
        next_ts=next_non_null(ts),
        next_number=next_non_null(state),
    )
    is_historical = ts < midnight(start_date)
    run_start = when(is_historical, col("started_at")).when(
        (state == 1) & (col("before") == 0), ts
    )
    is_change = ~state.eqNullSafe(col("before"))
    df = series.scan(
        df, run=latest(when(is_change, struct(run_start.alias("started_at"))))
    )
    linked_transitions = df.select(
        "tag", "ts", "number", "run.started_at", "next_ts", "next_number"
    )
    return assign_end_date_partition(linked_transitions, "next_ts")


def pump_runs(transitions: DataFrame) -> DataFrame:
    """Build each run from its last linked transition, ending at the next state that is not 1."""
    is_last_in_run = col("started_at").isNotNull() & ~col("next_number").eqNullSafe(1)
    duration = (unix_seconds("next_ts") - unix_seconds("started_at")).alias("seconds")
    stopped_at = col("next_ts").alias("stopped_at")
    return transitions.where(is_last_in_run).select(
        "tag", "started_at", stopped_at, duration, "data_date"
    )


def stream_pump_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Maintain `pump_runs`: the start and stop times of each tank's pump, including open runs.

    A late sample can alter a run that began days earlier, so each affected day is reduced to its
    few state transitions, and runs are derived from those instead of from the samples.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/pump_runs"
    runs_table = PartitionedTable(spark, path, _RUNS_SCHEMA, bucket_by="tank")
    transitions_table = PartitionedTable(
        spark, f"{path}_switches", _TRANSITIONS_SCHEMA, bucket_by="tag"
    )
    journal = Journal(spark, f"{path}_input", _SAMPLES_SCHEMA, "tag")

    def process_batch(samples: DataFrame, batch_id: int) -> None:
        pump_tags = get_tank_tags(Tables(spark, data_dir).registry, "pump").drop(
            "signal"
        )
        good_samples = filter_by_tags(filter_good_quality(samples), pump_tags).drop(
            "received_at"
        )
        dated_samples = first_per_second(good_samples).withColumn(
            "data_date", utc_date("ts")
        )
        affected_days = materialize(
            journal.append(dated_samples, batch_id)
            .select(*_TAG_DAY_SERIES.keys)
            .distinct()
        )
        tags = affected_days.select("tag").distinct()
        start_date = get_earliest_date(affected_days, "data_date")

        transitions_table.recover()
        existing = transitions_table.read_keys(tags, start_date).withColumn(
            "data_date", utc_date("ts")
        )
        combined = join_lookup(
            existing, affected_days, affected_days.columns, "left_anti"
        ).unionByName(
            find_daily_transitions(journal.matching(affected_days)),
            allowMissingColumns=True,
        )
        transitions = materialize(link_transitions(materialize(combined), start_date))
        transitions_table.sync(transitions, tags, start_date)
        tanks = filter_by_tags(pump_tags, tags)
        runs_table.sync(
            join_lookup(pump_runs(transitions), pump_tags, "tag").drop("tag"),
            tanks.select("tank"),
            start_date,
        )

    stream = Tables(spark, data_dir).stream("tag_samples", schedule.files_per_batch)
    run_stream(stream, process_batch, path, schedule)
    return runs_table.read().drop("data_date")
