"""Streaming extraction of readings on a two-minute grid."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from ullage.functions.times import DAY, utc_date
from ullage.operators.extraction import hold_signals, signal_changes, unfold_states
from ullage.operators.keyed import join_lookup
from ullage.operators.quality import SAMPLE_ORDER
from ullage.operators.resampling import Grid
from ullage.signals import SIGNAL_COLUMNS
from ullage.sources.tables import Tables
from ullage.storage.partitioned import PartitionedTable
from ullage.storage.scratch import materialize, resolve_output_folder
from ullage.streaming.runner import (
    OPEN_END_DATE,
    Journal,
    Schedule,
    get_earliest_date,
    run_stream,
)

_GRID = Grid()
_POINTS_PER_DAY = DAY // _GRID.interval
_TANK_DAY_KEY = ["tank", "data_date"]

_SAMPLE_SCHEMA = "ts timestamp, sample_id bigint, raw_value string"
_CHANGES_SCHEMA = f"tank string, signal string, point bigint, {_SAMPLE_SCHEMA}"
_DAY_ENDS_SCHEMA = f"""
    tank string, signal string, {_SAMPLE_SCHEMA}, batch_id bigint, first_batch_id bigint,
    data_date date, next_day date"""
_SIGNALS_SCHEMA = ", ".join(f"{column} string" for column in SIGNAL_COLUMNS.values())
_READINGS_SCHEMA = f"tank string, ts timestamp, {_SIGNALS_SCHEMA}, data_date date"


def _day_ends(changes: DataFrame) -> DataFrame:
    """Return each signal's last sample per day with its batch ID, the day's first batch ID and next date."""
    next_day = lead("data_date").over(
        Window.partitionBy("tank", "signal").orderBy("data_date")
    )
    sample = struct(*SAMPLE_ORDER, "raw_value", "batch_id")
    return (
        changes.groupBy("data_date", "tank", "signal")
        .agg(
            F.max(sample).alias("sample"),
            F.min("first_batch_id").alias("first_batch_id"),
        )
        .select("tank", "signal", "sample.*", "first_batch_id", "data_date")
        .withColumn("next_day", coalesce(next_day, lit(OPEN_END_DATE)))
    )


def _get_day_start_samples(day_ends: DataFrame) -> DataFrame:
    """Forward-fill each signal's end-of-day sample to the start of its tank's subsequent days."""
    last_day = F.max("data_date").over(Window.partitionBy("tank"))
    fill_dates = sequence(date_add("data_date", 1), "until")
    return (
        day_ends.withColumn("until", least("next_day", last_day))
        .where(col("until") > col("data_date"))
        .withColumn("data_date", explode(fill_dates))
        .withColumn("point", unix_date("data_date").cast("bigint") * _POINTS_PER_DAY)
    )


def _find_stale_days(
    affected_days: DataFrame, day_ends: DataFrame, batch_id: int
) -> DataFrame:
    """Return the tank-days with new samples, a new start-of-day sample or an extended time range."""
    filled_days = (
        _get_day_start_samples(day_ends)
        .where(col("batch_id") == batch_id)
        .select(*_TANK_DAY_KEY)
    )
    previously_seen_date = when(col("first_batch_id") < batch_id, col("data_date"))
    date_bounds = day_ends.groupBy("tank").agg(
        F.max(previously_seen_date).alias("previous_last_day"),
        F.max("data_date").alias("last_day"),
    )
    extended_days = date_bounds.where(
        col("previous_last_day") < col("last_day")
    ).select("tank", explode(sequence("previous_last_day", "last_day")))
    return affected_days.union(filled_days).union(extended_days).distinct()


def stream_grid_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Maintain `grid_readings`: each tank's signals, forward-filled from its first sample to its latest.

    Only the date and bucket partitions that contain a stale tank are recomputed, from their journal
    rows and start-of-day samples, and each is written once. Start-of-day samples come from a table
    with one row per signal and day, which avoids reading older journal partitions.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/grid_readings"
    readings_table = PartitionedTable(spark, path, _READINGS_SCHEMA, bucket_by="tank")
    day_ends_table = PartitionedTable(
        spark, f"{path}_day_ends", _DAY_ENDS_SCHEMA, "next_day", bucket_by="tank"
    )
    journal = Journal(spark, f"{path}_input", _CHANGES_SCHEMA, "tank")

    def process_batch(samples: DataFrame, batch_id: int) -> None:
        registry = Tables(spark, data_dir).registry
        changes = signal_changes(samples, registry, _GRID.point_at_or_after("ts"))
        dated_changes = changes.withColumn(
            "data_date", utc_date(_GRID.time_of("point"))
        )
        batch_columns = dict.fromkeys(
            ["batch_id", "first_batch_id"], lit(batch_id).cast("bigint")
        )
        new_changes = journal.append(dated_changes, batch_id).withColumns(batch_columns)
        affected_days = materialize(new_changes.select(*_TANK_DAY_KEY).distinct())
        tanks = affected_days.select("tank").distinct()
        start_date = get_earliest_date(affected_days, "data_date")
        day_ends_table.recover()
        combined = day_ends_table.read_keys(tanks, start_date).unionByName(
            new_changes, allowMissingColumns=True
        )
        day_ends = materialize(_day_ends(combined))
        day_ends_table.sync(day_ends, tanks, start_date)
        recompute_readings(
            materialize(_find_stale_days(affected_days, day_ends, batch_id))
        )

    def recompute_readings(stale_days: DataFrame) -> None:
        partitions = readings_table.touched_by(stale_days)
        day_ends = day_ends_table.read_buckets(
            stale_days, get_earliest_date(stale_days, "data_date")
        )
        day_starts = _get_day_start_samples(day_ends).where(
            readings_table.partition_name().isin(partitions)
        )
        changes = journal.read(partitions)
        last_point = _GRID.point_at_or_before(F.max("ts")).alias("last_point")
        last_points = materialize(day_ends.groupBy("tank").agg(last_point))
        combined = join_lookup(
            changes.unionByName(day_starts.select(*changes.columns)),
            last_points,
            "tank",
        )
        day_end_point = (
            unix_date("data_date").cast("bigint") + 1
        ) * _POINTS_PER_DAY - 1
        states = hold_signals(
            combined, _TANK_DAY_KEY, least("last_point", day_end_point)
        )
        readings_table.overwrite(
            unfold_states(states, _GRID).drop("reading_id"), partitions
        )

    stream = Tables(spark, data_dir).stream("tag_samples", schedule.files_per_batch)
    run_stream(stream, process_batch, path, schedule)
    return readings_table.read().drop("data_date")
