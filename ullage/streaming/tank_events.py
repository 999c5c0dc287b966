"""Streaming updates to the daily tank event report."""

from pyspark.sql import DataFrame, SparkSession

from ullage.functions.times import utc_date
from ullage.operators.events import (
    REPORT_COLUMNS,
    TANK_DAY_SERIES,
    Plant,
    build_tank_events,
)
from ullage.operators.keyed import join_lookup
from ullage.operators.master_data import pump_links
from ullage.operators.quality import mask_non_finite
from ullage.sources.tables import SCHEMAS, Tables
from ullage.storage.partitioned import PartitionedTable
from ullage.storage.scratch import materialize, resolve_output_folder
from ullage.streaming.runner import Journal, Schedule, run_stream

_TANK_DAY_KEY = list(TANK_DAY_SERIES.keys)
_EVENTS_SCHEMA = (
    ", ".join(f"{name} {data_type}" for name, data_type in REPORT_COLUMNS.items())
    + ", data_date date"
)


def _add_linked_tank_days(
    tank_days: DataFrame, links: DataFrame, source: str, target: str
) -> DataFrame:
    """Add the same dates for directly linked tanks, following links from `source` to `target`."""
    linked_days = join_lookup(
        tank_days.withColumnRenamed("tank", source), links, source
    )
    return tank_days.union(linked_days.select(target, "data_date")).distinct()


def stream_tank_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
    plant: Plant = Plant(),
) -> DataFrame:
    """Maintain `live_events`: the daily event report for all readings so far, including open phases.

    One reading can change the whole day's events for its tank and for tanks that reference its pump.
    Those tank-days are recomputed from the journal and their stored events are replaced.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/live_events"
    events_table = PartitionedTable(spark, path, _EVENTS_SCHEMA, bucket_by="tank")
    journal = Journal(spark, f"{path}_input", SCHEMAS["tank_readings"], "tank")

    def build_report(readings: DataFrame, tables: Tables) -> DataFrame:
        return build_tank_events(
            readings,
            tables.config,
            tables.factors,
            TANK_DAY_SERIES.counted_on(readings),
            plant,
        )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        tables = Tables(spark, data_dir)
        dated_readings = mask_non_finite(readings).withColumn(
            "data_date", utc_date("ts")
        )
        new_readings = journal.append(dated_readings, batch_id)
        if batch_id == 0:
            events_table.overwrite(build_report(new_readings, tables))
            return
        affected_days = new_readings.select(*_TANK_DAY_KEY).distinct()
        links = pump_links(tables.config)
        stale_days = materialize(
            _add_linked_tank_days(affected_days, links, "pump_tank", "tank")
        )
        history = journal.matching(
            materialize(_add_linked_tank_days(stale_days, links, "tank", "pump_tank"))
        )
        events_table.replace(
            join_lookup(
                build_report(history, tables), stale_days, _TANK_DAY_KEY, "left_semi"
            ),
            stale_days,
        )

    stream = Tables(spark, data_dir).stream("tank_readings", schedule.files_per_batch)
    run_stream(stream, process_batch, path, schedule)
    return events_table.read().drop("data_date")
