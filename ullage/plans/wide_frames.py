"""Import, export and report on wide-format frames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    floor,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import TimestampType

from ullage.operators.events import READING_ORDER, Plant, build_tank_events
from ullage.operators.keyed import join_lookup
from ullage.operators.master_data import (
    number_tanks,
    pump_links,
    select_configured_tanks,
    deduplicate_tanks,
)
from ullage.operators.quality import (
    cast_measures,
    mask_non_finite,
    has_bad_text,
    find_unreadable_signals,
)
from ullage.operators.series import Series
from ullage.operators.wide import (
    LABELLED_COLUMNS,
    SUFFIXED_COLUMNS,
    find_missing_columns,
    parse_tank_ids,
    pivot_tanks,
    unpivot_tanks,
)
from ullage.sources import frame_lines
from ullage.sources.csv_files import read_csv_with_schema
from ullage.sources.report_files import write_report_csv
from ullage.sources.tables import Tables
from ullage.storage.scratch import materialize, resolve_output_folder, store

SLOTS = ("a", "b", "c", "d")


@dataclass(frozen=True)
class DepotLayout:
    """Layout shared by a set of frames, used in place of the config and factors tables."""

    tanks: Sequence[str]
    extra_pumps: Mapping[str, str] = field(default_factory=dict)
    factors: Mapping[str, float] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=SUFFIXED_COLUMNS.copy)

    def sheet(self, spark: SparkSession) -> DataFrame:
        """Return one row per tank, with its extra pumps and factor."""
        columns = {
            "line_no": pa.array(range(len(self.tanks)), pa.int64()),
            "tank": pa.array(self.tanks, pa.string()),
            "extra_pumps": pa.array(map(self.extra_pumps.get, self.tanks), pa.string()),
            "factor": pa.array(map(self.factors.get, self.tanks), pa.float64()),
        }
        return spark.createDataFrame(pa.table(columns))


# In a standard depot, tank b can also be filled by c's pump, and d has a fixed factor.
STANDARD_DEPOT_LAYOUT = DepotLayout(
    SLOTS, extra_pumps={"b": "c"}, factors={"d": 1500.0}
)


def _cast_frames(frames: DataFrame, depot: DepotLayout) -> DataFrame:
    timestamped = frames.where(col("ts").isNotNull())
    id_columns = ["line_no", "frame_id", "ts"]
    return cast_measures(
        unpivot_tanks(timestamped, depot.tanks, id_columns, depot.column_names)
    )


def _find_tanks_missing_columns(
    frames: DataFrame, missing_columns: list[tuple[str, str]]
) -> DataFrame:
    errors = [
        struct(lit(tank).alias("tank"), lit(f"no column {name}").alias("reason"))
        for tank, name in missing_columns
    ]
    return (
        frames.select("frame_id").distinct().select("frame_id", inline(array(*errors)))
    )


def wide_to_readings(
    spark: SparkSession, data_dir: str, depot: DepotLayout = STANDARD_DEPOT_LAYOUT
) -> DataFrame:
    """Unpivot wide frames into numeric readings, flagging those with unparseable values.

    Each timestamped row yields one reading per tank, even if it is empty, because gaps are filled
    by row position. Non-numeric text becomes null and sets `bad_text`.
    """
    frames = Tables(spark, data_dir).wide_readings
    if missing_columns := find_missing_columns(frames, depot.tanks, depot.column_names):
        raise ValueError(
            f"The frames lack the columns {[name for _, name in missing_columns]}"
        )
    return _cast_frames(frames, depot).select(
        "line_no",
        "frame_id",
        "tank",
        "ts",
        *SUFFIXED_COLUMNS,
        has_bad_text().alias("bad_text"),
    )


def _report_frames(
    readings: DataFrame,
    incomplete_tanks: DataFrame | None,
    config: DataFrame,
    factors: DataFrame,
    plant: Plant,
    output_path: str,
) -> DataFrame:
    """Build each frame's events, excluding invalid tanks and recording them in `skipped_frames`."""
    keys = ["frame_id", "tank"]
    readings = materialize(
        readings.drop("gcas").withColumnRenamed("line_no", "reading_id")
    )
    skipped = find_unreadable_signals(readings, config, keys)
    if incomplete_tanks is not None:
        incomplete_tanks = select_configured_tanks(incomplete_tanks, config)
        skipped = skipped.unionByName(incomplete_tanks, allowMissingColumns=True)
    skipped = store(skipped, f"{output_path}/skipped_frames")

    series = Series(keys, READING_ORDER).measured_on(readings)
    report = build_tank_events(
        readings, config, factors, series, plant, shared_times=True
    )
    return report.join(skipped.hint("merge"), keys, "left_anti").select(*report.columns)


def _build_frame_events(
    frames: DataFrame,
    depot: DepotLayout,
    config: DataFrame,
    factors: DataFrame,
    plant: Plant,
    output_path: str,
) -> DataFrame:
    missing_columns = find_missing_columns(frames, depot.tanks, depot.column_names)
    incomplete_tanks = (
        _find_tanks_missing_columns(frames, missing_columns)
        if missing_columns
        else None
    )
    return _report_frames(
        _cast_frames(frames, depot),
        incomplete_tanks,
        config,
        factors,
        plant,
        output_path,
    )


def build_wide_event_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depot: DepotLayout = STANDARD_DEPOT_LAYOUT,
    plant: Plant = Plant(),
) -> DataFrame:
    """Build the event report for the stored wide frames, treating each frame as a separate batch.

    Writes the events to `frame_report` as CSV. A tank with unparseable values or a missing column
    is excluded from that frame's report and recorded in `skipped_frames`.
    """
    frames = Tables(spark, data_dir).wide_readings
    output_path = resolve_output_folder(spark, output_dir)
    sheet = depot.sheet(spark)
    config = sheet.drop("factor")
    factors = sheet.select("tank", "factor")
    report = _build_frame_events(frames, depot, config, factors, plant, output_path)
    return write_report_csv(report, f"{output_path}/frame_report")


def build_csv_frame_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plant: Plant = Plant(),
) -> DataFrame:
    """Build the event report for all stored CSV frames, inferring tanks from each frame's header.

    A tank `12` needs the columns `Level 12`, `Temp. 12`, `Density 12`, `Kilos 12`, `GCAS 12` and
    `12`, in any order, and any column can serve as an extra pump. Writes the events to
    `frame_report` as CSV. Malformed lines go to `dropped_lines`, and configured tanks with
    unparseable values or missing columns go to `skipped_frames`, both with a reason.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    headers = materialize(frame_lines.parse_frame_headers(tables.frame_lines))
    required_tanks = tables.config.select("tank").union(
        pump_links(tables.config).select("pump_tank")
    )
    tanks = materialize(
        join_lookup(
            frame_lines.find_column_positions(headers),
            required_tanks,
            "tank",
            "left_semi",
        )
    )
    parsed = frame_lines.parse_lines(tables.frame_lines, headers, tanks)
    dropped = parsed.select("frame_id", "line_no", "csv_line", "reason").dropna()
    store(dropped, f"{output_path}/dropped_lines")

    errors = [
        when(isnull(column), concat(lit(f"no column {pattern.format('')}"), "tank"))
        for column, pattern in LABELLED_COLUMNS.items()
        if column != "discharge"
    ]
    reason = explode(array_compact(array(*errors))).alias("reason")
    incomplete_tanks = tanks.select("frame_id", "tank", reason)
    readings = cast_measures(frame_lines.lines_to_readings(parsed))
    report = _report_frames(
        readings, incomplete_tanks, tables.config, tables.factors, plant, output_path
    )
    return write_report_csv(report, f"{output_path}/frame_report")


def build_csv_file_report(
    spark: SparkSession,
    data_dir: str,
    frame_csv: str,
    output_dir: str | None = None,
    plant: Plant = Plant(),
) -> DataFrame:
    """Build the event report for one CSV file with columns `Time`, `Level 12`, `Temp. 12`, etc.

    Config and factors come from `data_dir`, and timestamps without a time zone are treated as UTC.
    Writes the same outputs as `build_wide_event_report`, plus `tanks_without_readings` for
    configured tanks missing from the frame.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    csv_rows = read_csv_with_schema(
        spark, frame_csv, ["Time"], {"Time": TimestampType()}
    )
    tanks = parse_tank_ids(
        name for name in csv_rows.columns if name not in ("line_no", "Time")
    )
    missing_tanks = deduplicate_tanks(tables.config).where(~col("tank").isin(tanks))
    store(
        missing_tanks.select("tank", "line_no"), f"{output_path}/tanks_without_readings"
    )

    frame = csv_rows.withColumnRenamed("Time", "ts").withColumn("frame_id", lit(0))
    depot = DepotLayout(tanks, column_names=LABELLED_COLUMNS)
    report = _build_frame_events(
        frame, depot, tables.config, tables.factors, plant, output_path
    )
    return write_report_csv(report.drop("frame_id"), f"{output_path}/frame_report")


def readings_to_wide(
    spark: SparkSession, data_dir: str, slots: Sequence[str] = SLOTS
) -> DataFrame:
    """Pivot readings into wide sheets, assigning the configured tanks to slots in order.

    A single frame for all tanks would grow by seven columns per tank, so tanks are split across
    fixed-width sheets. A sheet has one row per timestamp at which any of its tanks has a reading.
    """
    tables = Tables(spark, data_dir)
    tank_index = col("tank_position") - 1
    slot_assignments = number_tanks(tables.config).select(
        "tank",
        floor(tank_index / len(slots)).alias("sheet_no"),
        get(lit(list(slots)), (tank_index % len(slots)).cast("int")).alias("slot"),
    )
    readings = join_lookup(mask_non_finite(tables.readings), slot_assignments, "tank")
    pivoted = pivot_tanks(
        readings.withColumn("tank", col("slot")), slots, ["ts", "sheet_no"]
    )
    return pivoted.select("sheet_no", *pivoted.drop("sheet_no").columns)
