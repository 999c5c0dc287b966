"""Read and write the event report as sorted CSV with dashboard headers, partitioned by run date."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ullage.operators.events import REPORT_COLUMNS, sort_report
from ullage.sources.csv_files import CSV_OPTIONS, add_line_numbers
from ullage.storage.partitioned import PartitionedTable
from ullage.storage.scratch import materialize

# Maps report columns to the headers that the dashboard expects.
DASHBOARD_HEADERS = {
    "event_id": "Event_Id",
    "duration_label": "Time (Duration)",
    "time_first": "Time (First)",
    "time_last": "Time (Last)",
    "level_mean": "Level (Mean)",
    "level_min": "Level (Min*)",
    "level_max": "Level (Max*)",
    "temp_mean": "Temp. (Mean)",
    "temp_min": "Temp. (Min*)",
    "temp_max": "Temp. (Max*)",
    "seconds": "Seconds",
    "total_volume": "Total Volume",
    "rate_approx": "Event_rate(Appr.)",
    "minutes": "Minutes",
    "hours": "Hours",
    "quantity": "Quantity",
    "rate_per_hour": "Event_rate(hr)",
    "rate_per_minute": "Event_rate(min)",
    "event_type": "Event Type",
    "tank": "Tank",
    "discharge_pump_pct": "Supply discharge pump%",
    "railcars": "TFMEUnloadSpotRail",
    "week": "TFMEWeek_",
    "site": "Site",
    "plant_code": "Plant Code",
}

_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}
# Use a null sentinel that never occurs, so unquoted empty cells read as null and quoted ones as "".
_READ_OPTIONS = {**_WRITE_OPTIONS, "nullValue": "\uffff", "mode": "FAILFAST"}


class ReportFiles:
    """Daily reports partitioned by run date. Part files sorted by name are in report order."""

    def __init__(self, spark: SparkSession, path: str):
        fields = [
            f"`{DASHBOARD_HEADERS[name]}` {dtype}"
            for name, dtype in REPORT_COLUMNS.items()
        ]
        schema = ", ".join([*fields, "run_date date"])
        self._table = PartitionedTable(
            spark, path, schema, "run_date", "csv", _WRITE_OPTIONS
        )

    def write(
        self, report: DataFrame, config: DataFrame, source_versions: Mapping[date, str]
    ) -> None:
        """Overwrite the reports for the given run dates and record the source version of each.

        A date with no events produces a header-only file.
        """
        columns = [
            col(name).alias(header) for name, header in DASHBOARD_HEADERS.items()
        ]
        # Materialize, as the input is read three times: to count, sample range bounds and sort.
        sorted_df = sort_report(materialize(report), config, per=["run_date"])
        self._table.publish(sorted_df.select(*columns, "run_date"), source_versions)

    def finished(self) -> list[date]:
        """Return all run dates with a complete report."""
        completed_partitions = filter(self._table.is_finished, self._table.partitions())
        return [date.fromisoformat(day) for day in completed_partitions]

    def unfinished(self, run_dates: Iterable[date]) -> list[date]:
        """Return the given run dates that have no complete report."""
        return [day for day in run_dates if not self._table.is_finished(day)]

    def outdated(self, versions: Mapping[date, str]) -> dict[date, str]:
        """Filter source `versions` to run dates whose report is missing, incomplete or stale."""
        return {
            day: version
            for day, version in versions.items()
            if self._table.source_of(day) != version
        }

    def read(self, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read published events with internal column names and `run_date` as the first column."""
        return self._scan(run_dates).select("run_date", *self._named_columns())

    def read_numbered(self, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Like `read`, but add `row_no`, each event's 1-based position in its run date's files."""
        scan_df = self._scan(run_dates)
        if scan_df.inputFiles():
            numbered_df = add_line_numbers(scan_df, "row_no", per=["run_date"])
        else:
            numbered_df = scan_df.withColumn("row_no", lit(None).cast("bigint"))
        return numbered_df.select("run_date", "row_no", *self._named_columns())

    def _scan(self, run_dates: Iterable[date] | None) -> DataFrame:
        return replace(self._table, options=_READ_OPTIONS).read(run_dates)

    @staticmethod
    def _named_columns():
        return [
            col(f"`{header}`").alias(name) for name, header in DASHBOARD_HEADERS.items()
        ]


def write_report_csv(report: DataFrame, path: str) -> DataFrame:
    """Write events as an unpartitioned CSV table with dashboard headers, and read them back."""
    output_df = report.toDF(
        *[DASHBOARD_HEADERS.get(name, name) for name in report.columns]
    )
    output_df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    reader = report.sparkSession.read.schema(output_df.schema).options(**_READ_OPTIONS)
    return reader.csv(path).toDF(*report.columns)
