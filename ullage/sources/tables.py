"""Schemas and readers for the input tables."""

import re
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, unix_micros

from ullage.operators.series import estimate_num_partitions
from ullage.session import SESSION_SETTINGS
from ullage.sources import sheets
from ullage.storage import files

SCHEMAS = {
    "tag_samples": """
        sample_id bigint, tag string, ts timestamp, raw_value string, quality int,
        received_at timestamp""",
    "sample_payloads": """
        response_id bigint, tag string, retrieval_mode string, data_date date,
        fetched_at timestamp, payload string""",
    "frame_requests": """
        request_id bigint, tag_names array<string>, retrieval_mode string, interval_ms bigint,
        start_ts timestamp, end_ts timestamp""",
    "tank_readings": """
        reading_id bigint, tank string, ts timestamp, level_pct double, temperature double,
        density double, kilos double, gcas string, pump double, discharge double""",
    "tag_registry": """
        line_no bigint, tank string, temperature_tag string, level_tag string, pump_tag string,
        density_tag string, kilos_tag string, gcas_tag string""",
    "tank_config": "line_no bigint, tank string, extra_pumps string",
    "csv_frame_lines": "line_no bigint, frame_id bigint, csv_line string",
    "quantity_factors": "tank string, factor double",
}

_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
_FILE_COST_SETTING = "spark.sql.files.openCostInBytes"


@dataclass(frozen=True)
class Tables:
    """Reader for a data directory that stores each table as a `<table>.parquet` file or folder.

    The registry, config and factors may instead be manually maintained CSV sheets. Each instance
    caches the DataFrame objects for these three on first access.
    """

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def read_sized(self, name: str) -> DataFrame:
        """Like `read`, but size the scan partitions by the row count in the Parquet footers.

        Spark splits files by compressed size, which gives each task millions of sensor rows, and a
        task buffers all of its output for a wide shuffle. Row groups are never split.
        """
        df = self.read(name)
        num_partitions = estimate_num_partitions(self.spark, df.count())
        if num_partitions is None:
            return df
        # File splits follow the reading session's config, so the caller's can stay unchanged.
        scan_session = self.spark.newSession()
        for setting, value in (
            self.spark.conf.getAll.items() - scan_session.conf.getAll.items()
        ):
            scan_session.conf.set(setting, value)
        scan_session.conf.set(_SCAN_TASKS_SETTING, num_partitions)
        scan_session.conf.set(_FILE_COST_SETTING, SESSION_SETTINGS[_FILE_COST_SETTING])
        # A union inherits its left side's session, so downstream steps run in the caller's session.
        return df.limit(0).union(Tables(scan_session, self.data_dir).read(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(self._pattern(f"{name}.parquet"))

    def file_versions(self, *names: str) -> dict[str, str]:
        """Map the path of each file in the given tables to its size and modification time."""
        file_names = [
            f"{name}.{extension}" for name in names for extension in ("parquet", "csv")
        ]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        version = concat_ws(" ", "length", unix_micros("modificationTime"))
        versions_df = reader.load(self._pattern(*file_names)).select(
            "_metadata.file_path", version
        )
        return dict(sorted(versions_df.collect()))

    def _pattern(self, *file_names: str) -> str:
        escaped_dir = re.sub(r"([\\{}\[\]*?])", r"\\\1", str(self.data_dir))
        return f"{escaped_dir}/{{{','.join(file_names)}}}"

    def _has(self, file_name: str) -> bool:
        return files.exists(self.spark, f"{self.data_dir}/{file_name}")

    def _sheet(self, name: str, headers: dict[str, str]) -> DataFrame:
        if self._has(f"{name}.parquet"):
            return self.read(name)
        return sheets.read_sheet(self.spark, f"{self.data_dir}/{name}.csv", headers)

    @property
    def samples(self) -> DataFrame:
        """The historian's raw archive: one row per measurement of a tag."""
        return self.read("tag_samples")

    @property
    def payloads(self) -> DataFrame:
        """Raw JSON responses from the historian: one row per fetch of a tag and day."""
        return self.read("sample_payloads")

    def payloads_since(self, since: date | None) -> DataFrame:
        """Return responses with a `data_date` on or after `since`, or all if `since` is None."""
        return (
            self.payloads
            if since is None
            else self.payloads.where(col("data_date") >= since)
        )

    @property
    def requests(self) -> DataFrame:
        """User requests for time series from the archive."""
        return self.read("frame_requests")

    @property
    def readings(self) -> DataFrame:
        """Numeric readings before gap filling: one row per tank and timestamp."""
        return self.read_sized("tank_readings")

    @property
    def wide_readings(self) -> DataFrame:
        """Wide frames with a group of string columns per tank. The schema depends on the tanks."""
        return self.spark.read.parquet(f"{self.data_dir}/wide_readings.parquet")

    @property
    def frame_lines(self) -> DataFrame:
        """Raw lines of wide CSV files. Each file is a frame with its own header."""
        return self.read("csv_frame_lines")

    @cached_property
    def registry(self) -> DataFrame:
        """The sheet that maps each tank to its six tags."""
        return self._sheet("tag_registry", sheets.REGISTRY_HEADERS)

    @cached_property
    def config(self) -> DataFrame:
        """The sheet of tanks to report on, with their extra pumps."""
        return self._sheet("tank_config", sheets.CONFIG_HEADERS)

    @cached_property
    def factors(self) -> DataFrame:
        """Optional fixed factors per tank, in kg per level point. Empty if the table is missing."""
        if self._has("quantity_factors.parquet"):
            return self.read("quantity_factors")
        if self._has("quantity_factors.csv"):
            return sheets.read_factor_sheet(
                self.spark, f"{self.data_dir}/quantity_factors.csv"
            )
        return self.spark.createDataFrame([], SCHEMAS["quantity_factors"]).limit(0)
