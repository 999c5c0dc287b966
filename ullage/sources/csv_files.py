"""Shared CSV options and read helpers for sheets and reports."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from ullage.operators.series import Series, position

# Escape quotes by doubling them (RFC 4180), and preserve whitespace and line breaks within cells.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "timeZone": "UTC",
}


def add_line_numbers(
    scan_df: DataFrame, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers to a CSV scan, ordered by file path and position within the file.

    Spark never splits multi-line files, so a single task reads each file's rows in order.
    """
    indexed_df = scan_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        monotonically_increasing_id().alias("_place"),
    )
    series = Series(per, ["_file", "_place"]).measured_on(scan_df)
    numbered_df = series.scan(series.arrange(indexed_df), **{output_col: position()})
    return numbered_df.select(
        output_col, *[f"`{column}`" for column in scan_df.columns]
    )


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    required: Iterable[str],
    types: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Read a CSV with a schema built from its header, adding `line_no` in file order if missing.

    Columns default to strings, which preserves leading zeros in IDs. Empty cells are read as null.
    """
    headers = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if missing := [header for header in required if header not in headers]:
        raise ValueError(f"{path} lacks the columns {missing}")
    types = {"line_no": LongType(), **(types or {})}
    schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in headers]
    )
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return df if "line_no" in headers else add_line_numbers(df, "line_no")
