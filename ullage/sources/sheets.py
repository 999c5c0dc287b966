"""Manually maintained CSV sheets: the tag registry, the tank config and the fixed factors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when

from ullage.functions.values import is_bad_text, to_number
from ullage.operators.master_data import deduplicate_tanks
from ullage.sources.csv_files import CSV_OPTIONS, read_csv_with_schema

# Mappings from internal column names to sheet headers.
REGISTRY_HEADERS = {
    "tank": "Tank number",
    "temperature_tag": "tIT",
    "level_tag": "LIT",
    "pump_tag": "Unload Pump",
    "density_tag": "Density",
    "kilos_tag": "Kilo",
    "gcas_tag": "GCAS",
}
CONFIG_HEADERS = {
    "tank": "Tank",
    "extra_pumps": "Extra Pumps",
}
FACTOR_HEADERS = {
    "tank": "Tank",
    "factor": "Factor",
}


def write_sheet(df: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Write a sheet as CSV with the given headers, leaving values unchanged."""
    columns = [col(column).alias(header) for column, header in headers.items()]
    df.select("line_no", *columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(
        path
    )


def read_sheet(spark: SparkSession, path: str, headers: Mapping[str, str]) -> DataFrame:
    """Read a sheet, selecting columns by header and ignoring extra columns."""
    df = read_csv_with_schema(spark, path, required=headers.values())
    columns = [col(header).alias(column) for column, header in headers.items()]
    return df.select("line_no", *columns)


def read_factor_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read each tank's factor from its first row in the sheet.

    An unparseable factor fails the job, since ignoring it would change the reported tonnage.
    """
    raw = col("factor")
    error = raise_error(
        format_string("Tank %s has the unreadable factor '%s'", "tank", raw)
    )
    factor = when(is_bad_text(raw), error).otherwise(to_number(raw)).alias("factor")
    return (
        deduplicate_tanks(read_sheet(spark, path, FACTOR_HEADERS))
        .select("tank", factor)
        .dropna()
    )
