"""Parse wide CSV frames that are stored as one row per line, each frame with its own header.

Columns vary between frames, so there is no common schema. Instead, each header is mapped to the
column positions of its tanks' signals, and values are extracted from each line by position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    collect_list,
    concat,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    startswith,
    struct,
    substr,
    substring,
    transform,
    when,
)

from ullage.functions.values import prevent_inlining
from ullage.operators.keyed import first_per_key, join_large
from ullage.operators.wide import LABELLED_COLUMNS

TIME_HEADER = "Time"

_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells, or return null if its quoting is malformed."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    padded = concat(line, lit(","))
    cells = transform(
        regexp_extract_all(padded, lit(f"({_CELL_PATTERN}),"), 1), unquote
    )
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(padded.rlike(rf"\A(?:(?:{_CELL_PATTERN}),)++\z"), cells)


def parse_frame_headers(lines: DataFrame) -> DataFrame:
    """Parse each frame's first line, returning its line number (`header_no`) and column `names`."""
    header_lines = first_per_key(lines, ["frame_id"], ["line_no"])
    names = split_cells(col("csv_line")).alias("names")
    return header_lines.select("frame_id", col("line_no").alias("header_no"), names)


def find_column_positions(headers: DataFrame) -> DataFrame:
    """Return the 0-based position of each signal's first column per frame and candidate `tank`.

    Every column is a candidate pump column. A name that starts with a signal label also counts as
    that signal for the tank named by the remainder.
    """
    labels = [
        struct(lit(column).alias("column"), lit(pattern.format("")).alias("label"))
        for column, pattern in LABELLED_COLUMNS.items()
    ]
    names = headers.select("frame_id", posexplode("names").alias("position", "name"))
    matches = names.select("*", inline(array(*labels))).where(
        startswith("name", "label")
    )
    tank = substr("name", length("label") + 1).alias("tank")
    positions = [
        F.min(when(col("column") == column, col("position"))).alias(column)
        for column in LABELLED_COLUMNS
    ]
    return matches.groupBy("frame_id", tank).agg(*positions)


def parse_lines(lines: DataFrame, headers: DataFrame, tanks: DataFrame) -> DataFrame:
    """Parse each data line into `cells`, `ts` and a rejection `reason` (null if valid).

    `tanks` holds rows from `find_column_positions`, which are collected per frame and joined to
    each line as `layout`.
    """
    layout = collect_list(struct("tank", *LABELLED_COLUMNS)).alias("layout")
    frames = join_large(
        headers, tanks.groupBy("frame_id").agg(layout), "frame_id", "left"
    ).select(
        *("frame_id", "header_no", "layout"),
        array_size("names").alias("width"),
        (array_position("names", TIME_HEADER) - 1).cast("int").alias("time_position"),
    )
    data_lines = join_large(lines, frames, "frame_id").where(
        col("line_no") > col("header_no")
    )
    raw_ts = get("cells", "time_position")
    reason = (
        when(isnull("width"), "broken_header")
        .when(isnull("cells"), "broken_quoting")
        .when(array_size("cells") != col("width"), "cell_count")
        .when(isnull("ts"), "no_time")
    )
    ts = when(
        raw_ts.rlike(_TIME_PATTERN), concat(raw_ts, lit("Z")).try_cast("timestamp")
    )
    cells_df = data_lines.withColumn(
        "cells", prevent_inlining(split_cells(col("csv_line")))
    )
    return cells_df.withColumn("ts", ts).withColumn("reason", reason)


def lines_to_readings(parsed_lines: DataFrame) -> DataFrame:
    """Unpivot each valid line into one row of string-typed readings per tank in its layout."""

    def build_reading(positions: Column) -> Column:
        cells = [
            get("cells", positions[column]).alias(column) for column in LABELLED_COLUMNS
        ]
        return struct(positions["tank"].alias("tank"), *cells)

    readings = when(isnull("reason"), transform("layout", build_reading))
    return parsed_lines.select("frame_id", "line_no", "ts", inline(readings))
