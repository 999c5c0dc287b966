"""Helpers for building small input tables. All rows built by the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ullage.signals import SIGNAL_COLUMNS
from ullage.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
WIDE_VALUE_COLUMNS = [
    f"{signal}_{tank}"
    for tank in "abcd"
    for signal in (
        "level",
        "temperature",
        "density",
        "kilos",
        "gcas",
        "pump",
        "discharge",
    )
    if signal != "discharge" or tank in "ac"
]
_WIDE_SCHEMA = "line_no bigint, frame_id bigint, ts timestamp, " + ", ".join(
    f"{name} string" for name in WIDE_VALUE_COLUMNS
)
ARROW_SCHEMAS = {
    table: pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )
    for table, ddl in {**SCHEMAS, "wide_readings": _WIDE_SCHEMA}.items()
}


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp. Time-only values default to Sunday 2024-01-07."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-01-07 {text}"
    ).replace(tzinfo=UTC)


def append_rows(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table. Missing columns are null and missing ids auto-increment."""
    schema = ARROW_SCHEMAS[table]
    table_folder = Path(folder) / f"{table}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    existing_files = list(table_folder.iterdir())
    first_id = 1 + sum(pq.read_metadata(file).num_rows for file in existing_files)
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, first_id)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows_with_ids, schema),
        table_folder / f"{len(existing_files)}.parquet",
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to `folder` and return its path. Omitted tables are written empty."""
    for table in ARROW_SCHEMAS:
        append_rows(folder, table, tables.pop(table, []))
    assert not tables
    return str(folder)


def registry_line(tank: str, **cells) -> dict:
    """Build a registry row whose tag names default to `<tank>.<signal>`."""
    tags = {f"{signal}_tag": f"{tank}.{signal}" for signal in SIGNAL_COLUMNS}
    return {"tank": tank, **tags, **cells}


def sample(
    tag: str, time: str, value: str | None, quality: int | None = 3, **overrides
) -> dict:
    """Build a sample row whose `received_at` defaults to its event time."""
    measurement = {
        "tag": tag,
        "ts": parse_utc(time),
        "raw_value": value,
        "quality": quality,
    }
    return {**measurement, "received_at": parse_utc(time), **overrides}


def payload(*samples: Mapping) -> str:
    """Build a historian JSON response containing the given samples."""
    return json.dumps({"Data": [{"ErrorCode": 0, "Samples": samples}]})


def column(df, name: str, order: str = "ts") -> list:
    """Collect one column of a small DataFrame, sorted by the `order` column."""
    return df.toArrow().sort_by(order)[name].to_pylist()
