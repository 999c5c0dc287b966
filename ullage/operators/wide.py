"""Convert to and from wide format (one column group per tank). For import and export only."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

# Two column naming conventions, with {} as the placeholder for the tank ID.
SUFFIXED_COLUMNS = {
    "level_pct": "level_{}",
    "temperature": "temperature_{}",
    "density": "density_{}",
    "kilos": "kilos_{}",
    "gcas": "gcas_{}",
    "pump": "pump_{}",
    "discharge": "discharge_{}",
}
LABELLED_COLUMNS = {
    "level_pct": "Level {}",
    "temperature": "Temp. {}",
    "density": "Density {}",
    "kilos": "Kilos {}",
    "gcas": "GCAS {}",
    "pump": "{}",
    "discharge": "Discharge {}",
}


def parse_tank_ids(columns: Iterable[str]) -> list[str]:
    """Extract distinct tank IDs from labelled column names.

    A name without a prefix is the pump column of a tank or an unloading spot.
    """
    prefixes = [pattern.format("") for pattern in LABELLED_COLUMNS.values()]
    return list(
        dict.fromkeys(
            min(map(name.removeprefix, prefixes), key=len) for name in columns
        )
    )


def find_missing_columns(
    wide_df: DataFrame,
    tanks: Sequence[str],
    column_patterns: Mapping[str, str] = SUFFIXED_COLUMNS,
) -> list[tuple[str, str]]:
    """Return a (tank, column) pair for each missing required column. Only discharge is optional."""
    required = [
        pattern for column, pattern in column_patterns.items() if column != "discharge"
    ]
    expected = [(tank, pattern.format(tank)) for tank in tanks for pattern in required]
    return [(tank, name) for tank, name in expected if name not in wide_df.columns]


def unpivot_tanks(
    wide_df: DataFrame,
    tanks: Sequence[str],
    id_columns: Sequence[str],
    column_patterns: Mapping[str, str] = SUFFIXED_COLUMNS,
) -> DataFrame:
    """Unpivot to one row of string readings per input row and tank, even if all are null."""

    def get_string_column(name: str) -> Column:
        return (col(f"`{name}`") if name in wide_df.columns else lit(None)).cast(
            "string"
        )

    def build_tank_struct(tank: str) -> Column:
        fields = [
            get_string_column(pattern.format(tank)).alias(column)
            for column, pattern in column_patterns.items()
        ]
        return struct(lit(tank).alias("tank"), *fields)

    return wide_df.select(*id_columns, inline(array(*map(build_tank_struct, tanks))))


def pivot_tanks(
    readings: DataFrame,
    tanks: Sequence[str],
    keys: Sequence[str],
    column_patterns: Mapping[str, str] = SUFFIXED_COLUMNS,
) -> DataFrame:
    """Pivot to one wide row per key, using each tank's first reading for that key."""
    reading = struct("reading_id", *column_patterns)
    first_readings = [
        F.min(when(col("tank") == tank, reading)).alias(f"_tank_{index}")
        for index, tank in enumerate(tanks)
    ]
    wide_columns = [
        col(f"_tank_{index}.{column}").alias(pattern.format(tank))
        for index, tank in enumerate(tanks)
        for column, pattern in column_patterns.items()
    ]
    return readings.groupBy(*keys).agg(*first_readings).select(*keys, *wide_columns)
