"""Query the manually maintained master data sheets, ignoring null and duplicate tanks."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    replace,
    split,
    struct,
    when,
)

from ullage.operators.keyed import first_per_key, join_lookup, materialize_if_small
from ullage.operators.series import Series, position
from ullage.signals import SIGNAL_COLUMNS

_deduplicated_tanks_cache: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()


def deduplicate_tanks(sheet: DataFrame) -> DataFrame:
    """Deduplicate the registry or config, keeping the first line for each non-null tank.

    The result is cached per sheet because a job uses it in many steps.
    """
    if sheet not in _deduplicated_tanks_cache:
        non_null_tanks = sheet.where(col("tank").isNotNull())
        _deduplicated_tanks_cache[sheet] = materialize_if_small(
            non_null_tanks, lambda df: first_per_key(df, ["tank"], ["line_no"])
        )
    return _deduplicated_tanks_cache[sheet]


def find_ignored_lines(sheet: DataFrame) -> DataFrame:
    """Return lines dropped by `deduplicate_tanks`, with `reason` 'no_tank' or 'repeated_tank'."""
    reason = when(col("tank").isNull(), "no_tank").otherwise("repeated_tank")
    retained_lines = deduplicate_tanks(sheet).select("line_no")
    return sheet.join(retained_lines, "line_no", "left_anti").withColumn(
        "reason", reason
    )


def number_tanks(config: DataFrame) -> DataFrame:
    """Return the configured tanks with a 1-based `tank_position` in report order."""
    tanks = deduplicate_tanks(config)
    series = Series([], ["line_no"]).measured_on(config)
    numbered = series.scan(series.arrange(tanks), tank_position=position())
    return numbered.select(*tanks.columns, "tank_position")


def select_configured_tanks(df: DataFrame, config: DataFrame) -> DataFrame:
    """Keep the rows whose tank is in the config."""
    return join_lookup(df, config.select("tank"), "tank", "left_semi")


def unpivot_registry(registry: DataFrame) -> DataFrame:
    """Unpivot the registry to six rows per tank: `tank`, `line_no`, `signal` and nullable `tag`."""
    signal_tags = [
        struct(lit(signal).alias("signal"), col(f"{signal}_tag").alias("tag"))
        for signal in SIGNAL_COLUMNS
    ]
    return deduplicate_tanks(registry).select(
        "tank", "line_no", inline(array(*signal_tags))
    )


def get_tank_tags(registry: DataFrame, *signals: str) -> DataFrame:
    """Return `tank`, `signal` and non-null `tag` rows for the given signals (all by default)."""
    is_requested = col("signal").isin(*(signals or SIGNAL_COLUMNS))
    return (
        unpivot_registry(registry)
        .where(col("tag").isNotNull() & is_requested)
        .drop("line_no")
    )


def filter_by_tags(samples: DataFrame, tags: DataFrame) -> DataFrame:
    """Keep the samples whose tag is in the `tag` column of `tags`."""
    return join_lookup(samples, tags.select("tag"), "tag", "left_semi")


def to_historian_name(tag: Column | str) -> Column:
    """Convert a tag to its historian name by replacing the unsupported '#' with a '*' wildcard."""
    return replace(tag, lit("#"), lit("*"))


def split_extra_pumps(column: Column | str = "extra_pumps") -> Column:
    """Split a config value on ', ' into an array of names. Null becomes an empty array."""
    return coalesce(split(column, ", "), array().cast("array<string>"))


def pump_links(config: DataFrame) -> DataFrame:
    """Return the distinct (`tank`, `pump_tank`) pairs for each configured tank's extra pumps."""
    pump_tanks = array_distinct(split_extra_pumps())
    return deduplicate_tanks(config).select(
        "tank", explode(pump_tanks).alias("pump_tank")
    )
