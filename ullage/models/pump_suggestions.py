"""Suggest extra pumps for level rises that the config does not explain.

Rises and pump runs are joined on their first and last slot, so each rise is matched only with
runs that could have caused it. In a large fleet, any single rise matches some pump by chance,
so a suggestion requires at least two matches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    struct,
    when,
    xxhash64,
)

from ullage.functions.times import HOUR, elapsed, period_number, period_start
from ullage.models.features import SLOT_DURATION, DAILY_SLOT_SERIES, build_daily_slots
from ullage.operators.events import prepare_daily_series
from ullage.operators.intervals import value_runs
from ullage.operators.keyed import join_large, join_lookup
from ullage.operators.master_data import pump_links
from ullage.operators.pumps import combine_pumps
from ullage.operators.series import Series, combine_terms, previous_non_null
from ullage.sources.tables import Tables
from ullage.storage.scratch import materialize

# Minimum rate and duration (in slots) for a level rise to count as a delivery.
MIN_POINTS_PER_HOUR = 3
MIN_SLOTS = 5
MIN_MATCHES = 2


def _find_episodes(slots: DataFrame, *aggregates: Column) -> DataFrame:
    """Find runs of at least `MIN_SLOTS` active slots, with their first and last slot numbers."""
    runs = value_runs(
        slots.dropna(subset="is_active"), DAILY_SLOT_SERIES, "is_active", *aggregates
    )
    bounds = [
        period_number(f"time_{bound}", SLOT_DURATION).alias(bound)
        for bound in ("first", "last")
    ]
    sustained_runs = runs.where(col("is_active") & (col("n_samples") >= MIN_SLOTS))
    return sustained_runs.withColumn("episode", struct(*bounds))


def find_pump_episodes(
    readings: DataFrame, daily_series: Series | None = None
) -> DataFrame:
    """Return the episodes during which each tank's own pump was running."""
    is_on = when(col("n_on") > 0, True).when(col("n_off") > 0, False)
    slots = build_daily_slots(readings, daily_series).withColumn("is_active", is_on)
    return _find_episodes(slots).select("tank", "episode")


def find_unexplained_rises(
    readings: DataFrame, daily_series: Series | None = None
) -> DataFrame:
    """Find sustained level rises during which the tank's own and extra pumps were mostly off.

    Expects the output of `combine_pumps`.
    """
    level = col("level_pct")
    ts = col("ts")

    def is_rising(prev_level: Column, prev_ts: Column) -> Column:
        return (level - prev_level) / elapsed(prev_ts, ts, HOUR) > MIN_POINTS_PER_HOUR

    levels = build_daily_slots(readings, daily_series).dropna(subset="level_pct")
    slots = DAILY_SLOT_SERIES.scan(
        levels,
        is_active=combine_terms(
            is_rising, previous_non_null(level), previous_non_null(ts)
        ),
    )
    episodes = _find_episodes(
        slots, (F.sum("n_off") > F.sum("n_on")).alias("is_unexplained")
    )
    return episodes.where("is_unexplained").select("tank", "episode")


def _generate_candidate_episodes(rises: DataFrame) -> DataFrame:
    """Generate candidate pump episodes for each `rise`, which may lag by one slot at either end."""
    first_slot = col("episode.first")
    last_slot = col("episode.last")
    candidates = [
        struct(
            (first_slot - start_lag).alias("first"), (last_slot - end_lag).alias("last")
        )
        for start_lag in (0, 1)
        for end_lag in (0, 1)
    ]
    return rises.select(
        "tank", first_slot.alias("rise"), explode(array(*candidates)).alias("episode")
    )


def suggest_extra_pumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each `pump_tank` whose pump matches two or more of a configured tank's rises.

    The rises may be any time apart, and every matching pump not already listed for the tank is
    returned. `n_lookalikes` counts the other suggested pumps that match exactly the same rises.
    Over a long history, some pairs match twice by chance; use `share_explained` to distinguish
    these false positives from real links.
    """
    tables = Tables(spark, data_dir)
    readings, series = prepare_daily_series(tables.readings, counted=True)
    pump_episodes = find_pump_episodes(readings, series).withColumnRenamed(
        "tank", "pump_tank"
    )
    rises = materialize(
        find_unexplained_rises(combine_pumps(readings, tables.config, series), series)
    )
    link_keys = ["tank", "pump_tank"]
    match_stats = (
        join_large(_generate_candidate_episodes(rises), pump_episodes, "episode")
        .where(col("tank") != col("pump_tank"))
        .groupBy(*link_keys)
        .agg(
            count("*").alias("n_matched"),
            F.max("rise").alias("latest_rise"),
            bit_xor(xxhash64("rise")).alias("rises"),
        )
        .where(col("n_matched") >= MIN_MATCHES)
    )
    suggestions = materialize(
        join_lookup(match_stats, pump_links(tables.config), link_keys, "left_anti")
    )
    lookalike_counts = suggestions.groupBy("tank", "rises").agg(
        (count("*") - 1).alias("n_lookalikes")
    )
    rise_counts = rises.groupBy("tank").agg(count("*").alias("n_unexplained"))
    return join_large(
        join_large(suggestions, lookalike_counts, ["tank", "rises"]),
        rise_counts,
        "tank",
    ).select(
        *(*link_keys, "n_matched", "n_unexplained"),
        (col("n_matched") / col("n_unexplained")).alias("share_explained"),
        "n_lookalikes",
        period_start("latest_rise", SLOT_DURATION).alias("last_matched_at"),
    )
