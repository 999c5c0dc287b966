"""Infer whether a tank's unload pump is running from its level and mass.

The model is a frequency table of pump on and off counts for each pattern of level and mass slopes.
It trains in one aggregation, and does not depend on how the data is partitioned.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
)

from ullage import defaults
from ullage.functions.times import HOUR, elapsed, floor_time, midnight
from ullage.models.features import (
    SLOPE_EPSILON,
    SLOT_DURATION,
    DAILY_SLOT_SERIES,
    build_daily_slots,
)
from ullage.operators.keyed import join_large
from ullage.operators.series import (
    WindowTerm,
    combine_terms,
    next_non_null,
    previous_non_null,
)
from ullage.signals import FULL_LEVEL
from ullage.sources.tables import Tables
from ullage.storage.scratch import materialize

# Bin edges in level points per hour. A slope's bin is the number of edges it exceeds.
SLOPE_BIN_EDGES = (-1.5, 1.5, 4, 100)
_UNKNOWN_BIN = -1
_BINNED_SLOPES = {
    f"{signal}_grade_{side}": f"{signal}_slopes.{side}"
    for signal in ("level", "mass")
    for side in ("into", "out_of")
}
_PATTERN_COLUMNS = list(_BINNED_SLOPES)


def _slopes(column: str) -> WindowTerm:
    """Return a slot's backward and forward slopes. For a null, both use the slope across the gap."""
    value = col(column)
    ts = col("ts")

    def compute_slopes(
        prev_ts: Column, prev_value: Column, next_ts: Column, next_value: Column
    ) -> Column:
        central = (next_value - prev_value) / elapsed(prev_ts, next_ts, HOUR)
        backward = coalesce((value - prev_value) / elapsed(prev_ts, ts, HOUR), central)
        forward = coalesce((next_value - value) / elapsed(ts, next_ts, HOUR), central)
        return struct(backward.alias("into"), forward.alias("out_of"))

    observed_ts = when(value.isNotNull(), ts)
    return combine_terms(
        compute_slopes,
        previous_non_null(observed_ts),
        previous_non_null(value),
        next_non_null(observed_ts),
        next_non_null(value),
    )


def _bin_slope(slope: Column) -> Column:
    bin_index = sum(
        (slope > edge + SLOPE_EPSILON).cast("int") for edge in SLOPE_BIN_EDGES
    )
    return coalesce(bin_index, lit(_UNKNOWN_BIN))


def compute_slope_patterns(readings: DataFrame) -> DataFrame:
    """Compute the binned slopes of each tank's slots, without using pump values or other days."""
    day_window = Window.partitionBy(*DAILY_SLOT_SERIES.keys)
    max_level = coalesce(F.max("level_pct").over(day_window), lit(FULL_LEVEL))
    # Scale mass to level points so that tanks of any size can share one model.
    scaled_mass = try_divide("kilos", F.max("kilos").over(day_window)) * max_level
    slots = build_daily_slots(readings).sortWithinPartitions(
        *DAILY_SLOT_SERIES.keys, *DAILY_SLOT_SERIES.order
    )
    slopes = {"level_slopes": _slopes("level_pct"), "mass_slopes": _slopes("mass")}
    slope_bins = {
        name: _bin_slope(col(slope)) for name, slope in _BINNED_SLOPES.items()
    }
    return DAILY_SLOT_SERIES.scan(
        slots.withColumn("mass", scaled_mass), **slopes
    ).withColumns(slope_bins)


def train_pump_model(readings: DataFrame) -> DataFrame:
    """Estimate `p_running` per observed pattern, balancing the classes as pumps are mostly off."""
    count_aggs = F.sum("n_on").alias("n_on"), F.sum("n_off").alias("n_off")
    counts = materialize(
        compute_slope_patterns(readings).groupBy(*_PATTERN_COLUMNS).agg(*count_aggs)
    )
    total_on, total_off = (total or 1 for total in counts.agg(*count_aggs).first())
    # Smooth with a pseudocount of one to avoid overconfidence on rare patterns.
    smoothing = 1 / (total_on + total_off)
    likelihood_on = col("n_on") / total_on + smoothing
    likelihood_off = col("n_off") / total_off + smoothing
    labelled = counts.where(col("n_on") + col("n_off") > 0)
    return labelled.select(
        *_PATTERN_COLUMNS,
        (likelihood_on / (likelihood_on + likelihood_off)).alias("p_running"),
    )


def predict_pump(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Score every reading. Unseen patterns fall back to their fraction of clearly rising slopes."""
    slope_bins = [col(name) for name in _PATTERN_COLUMNS]
    rising_fraction = sum(
        (slope_bin == len(SLOPE_BIN_EDGES) - 1).cast("int") for slope_bin in slope_bins
    ) / len(slope_bins)
    # Four slopes with six bins each give at most 1,296 patterns to broadcast.
    scored = compute_slope_patterns(readings).join(
        broadcast(model), _PATTERN_COLUMNS, "left"
    )
    slot_scores = scored.select(
        "tank",
        col("ts").alias("slot"),
        coalesce("p_running", rising_fraction).alias("p_running"),
    )
    predicted = (col("p_running") >= 0.5).cast("int").alias("predicted_pump")
    readings_with_slot = readings.withColumn("slot", floor_time("ts", SLOT_DURATION))
    joined = join_large(readings_with_slot, slot_scores, ["slot", "tank"])
    return joined.select("reading_id", "tank", "ts", "p_running", predicted)


def infer_pump_state(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.PREDICTION_DATE
) -> DataFrame:
    """Train on the days before the cutoff and predict the pump state for all remaining readings.

    A tank that loses its pump signal produces no events. `p_running` substitutes for that signal,
    based on level and mass changes around each reading. No pump values from the cutoff on are used.
    """
    readings = Tables(spark, data_dir).readings
    is_training = col("ts") < midnight(cutoff)
    return predict_pump(
        readings.where(~is_training), train_pump_model(readings.where(is_training))
    )
