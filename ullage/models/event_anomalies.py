"""Anomaly scoring and ranking of events against each tank's baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from ullage.operators import events
from ullage.operators.pumps import combine_pumps
from ullage.operators.series import Series, position
from ullage.signals import UNLOADING
from ullage.sources.tables import Tables
from ullage.storage.scratch import materialize

_EVENT_KEYS = ["tank", "event_id", "event_type"]
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the spread, on the log(1 + value) scale used to compare features.
_MIN_SPREAD = 0.15


def _clip_lower(lower_bound: float, value: Column) -> Column:
    """Clip `value` to a lower bound. Unlike `greatest`, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def _net_change(column: str) -> Column:
    order_key = when(col("kg_per_pct").isNotNull(), col("row_no"))
    return max_by(column, order_key) - min_by(column, order_key)


def compute_anomaly_features(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Return one row per reported event and feature (`symptom`). Higher `value` is more anomalous.

    - fast_draw: level points drawn per hour; a leak, or steady theft.
    - sudden_drop: the largest drop between two readings, in points; theft or a gauge spike.
    - slow_fill: minutes per point delivered; a diverted delivery or a failing pump.
    - wrong_way: points moved against the pump's direction; a faulty pump signal or gauge.
    - mass_mismatch: difference between the level and mass changes, in points; a faulty sensor.
    """
    daily_readings, series = events.prepare_daily_series(readings, counted=True)
    phases = events.phase_stats(
        events.label_readings(
            combine_pumps(daily_readings, config, series), series, with_roc=True
        ),
        series,
        _net_change("level_pct").alias("level_change"),
        _net_change("kilos").alias("mass_change"),
        (-F.min("roc") / 100).alias("largest_fall"),
    )
    is_unloading = col("event_type") == UNLOADING
    level_change = col("level_change")
    mass_change_pct = try_divide(100 * col("mass_change"), "tank_capacity")
    features = {
        "fast_draw": when(~is_unloading, try_divide(-level_change, "hours")),
        "sudden_drop": col("largest_fall"),
        "slow_fill": when(is_unloading, col("minutes") / _clip_lower(1, level_change)),
        "wrong_way": when(is_unloading, -level_change).otherwise(level_change),
        "mass_mismatch": F.abs(mass_change_pct - level_change),
    }
    feature_cols = [value.alias(name) for name, value in features.items()]
    unpivoted = events.filter_reportable_phases(phases).unpivot(
        _EVENT_KEYS, feature_cols, "symptom", "value"
    )
    return unpivoted.withColumn("value", _clip_lower(0, col("value")))


def _compute_baseline_stats(
    features: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the median and robust spread of log values per key, using a bounded-size sketch."""
    quartiles = percentile_approx(log1p("value"), [0.25, 0.5, 0.75])
    n = count("value")
    spread = greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(_MIN_SPREAD))
    baseline = struct(
        quartiles[1].alias("median"), spread.alias("spread"), n.alias("n")
    )
    return features.groupBy(*keys).agg(baseline.alias(output_col))


def score_event_anomalies(
    spark: SparkSession, data_dir: str, min_history: int = 8
) -> DataFrame:
    """Rank all reported events by the highest robust z-score among their features.

    Baselines are computed per tank and event type, falling back to the whole fleet for tanks with
    fewer than `min_history` such events. Events without level data get a null score and rank last.
    """
    tables = Tables(spark, data_dir)
    features = materialize(compute_anomaly_features(tables.readings, tables.config))
    baseline_keys = ["event_type", "symptom"]
    has_history = col("own.n") >= min_history
    baseline = when(has_history, col("own")).otherwise(col("fleet"))
    scored_feature = struct(
        ((log1p("value") - baseline["median"]) / baseline["spread"]).alias("score"),
        "symptom",
        "value",
        expm1(baseline["median"]).alias("usual_value"),
        when(has_history, "tank").otherwise("fleet").alias("compared_with"),
    )
    # The fleet baseline has one row per event type and feature, so it is always safe to broadcast.
    event_scores = materialize(
        features.join(
            _compute_baseline_stats(features, ["tank", *baseline_keys], "own"),
            ["tank", *baseline_keys],
        )
        .join(
            broadcast(_compute_baseline_stats(features, baseline_keys, "fleet")),
            baseline_keys,
        )
        .groupBy(*_EVENT_KEYS)
        .agg(F.max(when(col("value").isNotNull(), scored_feature)).alias("worst"))
        .select(*_EVENT_KEYS, "worst.*")
    )
    ranking = Series([], ["is_unscored", "negated", *_EVENT_KEYS]).measured_on(
        event_scores
    )
    keyed = event_scores.withColumns(
        {"is_unscored": col("score").isNull(), "negated": -col("score")}
    )
    return ranking.scan(ranking.arrange(keyed), rank=position()).select(
        "rank", *event_scores.columns
    )
