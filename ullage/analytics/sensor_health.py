"""Data quality checks for detecting faulty sensors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from ullage.functions.times import HOUR, MINUTE, elapsed, utc_date
from ullage.functions.values import exceeds, finite, is_bad_text
from ullage.operators import events
from ullage.operators.gaps import local_median
from ullage.operators.intervals import value_runs
from ullage.operators.keyed import join_lookup
from ullage.operators.master_data import filter_by_tags, get_tank_tags
from ullage.operators.pumps import combine_pumps
from ullage.operators.quality import prepare_clean_series, select_numeric_samples
from ullage.operators.series import (
    WindowTerm,
    combine_terms,
    next_non_null,
    previous_non_null,
    running_min,
)
from ullage.signals import BAD_QUALITY, DISCHARGE, GOOD_QUALITY, NUMERIC_COLUMNS
from ullage.sources.tables import Tables


def tag_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bad, late, duplicate and unparseable samples and the longest gap per tag and day.

    A sample is late if it arrived over an hour after it was measured, and a duplicate if the tag
    already has a sample in that second. Gaps are measured between good samples of the same day.
    """
    is_good = col("quality") == GOOD_QUALITY
    epoch_second = unix_seconds("ts")
    samples = Tables(spark, data_dir).samples.withColumn("data_date", utc_date("ts"))
    # collect_set is bounded at 86,400 values per tag and day, regardless of the sample rate.
    daily_stats = samples.groupBy("tag", "data_date").agg(
        count("*").alias("n_samples"),
        count_if(is_good).alias("n_good"),
        count_if(col("quality") == BAD_QUALITY).alias("n_bad"),
        count_if(is_good & is_bad_text("raw_value")).alias("n_bad_text"),
        (count("*") - array_size(collect_set(epoch_second))).alias("n_repeats"),
        count_if(elapsed("ts", "received_at", HOUR) > 1).alias("n_late"),
        sort_array(collect_set(when(is_good, epoch_second))).alias("heard"),
    )
    gaps = transform("heard", lambda second, i: second - get("heard", i - 1))
    longest_gap = when(col("n_good") > 1, coalesce(array_max(gaps), lit(0)))
    return daily_stats.withColumn("longest_gap_seconds", longest_gap).drop("heard")


def _gap_bounds(column: str) -> WindowTerm:
    """Return the timestamps of the previous and next non-null values where `column` is null."""
    measured_ts = when(col(column).isNotNull(), col("ts"))

    def build_bounds(prev_ts: Column, next_ts: Column) -> Column:
        return when(
            measured_ts.isNull(), struct(prev_ts.alias("since"), next_ts.alias("until"))
        )

    return combine_terms(
        build_bounds, previous_non_null(measured_ts), next_non_null(measured_ts)
    )


def reading_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measured readings and readings that need gap filling, per signal and day.

    A gap is bridged (interpolated) between two values, held (forward-filled) after the last value,
    and unfilled before the first.
    """
    readings, series = events.prepare_daily_series(Tables(spark, data_dir).readings)
    gap_terms = {
        signal: _gap_bounds(column) for signal, column in NUMERIC_COLUMNS.items()
    }

    def aggregate_coverage(signal: str) -> Column:
        gap = col(signal)
        prev_ts = gap["since"]
        next_ts = gap["until"]
        return struct(
            lit(signal).alias("signal"),
            count_if(gap.isNull()).alias("n_measured"),
            count_if(prev_ts.isNotNull() & next_ts.isNotNull()).alias("n_bridged"),
            count_if(prev_ts.isNotNull() & next_ts.isNull()).alias("n_held"),
            count_if(gap.isNotNull() & prev_ts.isNull()).alias("n_unfilled"),
            F.max(elapsed(prev_ts, next_ts, MINUTE)).alias("longest_bridge_minutes"),
        )

    daily_groups = series.scan(series.arrange(readings), **gap_terms).groupBy(
        *series.keys
    )
    coverage = daily_groups.agg(
        array(*map(aggregate_coverage, gap_terms)).alias("signals")
    )
    return coverage.select(*series.keys, inline("signals"))


def stuck_sensors(
    spark: SparkSession, data_dir: str, min_samples: int = 10, min_hours: float = 6
) -> DataFrame:
    """Find level, temperature and mass sensors that report a constant value for hours.

    A stuck sensor still reports good quality, so no other check catches it. Each row is one run of
    identical values that has at least `min_samples` samples and lasts at least `min_hours`.
    """
    tables = Tables(spark, data_dir)
    tags = get_tank_tags(tables.registry, "level", "temperature", "kilos")
    samples, series = prepare_clean_series(filter_by_tags(tables.samples, tags))
    runs = value_runs(select_numeric_samples(samples), series, "number")
    meets_min_hours = elapsed("time_first", "time_last", HOUR) >= min_hours
    stuck_runs = join_lookup(
        runs.where(meets_min_hours & (col("n_samples") >= min_samples)), tags, "tag"
    )
    return stuck_runs.select(
        "tank", "signal", "time_first", "time_last", "n_samples", "number"
    )


def level_spikes(
    spark: SparkSession, data_dir: str, neighbours: int = 3, min_jump: float = 10
) -> DataFrame:
    """Find level readings that deviate from the rolling median by more than `min_jump`.

    An event's quantity is derived from its maximum and minimum level, so a single spike can inflate
    it or cause the event to be dropped. Readings without a full window of neighbours, at either
    end of a series, are skipped.
    """
    readings = Tables(spark, data_dir).readings
    level = col("level_pct")
    levels = readings.select("reading_id", "tank", "ts", level).where(
        finite(level).isNotNull()
    )
    series = events.TANK_SERIES.measured_on(readings)
    with_median = local_median(series.arrange(levels), series, "level_pct", neighbours)
    deviation = F.abs(level - col("local_median"))
    return with_median.where(exceeds(deviation, min_jump)).select(
        *levels.columns, "local_median"
    )


def unexplained_fills(
    spark: SparkSession, data_dir: str, min_rise: float = 5
) -> DataFrame:
    """Find reported discharges where the level rose, suggesting an unlisted pump or faulty gauge.

    The report uses the level range regardless of direction, so it counts such a rise as
    consumption. `max_rise` is the largest increase over the running minimum, in percentage points.
    """
    tables = Tables(spark, data_dir)
    level = col("level_pct")
    readings, series = events.prepare_daily_series(tables.readings, counted=True)
    labelled = events.label_readings(
        combine_pumps(readings, tables.config, series), series
    )
    discharge_readings = labelled.where(col("event_type") == DISCHARGE)
    # Later events compare lower, which resets the running minimum per event without another sort.
    min_key = struct((-unix_micros("event_id")).alias("age"), level)
    with_running_min = series.scan(
        discharge_readings, lowest=running_min(when(level.isNotNull(), min_key))
    )
    row_no = when(level.isNotNull(), col("row_no"))
    phases = events.phase_stats(
        with_running_min,
        series,
        F.max(level - col("lowest.level_pct")).alias("max_rise"),
        (max_by(level, row_no) - min_by(level, row_no)).alias("net_change"),
    )
    rising_phases = events.filter_reportable_phases(phases).where(
        exceeds("max_rise", min_rise)
    )
    return rising_phases.select("tank", "event_id", "max_rise", "net_change")
