"""Derive a single pump state per tank and use it to segment a series into cycles and phases."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from ullage.operators.gaps import backward_filled
from ullage.operators.keyed import (
    fits_broadcast,
    join_large,
    join_lookup,
    join_lookup_unsorted,
    materialize_if_small,
)
from ullage.operators.master_data import pump_links, deduplicate_tanks
from ullage.operators.quality import BAD_TEXT_COLUMNS
from ullage.operators.series import (
    Series,
    WindowTerm,
    any_in_series,
    combine_terms,
    latest,
    first_non_null,
    position,
    previous_non_null,
    running_count,
    get_rows_per_task,
    estimate_num_partitions,
)
from ullage.signals import DISCHARGE, UNLOADING
from ullage.storage.scratch import materialize

# State of a tank's extra pumps at the tank's current and previous timestamps.
_EXTRA_STATES = ("extra_now", "extra_before")


def _mark_unreadable_pumps(readings: DataFrame) -> DataFrame:
    """Mark unparseable pump values with infinity, a unique sentinel that cannot be cast to int."""
    if "bad_pump" not in readings.columns:
        return readings
    pump = when(col("bad_pump").isNotNull(), math.inf).otherwise(col("pump"))
    return readings.withColumn("pump", pump).drop(*BAD_TEXT_COLUMNS.values())


def _select_pump_signal(readings: DataFrame, series: Series) -> DataFrame:
    marked = _mark_unreadable_pumps(readings)
    return marked.select(
        *series.keys, *series.order, "pump", col("pump").alias("highest")
    )


def _is_non_integer_pump() -> Column:
    pump = col("pump")
    return pump.isNotNull() & pump.try_cast("int").isNull()


def _pump_as_int(pump: Column, is_valid: Column) -> Column:
    """Cast a pump value to int, defaulting to 0 (off) if it is null or invalid."""
    return coalesce(when(is_valid, pump.try_cast("int")), lit(0))


def shared_pump_value() -> Column:
    """Aggregate a tank's readings at one timestamp to the first pump value, for use by other tanks."""
    return min_by("pump", "reading_id").alias("pump")


def _pump_aggregates() -> list[Column]:
    """Return per-timestamp aggregates: the first `pump`, and `highest` to detect unparseable text."""
    return [shared_pump_value(), F.max("highest").alias("highest")]


def _get_active_states(pumps: DataFrame, series: Series, is_read: Column) -> DataFrame:
    """Forward-fill, then backfill arranged pumps; keep rows whose current or previous state is on."""
    has_invalid_pump = any_in_series(
        _is_non_integer_pump() | (col("highest") == math.inf)
    )
    df = series.scan(
        pumps,
        held=previous_non_null(col("pump")),
        coming=backward_filled("pump"),
        is_spoilt=has_invalid_pump,
    )
    current_state = _pump_as_int(coalesce("pump", "held", "coming"), ~col("is_spoilt"))
    previous_state = _pump_as_int(coalesce("held", "coming"), ~col("is_spoilt"))
    states = df.where(is_read).withColumns(
        {"extra_now": current_state, "extra_before": previous_state}
    )
    return states.where((col("extra_now") != 0) | (col("extra_before") != 0))


def _repartition_skewed_tanks(pumps: DataFrame, skewed_tanks: DataFrame) -> DataFrame:
    """Repartition skewed tanks' readings into sum(`n_parts`) partitions without shuffling the rest."""
    num_partitions = skewed_tanks.agg(F.sum("n_parts")).first()[0]
    if num_partitions is None:
        return pumps
    tanks = broadcast(skewed_tanks.select("tank"))
    repartitioned = pumps.join(tanks, "tank", "left_semi").repartition(
        num_partitions, "ts", "reading_id"
    )
    return pumps.join(tanks, "tank", "left_anti").unionByName(repartitioned)


def _fan_out_to_links(
    pumps: DataFrame, endpoints: DataFrame, series: Series
) -> tuple[DataFrame, int]:
    """Join each reading to every link of its tank; return the result and its estimated row count.

    A pump shared by many tanks has too few readings for adaptive query execution (AQE) to detect
    skew, but they fan out in the join. Its links are therefore salted into buckets of about one
    task's worth of rows. If the links can be broadcast, its readings are repartitioned instead.
    """
    if series.lengths is None:
        return join_lookup_unsorted(pumps, endpoints, "tank"), series.n_rows
    link_counts = endpoints.groupBy("tank").agg(count("*").alias("n_links"))
    lengths = series.lengths.groupBy("tank").agg(F.sum("length").alias("length"))
    sizes = join_large(lengths, link_counts, "tank", "left")
    n_rows = col("length") * col("n_links")
    stats = sizes.agg(F.max("length"), F.max(n_rows), F.sum(n_rows))
    max_length, max_joined_rows, total_rows = (n or 0 for n in stats.first())
    rows_per_task = get_rows_per_task(pumps.sparkSession)
    # If a tank is already skewed before the join, leave it for AQE to split.
    num_partitions = (
        estimate_num_partitions(pumps.sparkSession, max(total_rows, series.n_rows))
        if max_length <= rows_per_task
        else None
    )
    if max_joined_rows <= rows_per_task:
        return (
            join_lookup_unsorted(pumps, endpoints, "tank", tasks=num_partitions),
            total_rows,
        )
    required_parts = least(ceil(n_rows / rows_per_task), "n_links").alias("n_parts")
    skewed_tanks = materialize(
        sizes.select("tank", required_parts).where(col("n_parts") > 1)
    )
    if fits_broadcast(endpoints):
        return (
            _repartition_skewed_tanks(pumps, skewed_tanks).join(
                broadcast(endpoints), "tank"
            ),
            total_rows,
        )
    pumps, endpoints = (
        join_lookup_unsorted(side, skewed_tanks, "tank", "left")
        for side in (pumps, endpoints)
    )
    n_parts = coalesce("n_parts", lit(1))
    pumps = pumps.withColumn("part", explode(sequence(lit(0), n_parts - 1))).drop(
        "n_parts"
    )
    endpoints = endpoints.withColumn("part", pmod(xxhash64("link"), n_parts)).drop(
        "n_parts"
    )
    return (
        join_lookup_unsorted(
            pumps, endpoints, ["tank", "part"], tasks=num_partitions
        ).drop("part"),
        total_rows,
    )


def _states_by_own_times(
    readings: DataFrame, links: DataFrame, series: Series
) -> DataFrame:
    """Compute extra pump states as of each tank's own timestamps, with one series per link.

    This distributes a tank with many extra pumps across tasks. If series lengths are known, links
    to pumps without readings are dropped first. If any tank is skewed, readings are aggregated to
    one per timestamp before the fan-out.
    """
    pumps = _select_pump_signal(readings, series)
    if series.lengths is not None:
        known_tanks = series.lengths.select(col("tank").alias("pump_tank"))
        links = materialize_if_small(
            links,
            lambda all_links: join_lookup(
                known_tanks, all_links, "pump_tank"
            ).distinct(),
        )
    link = struct("tank", "pump_tank").alias("link")
    endpoints = links.select(
        link, posexplode(array("pump_tank", "tank")).alias("end", "tank")
    )
    if series.is_long is not None:
        linked_pumps = join_lookup_unsorted(
            pumps, endpoints.select("tank"), "tank", "left_semi"
        )
        first_reading_id = F.min("reading_id").alias("reading_id")
        pumps = linked_pumps.groupBy("ts", *series.keys).agg(
            first_reading_id, *_pump_aggregates()
        )
    joined, n_joined_rows = _fan_out_to_links(pumps, endpoints, series)
    link_readings = joined.drop("tank").select("*", "link.*")
    is_source = col("end") == 0
    source_pump = min_by("pump", when(is_source, col("reading_id")))
    is_read = F.max(~is_source)
    link_series = series.paired("tank", "pump_tank", ["ts"]).sized(n_joined_rows)
    pumps_by_ts = link_series.arrange_grouped(
        link_readings,
        when(is_read, source_pump).alias("pump"),
        F.max(when(is_source, col("highest"))).alias("highest"),
        is_read.alias("is_read"),
        small_groups=series.is_long is not None,
    )
    return series.spread(
        _get_active_states(pumps_by_ts, link_series, col("is_read")), "ts"
    )


def _states_by_shared_times(
    readings: DataFrame, links: DataFrame, series: Series
) -> DataFrame:
    """Compute extra pump states for shared timestamps: fill each pump once, join only active rows."""
    pump_tanks = links.select(col("pump_tank").alias("tank"))
    linked_readings = join_lookup_unsorted(readings, pump_tanks, "tank", "left_semi")
    series_by_ts = replace(series, order=["ts"])
    if series.unfold:
        pumps_by_ts = _select_pump_signal(series_by_ts.arrange(linked_readings), series)
    else:
        pumps_by_ts = series_by_ts.arrange_grouped(
            _select_pump_signal(linked_readings, series), *_pump_aggregates()
        )
    states = _get_active_states(pumps_by_ts, series_by_ts, lit(True))
    return join_lookup_unsorted(
        states.withColumnRenamed("tank", "pump_tank"), links, "pump_tank"
    )


def _mark_cycle_starts(df: DataFrame, pump: Column, previous_pump: Column) -> DataFrame:
    """Flag a cycle start on each series' first row and wherever the pump increases by exactly 1."""
    is_start = (col("row_no") == 1) | (pump - previous_pump).eqNullSafe(1)
    return df.withColumns({"pump": pump, "is_start": is_start})


def fill_own_pumps(readings: DataFrame, series: Series) -> DataFrame:
    """Arrange the readings, forward-fill `pump`, and add `row_no` and `is_start`."""
    df = series.scan(
        series.arrange(readings), row_no=position(), held=previous_non_null(col("pump"))
    )
    return _mark_cycle_starts(df, coalesce("pump", "held"), col("held")).drop("held")


def _with_config(
    readings: DataFrame, config: DataFrame, series: Series
) -> tuple[DataFrame, dict[str, WindowTerm]]:
    """Return rows and window terms that, once scanned, set `has_extra` for configured tanks only.

    If the config is too large to broadcast and the series keys are known, it is unioned in as one
    extra row per series. A join would shuffle and sort all readings again, in partitions sized by
    compressed bytes.
    """
    tanks = deduplicate_tanks(config).select(
        "tank", col("extra_pumps").isNotNull().alias("has_extra")
    )
    if fits_broadcast(tanks):
        return readings.join(broadcast(tanks), "tank"), {}
    known_series = readings if series.unfold else series.lengths
    if known_series is None:
        return join_lookup_unsorted(readings, tanks, "tank"), {}
    config_rows = join_large(known_series.select(*series.keys), tanks, "tank")
    has_extra = col("has_extra")
    has_extra_term = combine_terms(
        when, any_in_series(has_extra.isNotNull()), any_in_series(has_extra)
    )
    df = readings.select("tank", *readings.drop("tank").columns)
    return df.unionByName(config_rows, allowMissingColumns=True), {
        "has_extra": has_extra_term
    }


def combine_pumps(
    readings: DataFrame, config: DataFrame, series: Series, shared_times: bool = False
) -> DataFrame:
    """Like `fill_own_pumps`, for configured tanks, with `pump` covering all their unloading spots.

    If the config lists extra pumps, the state is the bitwise OR of the tank's own pump and the
    listed tanks' pumps. The listed tanks need not be configured. The tank's own pump is then used
    only if its first reading is non-null. A pump with unparseable text anywhere in its series is
    treated as off throughout.

    Set `shared_times` only if all tanks in a batch have the same timestamps, as on a time grid or
    in a wide DataFrame. This skips aligning readings across tanks. If timestamps are also unique
    per tank, the series may be `folded`.
    """
    if not series.unfold:
        readings = _mark_unreadable_pumps(readings)
    get_extra_states = _states_by_shared_times if shared_times else _states_by_own_times
    extra_states = (
        get_extra_states(readings, pump_links(config), series)
        .groupBy(*series.keys, "ts")
        .agg(*[bit_or(name).alias(name) for name in _EXTRA_STATES])
    )
    own_readings, config_terms = _with_config(
        readings.withColumn("is_reading", lit(True)), config, series
    )

    # Union the extra states in as separate rows, sorted before readings with the same timestamp.
    # A join would shuffle all readings again.
    is_reading = col("is_reading").isNotNull()
    state_terms = {
        "held": previous_non_null(col("pump")),
        "starts_known": first_non_null(when(is_reading, col("pump").isNotNull())),
        "is_spoilt": any_in_series(_is_non_integer_pump()),
        "ts_before": previous_non_null(when(is_reading, col("ts"))),
        "extra_ts": previous_non_null(when(~is_reading, col("ts"))),
        **{name: previous_non_null(col(name)) for name in _EXTRA_STATES},
    }
    df = _mark_unreadable_pumps(
        series.arrange(own_readings.unionByName(extra_states, allowMissingColumns=True))
    )
    df = series.scan(
        df, row_no=running_count(is_reading), **state_terms, **config_terms
    )
    df = df.where(is_reading & col("has_extra").isNotNull())

    def combine_state(own_pump: Column, extra_bits: Column) -> Column:
        own_bits = _pump_as_int(own_pump, col("starts_known") & ~col("is_spoilt"))
        combined_bits = own_bits.bitwiseOR(
            _pump_as_int(extra_bits, col("extra_ts") == col("ts"))
        )
        return when(col("has_extra"), combined_bits.cast("double")).otherwise(own_pump)

    extra_now, extra_before = map(col, _EXTRA_STATES)
    is_duplicate_ts = col("ts_before") == col("ts")
    current_state = combine_state(coalesce("pump", "held"), extra_now)
    previous_state = combine_state(
        col("held"), when(is_duplicate_ts, extra_now).otherwise(extra_before)
    )
    return _mark_cycle_starts(df, current_state, previous_state).drop(
        "is_reading", "has_extra", *state_terms
    )


def cycle_start() -> WindowTerm:
    """Return the latest `is_start` timestamp, shared by a filling and the discharge that follows."""
    return latest(when(col("is_start"), col("ts")))


def label_phases(df: DataFrame) -> DataFrame:
    """Add `event_type`: unloading if the pump is 1, discharge if it is 0, and null otherwise."""
    pump = col("pump")
    return df.withColumn(
        "event_type", when(pump == 1, UNLOADING).when(pump == 0, DISCHARGE)
    )
