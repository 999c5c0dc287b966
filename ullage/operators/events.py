"""Build the report of filling and draining events from numeric readings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from ullage.functions.times import duration_label, elapsed, sunday_week, utc_date
from ullage.functions.values import is_valid_level
from ullage.operators.gaps import interpolated, level_roc
from ullage.operators.keyed import join_lookup_unsorted
from ullage.operators.master_data import deduplicate_tanks
from ullage.operators.pumps import combine_pumps, cycle_start, label_phases
from ullage.operators.quality import mask_non_finite
from ullage.operators.series import Series, range_partition_and_sort
from ullage.signals import KG_PER_TONNE, MEASURES, UNLOADING

READING_ORDER = ("ts", "reading_id")
TANK_DAY_SERIES = Series(("tank", "data_date"), READING_ORDER)
TANK_SERIES = Series(("tank",), READING_ORDER)

# A phase must last longer than this to be reported.
MIN_EVENT_MINUTES = 20
# Mass of one railcar load.
RAILCAR_KG = 79_000

# Report schema: column names and types, in published order.
REPORT_COLUMNS = {
    "event_id": "timestamp",
    "duration_label": "string",
    "time_first": "timestamp",
    "time_last": "timestamp",
    "level_mean": "double",
    "level_min": "double",
    "level_max": "double",
    "temp_mean": "double",
    "temp_min": "double",
    "temp_max": "double",
    "seconds": "double",
    "total_volume": "double",
    "rate_approx": "double",
    "minutes": "double",
    "hours": "double",
    "quantity": "double",
    "rate_per_hour": "double",
    "rate_per_minute": "double",
    "event_type": "string",
    "tank": "string",
    "discharge_pump_pct": "double",
    "railcars": "double",
    "week": "string",
    "site": "string",
    "plant_code": "int",
}


@dataclass(frozen=True)
class Plant:
    """Per-plant report settings: site name, plant code, minimum event duration and railcar load."""

    site: str = "Lima"
    plant_code: int = 1702
    min_event_minutes: float = MIN_EVENT_MINUTES
    railcar_kg: float = RAILCAR_KG


def prepare_daily_series(
    readings: DataFrame, counted: bool = False
) -> tuple[DataFrame, Series]:
    """Mask non-finite values in stored readings and add `data_date`.

    Returns the readings and the tank-day series measured on them. With `counted`, the series also
    records which tanks have readings, for use by `combine_pumps`.
    """
    df = mask_non_finite(readings).withColumn("data_date", utc_date("ts"))
    return df, (
        TANK_DAY_SERIES.counted_on(df) if counted else TANK_DAY_SERIES.measured_on(df)
    )


def add_capacity_ratios(df: DataFrame) -> DataFrame:
    """Add `kg_per_pct` and `capacity`, the mass of a full tank; both are null at level 0."""
    kg_per_pct = try_divide("kilos", "level_pct")
    return df.withColumns({"kg_per_pct": kg_per_pct, "capacity": 100 * kg_per_pct})


def label_readings(
    readings: DataFrame, series: Series, with_roc: bool = False
) -> DataFrame:
    """Interpolate gaps in the output of `combine_pumps` and add cycle, phase and capacity columns.

    The level's rate of change, `roc`, is optional because it requires an extra pass and is not
    part of the report.
    """
    fill_terms = {column: interpolated(column) for column in MEASURES}
    if with_roc:
        readings = series.scan(readings, roc=level_roc())
        fill_terms["roc"] = interpolated("roc")
    return add_capacity_ratios(
        label_phases(series.scan(readings, event_id=cycle_start(), **fill_terms))
    )


def mean_min_max(column: str, prefix: str) -> list[Column]:
    """Return aggregate expressions named `<prefix>_mean`, `<prefix>_min` and `<prefix>_max`."""
    agg_funcs = {"mean": avg, "min": F.min, "max": F.max}
    return [
        agg_func(column).alias(f"{prefix}_{name}")
        for name, agg_func in agg_funcs.items()
    ]


def phase_stats(labelled: DataFrame, series: Series, *more: Column) -> DataFrame:
    """Aggregate labelled readings by series, cycle and phase, with masses in kilograms.

    `tank_capacity` is the mean over the whole series, including readings outside any phase.
    """
    stats = labelled.groupBy(*series.keys, "event_id", "event_type").agg(
        count("*").alias("n_readings"),
        F.min("ts").alias("time_first"),
        F.max("ts").alias("time_last"),
        *mean_min_max("level_pct", "level"),
        *mean_min_max("temperature", "temp"),
        avg("kg_per_pct").alias("kg_per_pct_mean"),
        avg("capacity").alias("capacity_mean"),
        count("capacity").alias("n_capacities"),
        avg("density").alias("density_mean"),
        avg("discharge").alias("discharge_mean"),
        *more,
    )
    weight = col("n_capacities")
    sums = {"_weighted": F.sum(weight * col("capacity_mean")), "_weight": F.sum(weight)}
    stats = series.with_totals(stats, **sums).withColumn(
        "tank_capacity", try_divide(*sums)
    )
    return add_event_duration(stats.drop(*sums).where(col("event_type").isNotNull()))


def add_event_duration(phases: DataFrame) -> DataFrame:
    """Add each phase's duration (first to last reading) as seconds, minutes, hours and a label."""
    seconds = elapsed("time_first", "time_last")
    return phases.withColumns(
        {
            "seconds": seconds,
            "minutes": seconds / 60,
            "hours": seconds / 3600,
            "duration_label": duration_label(seconds),
        }
    )


def verdict(min_minutes: float = MIN_EVENT_MINUTES) -> Column:
    """Classify a phase as 'too_short', 'bad_level' or 'reported'. Null levels count as valid."""
    in_range = is_valid_level("level_min") & is_valid_level("level_max")
    return (
        when(col("minutes") <= min_minutes, "too_short")
        .when(~in_range, "bad_level")
        .otherwise("reported")
    )


def filter_reportable_phases(
    phases: DataFrame, min_minutes: float = MIN_EVENT_MINUTES
) -> DataFrame:
    """Keep phases that last longer than `min_minutes` and have no out-of-range levels."""
    return phases.where(verdict(min_minutes) == "reported")


def add_event_quantities(
    phases: DataFrame, factors: DataFrame, railcar_kg: float = RAILCAR_KG
) -> DataFrame:
    """Add each phase's transferred quantity and rates in tonnes, and railcar loads for deliveries.

    The formulas match the dashboard's existing metrics, which is why a mass is multiplied by
    density and why a tank's fixed factor affects its quantity but not its rates.
    """
    level_range = col("level_max") - col("level_min")
    measured_kg = level_range * col("density_mean") * col("kg_per_pct_mean")
    quantity_kg = when(col("factor").isNull(), measured_kg).otherwise(
        level_range * col("factor")
    )
    metrics_kg = {
        "total_volume": col("capacity_mean"),
        "quantity": quantity_kg,
        "rate_approx": try_divide(level_range / 100 * col("tank_capacity"), "minutes"),
        "rate_per_hour": try_divide(measured_kg, "hours"),
        "rate_per_minute": try_divide(measured_kg, "minutes"),
    }
    metrics_tonnes = {name: value / KG_PER_TONNE for name, value in metrics_kg.items()}
    railcar_loads = when(col("event_type") == UNLOADING, quantity_kg / railcar_kg)
    return join_lookup_unsorted(phases, factors, "tank", "left").withColumns(
        {**metrics_tonnes, "railcars": coalesce(railcar_loads, lit(0.0))}
    )


def project_report(
    events: DataFrame, plant: Plant, leading_cols: Sequence[str] = ()
) -> DataFrame:
    """Add week and plant columns to the events and select the report columns in order."""
    enriched = events.withColumns(
        {
            "discharge_pump_pct": col("discharge_mean"),
            "week": sunday_week(utc_date("event_id")),
            "site": lit(plant.site),
            "plant_code": lit(plant.plant_code),
        }
    )
    return enriched.select(*leading_cols, *REPORT_COLUMNS)


def build_tank_events(
    readings: DataFrame,
    config: DataFrame,
    factors: DataFrame,
    series: Series,
    plant: Plant = Plant(),
    shared_times: bool = False,
) -> DataFrame:
    """Build the event report, with one row per configured tank, cycle and phase.

    Expects finite numeric readings. Each series is processed independently. Its keys are `tank`
    plus any batch keys, such as a day or frame; the batch keys become the report's leading
    columns. See `combine_pumps` for `shared_times`.
    """
    labelled = label_readings(
        combine_pumps(readings, config, series, shared_times), series
    )
    phases = filter_reportable_phases(
        phase_stats(labelled, series), plant.min_event_minutes
    )
    events = add_event_quantities(phases, factors, plant.railcar_kg)
    return project_report(events, plant, [key for key in series.keys if key != "tank"])


def sort_report(
    report: DataFrame, config: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Sort events for publishing by config tank order, event type (discharges first) and time.

    The report is counted and sampled before sorting, so it should already be materialized.
    """
    with_line_no = join_lookup_unsorted(
        report, deduplicate_tanks(config).select("tank", "line_no"), "tank"
    )
    sorted_report = range_partition_and_sort(
        with_line_no, report.count(), *per, "line_no", "event_type", "event_id"
    )
    return sorted_report.select(*report.columns)
