"""Tank inventory and throughput analytics.

When `reports_dir` is set, jobs read published reports from it instead of recomputing the events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    max_by,
    min_by,
    struct,
    trim,
    when,
    year,
)

from ullage.functions.times import utc_date
from ullage.functions.values import finite, is_missing, sum_where
from ullage.operators.events import READING_ORDER, TANK_SERIES
from ullage.operators.intervals import join_as_of, value_runs
from ullage.operators.keyed import join_lookup
from ullage.operators.master_data import (
    select_configured_tanks,
    filter_by_tags,
    get_tank_tags,
)
from ullage.operators.quality import prepare_clean_series
from ullage.operators.series import previous_non_null
from ullage.plans.report import load_or_build_events
from ullage.signals import DISCHARGE, KG_PER_TONNE, UNLOADING
from ullage.sources.tables import Tables

UNKNOWN_MATERIAL = "unknown"


def _sum_tonnes_moved() -> tuple[Column, Column]:
    """Return aggregate expressions over events for tonnes delivered and tonnes discharged."""
    return (
        sum_where(col("event_type") == UNLOADING, "quantity").alias("tonnes_in"),
        sum_where(col("event_type") == DISCHARGE, "quantity").alias("tonnes_out"),
    )


def compute_daily_stock(readings: DataFrame) -> DataFrame:
    """Return the first and last measured tonnes and the last known material per tank and day."""

    def sort_key_if_not_null(value: Column) -> Column:
        return when(value.isNotNull(), struct(*READING_ORDER))

    tonnes = finite("kilos") / KG_PER_TONNE
    material = col("gcas")
    return readings.groupBy("tank", utc_date("ts").alias("data_date")).agg(
        min_by(tonnes, sort_key_if_not_null(tonnes)).alias("opening_tonnes"),
        max_by(tonnes, sort_key_if_not_null(tonnes)).alias("closing_tonnes"),
        max_by(material, sort_key_if_not_null(material)).alias("material"),
    )


def material_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily closing stock per material and count the tanks with no mass reading.

    Each tank contributes its last mass and material code of the day; values are not forward-filled
    across days. A nonzero `n_unmeasured` indicates that the total is understated.
    """
    stock = compute_daily_stock(Tables(spark, data_dir).readings).fillna(
        {"material": UNKNOWN_MATERIAL}
    )
    return stock.groupBy("data_date", "material").agg(
        count("*").alias("n_tanks"),
        count_if(col("closing_tonnes").isNull()).alias("n_unmeasured"),
        F.sum("closing_tonnes").alias("tonnes"),
    )


def daily_mass_balance(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Reconcile each tank's daily change in measured mass with the reported movements.

    `imbalance` is the tonnage not accounted for by the report. It can be caused by leaks,
    dropped events, or an incorrect factor or density.
    """
    tables = Tables(spark, data_dir)
    stock = select_configured_tanks(
        compute_daily_stock(tables.readings).drop("material"), tables.config
    )
    movements = (
        load_or_build_events(tables, reports_dir)
        .groupBy("tank", "data_date")
        .agg(*_sum_tonnes_moved())
    )
    stock_change = col("closing_tonnes") - col("opening_tonnes")
    return (
        stock.join(movements, ["tank", "data_date"], "left")
        .fillna(0.0, ["tonnes_in", "tonnes_out"])
        .withColumn("imbalance", stock_change - col("tonnes_in") + col("tonnes_out"))
    )


def weekly_tank_throughput(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Sum each tank's deliveries, railcar loads and consumption per report week.

    Weeks begin on Sunday and are split at year boundaries. `n_unmeasured` counts the events
    missing from the totals because their quantity is null.
    """
    events = load_or_build_events(Tables(spark, data_dir), reports_dir)
    is_unloading = col("event_type") == UNLOADING
    tonnes_in, tonnes_out = _sum_tonnes_moved()
    return events.groupBy("tank", year("data_date").alias("year"), "week").agg(
        count_if(is_unloading).alias("n_unloadings"),
        tonnes_in,
        sum_where(is_unloading, "railcars").alias("railcars"),
        sum_where(is_unloading, "hours").alias("unloading_hours"),
        count_if(~is_unloading).alias("n_discharges"),
        tonnes_out,
        count_if(col("quantity").isNull()).alias("n_unmeasured"),
    )


def attach_material(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the tank's last known `material` as of each event's start time."""
    material_codes = readings.select("tank", *READING_ORDER, "gcas").where(
        col("gcas").isNotNull()
    )
    matched = join_as_of(
        events.withColumn("ts", col("time_first")),
        material_codes,
        TANK_SERIES.measured_on(readings),
        material=previous_non_null(col("gcas")),
    )
    return matched.drop("ts").fillna({"material": UNKNOWN_MATERIAL})


def material_throughput_rollup(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Roll up tonnes delivered and discharged by material and day, by material, and overall.

    Tanks can change material, so each event is attributed to its tank's material at the start of
    the event. `grain` identifies the aggregation level: 'day', 'material' or 'total'.
    """
    tables = Tables(spark, data_dir)
    required_cols = ["tank", "data_date", "time_first", "event_type", "quantity"]
    grain = (
        when(grouping("material") == 1, "total")
        .when(grouping("data_date") == 1, "material")
        .otherwise("day")
    )
    totals = (
        attach_material(
            load_or_build_events(tables, reports_dir).select(*required_cols),
            tables.readings,
        )
        .rollup("material", "data_date")
        .agg(
            grain.alias("grain"),
            count("*").alias("n_events"),
            count_distinct("tank").alias("n_tanks"),
            *_sum_tonnes_moved(),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def material_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tank's material history as validity intervals (SCD Type 2).

    Consecutive samples with the same material code form one interval, valid until the next begins.
    The current interval has a null `valid_to`. `previous_material` helps identify changeovers that
    require cleaning.
    """
    tables = Tables(spark, data_dir)
    tags = get_tank_tags(tables.registry, "gcas")
    samples, series = prepare_clean_series(filter_by_tags(tables.samples, tags))
    material_codes = samples.where(~is_missing("raw_value")).withColumn(
        "material", trim("raw_value")
    )
    runs = value_runs(material_codes, series, "material")
    return join_lookup(runs, tags, "tag").select(
        "tank",
        col("time_first").alias("valid_from"),
        col("next_start").alias("valid_to"),
        "material",
        col("previous_value").alias("previous_material"),
        "n_samples",
    )
