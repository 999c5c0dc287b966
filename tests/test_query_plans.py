"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when

from tests.building import parse_utc
from ullage.catalog import get_all_jobs
from ullage.operators.keyed import explode_range, join_lookup
from ullage.operators.master_data import get_tank_tags
from ullage.signals import SIGNAL_COLUMNS


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, configure, plant_dir):
    configure("spark.sql.maxMetadataStringLength", 1000)
    configure("spark.sql.debug.maxToStringFields", 1000)
    return lambda name, **kwargs: get_physical_plan(
        get_all_jobs()[name](spark, plant_dir, **kwargs)
    )


def test_gap_filling_shuffles_and_sorts_once(plan):
    plan_text = plan("fill_reading_gaps")
    assert (plan_text.count("Exchange"), plan_text.count("Sort ")) == (1, 1)


def test_report_uses_two_window_passes_without_recomputation(plan):
    windows = [
        line for line in plan("continuous_events").splitlines() if "Window [" in line
    ]
    reading_windows = [
        line for line in windows if "reading_id" in line and "pump_tank" not in line
    ]
    assert len(reading_windows) == 2
    assert sum(line.count("last(level_pct") for line in reading_windows) == 1


def test_tag_history_cleaning_reuses_window_shuffle_and_sort(plan):
    plan_text = plan("time_weighted_hourly")
    assert (plan_text.count("Exchange"), plan_text.count("Sort ")) == (1, 1)


def test_daily_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit.*Partial", plan("largest_unloadings"))


@pytest.mark.parametrize(
    "name",
    ["continuous_events", "shared_pump_overlaps", "suggest_extra_pumps"],
)
def test_jobs_use_equi_joins_without_broadcast_or_python_udfs(configure, plan, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|SinglePartition", plan(name)
    )


def test_lookup_join_splits_skewed_key_when_table_is_too_large_to_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 300_000, numPartitions=8).select("id", skewed_key)
    joined_df = (
        join_lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key", "id")
        .sum("count")
    )
    assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_long_range_is_exploded_across_partitions(spark):
    df = explode_range(spark.range(1), "n", lit(1), lit(100_000), spread=True)
    with_task_df = df.withColumn("task", spark_partition_id())
    total, n_tasks = with_task_df.agg(F.sum("n"), count_distinct("task")).first()
    assert total == 100_000 * 100_001 // 2
    assert n_tasks == min(10, spark.sparkContext.defaultParallelism)


def test_large_highly_compressed_registry_is_not_broadcast(spark, tmp_path):
    tag_columns = [
        lit(f"plant.yard.{signal}").alias(f"{signal}_tag") for signal in SIGNAL_COLUMNS
    ]
    samples_df = spark.range(10).select(col("id").cast("string").alias("tag"))

    def is_broadcast(n_tanks):
        lines_df = spark.range(n_tanks).toDF("line_no")
        lines_df = lines_df.select(
            "line_no", col("line_no").cast("string").alias("tank"), *tag_columns
        )
        lines_df.write.parquet(str(tmp_path / str(n_tanks)), compression="zstd")
        registry_df = spark.read.parquet(str(tmp_path / str(n_tanks)))
        return "Broadcast" in get_physical_plan(
            join_lookup(samples_df, get_tank_tags(registry_df), "tag")
        )

    assert is_broadcast(600) and not is_broadcast(600_000)


def test_report_scans_twice_after_counting_and_partitions_by_pump_link(plan):
    plan_text = plan("continuous_events")
    assert plan_text.count("tank_readings.parquet") == 2
    assert re.search(r"hashpartitioning\(tank#\d+, pump_tank#\d+, \d+\)", plan_text)
