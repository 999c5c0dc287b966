"""Test that results and task sizes are unaffected when lookup sheets are too large to broadcast."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.building import parse_utc, column, registry_line, sample, write_tables
from tests.comparing import assert_matches_sql
from ullage.catalog import get_all_jobs
from ullage.functions.times import MINUTE
from ullage.operators import series as series_module
from ullage.operators.series import MAX_ROWS_SETTING, TASK_ROWS_SETTING, Series

EVENT_JOBS = [
    "phase_statistics",
    "largest_unloadings",
    "material_throughput_rollup",
    "shared_pump_overlaps",
    "export_report_csv",
    "peak_concurrent_unloadings",
    "tank_event_report",
    "unloading_rate_outliers",
    "weekly_tank_throughput",
    "unexplained_fills",
    "continuous_events",
    "delivery_intervals",
]
MAX_TASK_ROWS = 120


@pytest.fixture(autouse=True)
def no_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def get_operator_input_columns(df, *operators: str) -> list[set[str]]:
    """Return the column names of each input to the given operators in the physical plan."""
    input_columns = []
    nodes = [df._jdf.queryExecution().sparkPlan()]
    for node in nodes:
        children = [node.children().apply(n) for n in range(node.children().size())]
        nodes.extend(children)
        if node.nodeName() in operators:
            input_columns += [
                set(re.findall(r"(\w+)#", child.output().toString()))
                for child in children
            ]
    return input_columns


def get_join_input_columns(dfs, *operators: str) -> set[str]:
    """Return all input column names of the given join operators across the DataFrames."""
    return {
        name
        for df in dfs
        for side in get_operator_input_columns(df, *operators)
        for name in side
    }


@pytest.fixture
def arranged(monkeypatch):
    """Capture the input DataFrame of each `Series.arrange` shuffle."""
    captured_dfs = []
    original_arrange = Series.arrange

    def arrange_spy(series, df, **options):
        captured_dfs.append(df)
        return original_arrange(series, df, **options)

    monkeypatch.setattr(Series, "arrange", arrange_spy)
    return captured_dfs


@pytest.mark.parametrize("max_rows", [1000, 2])
def test_config_join_does_not_shuffle_readings(
    spark, configure, tmp_path, arranged, max_rows
):
    configure(MAX_ROWS_SETTING, max_rows)
    readings = [
        {
            "tank": tank,
            "ts": parse_utc(f"0{hour}:00"),
            "level_pct": hour,
            "pump": int(pump),
        }
        for tank, pumps in {"a": "00000", "b": "01100", "unlisted": "00110"}.items()
        for hour, pump in enumerate(pumps)
    ]
    config = [
        {"tank": "a", "extra_pumps": "unlisted"},
        {"tank": "b"},
        {"tank": "silent"},
    ]
    data_dir = write_tables(tmp_path, tank_readings=readings, tank_config=config)
    phases = get_all_jobs()["phase_statistics"](spark, data_dir)
    assert "level_pct" not in get_join_input_columns(
        arranged, "SortMergeJoin", "ShuffledHashJoin"
    )
    assert_matches_sql(phases, "phase_statistics", data_dir)


def test_factor_join_does_not_sort_events(spark, awkward_dir):
    totals = get_all_jobs()["material_throughput_rollup"](spark, awkward_dir)
    assert "factor" in get_join_input_columns([totals], "ShuffledHashJoin")
    assert "event_type" not in get_join_input_columns([totals], "SortMergeJoin")


def yard(data_dir, n_tanks: int, n_readings: int = 60) -> str:
    """Write tables for tanks that share the first tank's pump, which runs 30 minutes at a time."""
    timestamps = [parse_utc("00:00") + 10 * n * MINUTE for n in range(n_readings)]
    readings = [
        {
            "tank": f"t{tank}",
            "ts": ts,
            "level_pct": n % 100,
            "pump": 0 if tank else n // 4 % 2,
        }
        for tank in range(n_tanks)
        for n, ts in enumerate(timestamps)
    ]
    config = [{"tank": f"t{tank}", "extra_pumps": "t0"} for tank in range(n_tanks)]
    return write_tables(data_dir, tank_readings=readings, tank_config=config)


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_splitting_long_series_into_blocks_bounds_partition_size(
    spark, configure, monkeypatch
):
    configure(TASK_ROWS_SETTING, MAX_TASK_ROWS)
    configure(MAX_ROWS_SETTING, MAX_TASK_ROWS)
    partition_sizes = []
    original_materialize = series_module.materialize

    def materialize_spy(df):
        partition_sizes.append(get_max_partition_rows(df))
        return original_materialize(df)

    monkeypatch.setattr(series_module, "materialize", materialize_spy)
    n_rows = 4 * MAX_TASK_ROWS * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows).withColumn("tank", col("id") % 2)
    assert Series(["tank"], ["id"]).measured_on(df).arrange(df).count() == n_rows
    assert 0 < max(partition_sizes) <= 2 * MAX_TASK_ROWS


def test_extra_pump_join_bounds_partition_size_for_long_series(
    spark, configure, tmp_path, arranged
):
    configure(TASK_ROWS_SETTING, MAX_TASK_ROWS)
    configure(MAX_ROWS_SETTING, MAX_TASK_ROWS)
    data_dir = yard(
        tmp_path, 3, MAX_TASK_ROWS * max(2, spark.sparkContext.defaultParallelism // 2)
    )
    intervals = get_all_jobs()["delivery_intervals"](spark, data_dir)
    assert get_max_partition_rows(arranged[0]) <= 2 * MAX_TASK_ROWS
    assert_matches_sql(intervals, "delivery_intervals", data_dir)


@pytest.mark.parametrize("name", ["nightly_run_log"])
def test_nightly_config_join_does_not_shuffle_daily_readings(
    spark, tmp_path, arranged, name
):
    data_dir = write_tables(
        tmp_path,
        tag_samples=[sample("a.pump", "00:00", "0"), sample("b.pump", "00:00", "0")]
        + [sample("b.pump", "08:00", "1"), sample("b.pump", "09:00", "0")],
        tag_registry=map(registry_line, "ab"),
        tank_config=[{"tank": "a", "extra_pumps": "b"}],
    )
    get_all_jobs()[name](
        spark, data_dir, date(2024, 1, 8), date(2024, 1, 8), str(tmp_path)
    )
    assert "level_pct" not in get_join_input_columns(
        arranged[-1:], "SortMergeJoin", "ShuffledHashJoin"
    )
    report = spark.read.csv(str(tmp_path / "reports"), header=True)
    assert column(report, "Event Type", "Time (First)") == [
        "Discharge",
        "Unloading",
        "Discharge",
    ]
