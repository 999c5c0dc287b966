"""A map task buffers all its output for a wide shuffle, so its size must not grow with tank count."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.building import parse_utc, column, append_rows, write_tables
from tests.comparing import assert_same_rows
from ullage.catalog import get_all_jobs
from ullage.operators import events
from ullage.operators.series import MAX_ROWS_SETTING, TASK_ROWS_SETTING, Series
from ullage.sources.tables import Tables

N_READINGS = 120
MAX_TASK_ROWS = 5 * N_READINGS


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(TASK_ROWS_SETTING, MAX_TASK_ROWS)


@pytest.fixture
def sent(monkeypatch):
    """Capture the input DataFrame of each series shuffle: first by pump link, then by tank."""
    shuffle_inputs = []
    original_arrange = Series.arrange

    def spy_arrange(series, df, **kwargs):
        shuffle_inputs.append(df)
        return original_arrange(series, df, **kwargs)

    monkeypatch.setattr(Series, "arrange", spy_arrange)
    return shuffle_inputs


@pytest.fixture
def plant(spark, tmp_path):
    """Return a factory that writes four tasks' worth of readings per core, one file per tank.

    Its `extra_pumps` argument is a function that maps a tank index to that tank's pump list.
    """

    def write_plant_data(extra_pumps=lambda tank: None) -> str:
        tanks = range(20 * spark.sparkContext.defaultParallelism)
        for tank in tanks:
            readings = [
                {
                    "reading_id": tank * N_READINGS + n,
                    "tank": f"t{tank}",
                    "ts": parse_utc(f"{n // 6:02}:{n % 6}0"),
                    "level_pct": n * n % 97,
                    "pump": int((n + tank) % 20 < 6),
                }
                for n in range(N_READINGS)
            ]
            append_rows(tmp_path, "tank_readings", readings)
        config = [
            {"tank": f"t{tank}", "extra_pumps": extra_pumps(tank)} for tank in tanks
        ]
        append_rows(tmp_path, "tank_config", config)
        append_rows(tmp_path, "quantity_factors", [{"tank": "t1", "factor": 500.0}])
        return str(tmp_path)

    return write_plant_data


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_reading_in_small_partitions_preserves_rows_and_session(spark, plant):
    tables = Tables(spark, plant())
    original_conf = spark.conf.getAll
    readings_df = tables.readings
    assert get_max_partition_rows(readings_df) <= 2 * MAX_TASK_ROWS
    assert_same_rows(readings_df, tables.read("tank_readings"))
    assert readings_df.sparkSession is spark and spark.conf.getAll == original_conf
    plan = (
        readings_df.where("tank = 't1'")._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("FileScan") == 1 and "EqualTo(tank,t1)" in plan


@pytest.mark.parametrize("max_rows", [1000, 2])
def test_running_min_resets_per_discharge_without_extra_sort(
    spark, configure, tmp_path, monkeypatch, max_rows
):
    configure(MAX_ROWS_SETTING, max_rows)
    plans = []
    original_phase_stats = events.phase_stats

    def spy_phase_stats(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_phase_stats(df, *args)

    monkeypatch.setattr(events, "phase_stats", spy_phase_stats)
    levels = [9, 1, 8, 60, None, 50, 40, 46, 90, 80, 70]
    readings = [
        {
            "tank": "a",
            "ts": parse_utc(f"{hour:02}:00"),
            "level_pct": level,
            "pump": int(hour in (4, 9)),
        }
        for hour, level in enumerate([None, *levels])
    ]
    data_dir = write_tables(
        tmp_path, tank_readings=readings, tank_config=[{"tank": "a"}]
    )
    fills_df = get_all_jobs()["unexplained_fills"](spark, data_dir)
    sorts = [
        line
        for line in plans[0].splitlines()
        if "Sort [" in line and "reading_id" in line
    ]
    assert sorts and not any("event_id" in line for line in sorts)
    assert column(fills_df, "max_rise", "event_id") == [7, 6]
    assert column(fills_df, "net_change", "event_id") == [-1, -9]
