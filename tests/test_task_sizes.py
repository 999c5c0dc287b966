"""Tests that jobs avoid unnecessary shuffling and task size does not grow with tank count."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rand, spark_partition_id

from tests.building import parse_utc, column, sample, write_tables
from tests.comparing import assert_matches_sql
from ullage.catalog import get_all_jobs
from ullage.functions.times import DAY, MINUTE
from ullage.operators.series import MAX_ROWS_SETTING, Series
from ullage.storage.partitioned import PartitionedTable
from ullage.streaming.runner import Journal

READING_JOBS = [
    "score_event_anomalies",
    "combine_extra_pumps",
    "phase_statistics",
    "suggest_extra_pumps",
    "largest_unloadings",
    "material_throughput_rollup",
    "shared_pump_overlaps",
    "export_report_csv",
    "peak_concurrent_unloadings",
    "stream_tank_events",
    "tank_event_report",
    "unloading_rate_outliers",
    "weekly_tank_throughput",
    "unexplained_fills",
    "continuous_events",
    "delivery_intervals",
]
MAX_TASK_ROWS = 120


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the input row count of each series shuffle."""
    row_counts, original_arrange = [], Series.arrange

    def spy_arrange(series, df, **kwargs):
        row_counts.append(df.count())
        return original_arrange(series, df, **kwargs)

    monkeypatch.setattr(Series, "arrange", spy_arrange)
    return row_counts


@pytest.fixture
def largest_tasks(configure, monkeypatch):
    """Configure small tasks and capture the max partition row count of each keyed series shuffle."""
    configure("spark.ullage.rowsPerTask", MAX_TASK_ROWS)
    max_row_counts = []
    original_arrange = Series.arrange

    def spy_arrange(series, df, **kwargs):
        shuffled_df = original_arrange(series, df, **kwargs)
        if series.keys:
            partition_counts_df = shuffled_df.groupBy(spark_partition_id()).count()
            max_row_counts.append(
                partition_counts_df.agg(F.max("count")).first()[0] or 0
            )
        return shuffled_df

    monkeypatch.setattr(Series, "arrange", spy_arrange)
    return max_row_counts


def fleet(data_dir, n_tanks: int, n_extra_pumps: int = 1) -> str:
    """Write an hour of readings per tank on each of two days and return the data directory.

    Each tank's config lists the next `n_extra_pumps` tanks as extra pumps, wrapping around.
    """
    timestamps = [
        parse_utc("08:00") + day * DAY + 2 * n * MINUTE
        for day in range(2)
        for n in range(30)
    ]
    readings = [
        {"tank": f"t{tank}", "ts": ts, "level_pct": n, "pump": (n + tank) // 15 % 2}
        for tank in range(n_tanks)
        for n, ts in enumerate(timestamps)
    ]
    tank_ring = [f"t{tank % n_tanks}" for tank in range(n_tanks + n_extra_pumps)]
    config = [
        {
            "tank": tank_ring[n],
            "extra_pumps": ", ".join(tank_ring[n + 1 : n + 1 + n_extra_pumps]),
        }
        for n in range(n_tanks)
    ]
    return write_tables(data_dir, tank_readings=readings, tank_config=config)


@pytest.mark.parametrize("name", READING_JOBS)
def test_task_size_stays_bounded_with_many_tanks(spark, tmp_path, largest_tasks, name):
    get_all_jobs()[name](
        spark, fleet(tmp_path, max(64, 8 * spark.sparkContext.defaultParallelism))
    )
    # Hash partitioning keeps each series together, so partitions this small are uneven.
    assert 0 < max(largest_tasks) <= 6 * MAX_TASK_ROWS


@pytest.mark.parametrize("max_rows", [1000, 40])
def test_small_tasks_produce_same_events(spark, configure, tmp_path, max_rows):
    configure("spark.ullage.rowsPerTask", MAX_TASK_ROWS)
    configure(MAX_ROWS_SETTING, max_rows)
    data_dir = fleet(tmp_path, 3 * spark.sparkContext.defaultParallelism)
    assert_matches_sql(
        get_all_jobs()["continuous_events"](spark, data_dir),
        "continuous_events",
        data_dir,
    )


def test_task_size_stays_bounded_with_many_extra_pumps(spark, tmp_path, largest_tasks):
    data_dir = fleet(
        tmp_path, max(16, spark.sparkContext.defaultParallelism), n_extra_pumps=15
    )
    assert_matches_sql(
        get_all_jobs()["combine_extra_pumps"](spark, data_dir),
        "combine_extra_pumps",
        data_dir,
    )
    assert 0 < largest_tasks[0] <= 6 * MAX_TASK_ROWS


@pytest.mark.parametrize(("max_rows", "n_shuffles"), [(1000, 1), (2, 2)])
def test_hourly_stats_shuffle_once_unless_an_hour_exceeds_row_limit(
    spark, configure, tmp_path, monkeypatch, max_rows, n_shuffles
):
    configure(MAX_ROWS_SETTING, max_rows)
    plans = []
    original_overwrite = PartitionedTable.overwrite

    def spy_overwrite(table, df, values=()):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_overwrite(table, df, values)

    monkeypatch.setattr(PartitionedTable, "overwrite", spy_overwrite)
    samples = [sample("t", "08:00", value) for value in ("1", "1", "1.0", "4")]
    data_dir = write_tables(tmp_path, tag_samples=samples)
    stats_df = get_all_jobs()["stream_hourly_tag_stats"](spark, data_dir)
    assert stats_df.drop("hour_start").collect() == [("t", 3, 2.0, 1.0, 4.0)]
    assert plans[-1].count("Exchange") == n_shuffles


@pytest.mark.parametrize(("batch_id", "task_bytes"), [(0, None), (1, "32m")])
def test_large_batch_is_written_to_journal_in_small_tasks(
    spark, configure, tmp_path, batch_id, task_bytes
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if task_bytes:
        configure(conf_key, task_bytes)
    configure("spark.ullage.rowsPerTask", 5000)
    configure("spark.sql.files.maxPartitionBytes", "256k")
    data_date = lit(date(2024, 1, 7))
    batch_df = spark.range(0, 100_000, numPartitions=20).withColumns(
        {"tank": lit("a"), "level_pct": rand(1), "data_date": data_date}
    )
    schema = "id bigint, tank string, level_pct double"
    journal = Journal(spark, str(tmp_path / "journal"), schema, "tank")
    journal.append(batch_df, batch_id)
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("journal/*/*/*.parquet")
    ]
    assert max(rows_per_file) <= 10_000
    assert column(journal.read(["2024-01-07"]), "id", "id") == list(range(100_000))
    assert spark.conf.get(conf_key, None) == task_bytes
