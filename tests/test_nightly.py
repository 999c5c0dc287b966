"""Test the output written by the nightly, backfill and repair runs."""

import csv
from datetime import date

import pytest

from tests.building import (
    parse_utc,
    column,
    append_rows,
    registry_line,
    sample,
    write_tables,
)
from ullage.analytics.deliveries import largest_unloadings
from ullage.analytics.inventory import weekly_tank_throughput
from ullage.plans.report import export_report_csv
from ullage.plans.run_log import nightly_run_log
from ullage.sources.report_files import DASHBOARD_HEADERS

JAN_7, JAN_8, JAN_9 = (date(2024, 1, day) for day in (7, 8, 9))


@pytest.fixture
def data(tmp_path):
    """Write January 7 deliveries for two valid tanks and one with an injected non-numeric level."""
    tanks = ["b", "007", "faulty"]
    samples = [
        sample("faulty.level", "12:00", "No Signal"),
        sample("faulty.level", "12:05", "50"),
    ]
    for tank in tanks:
        samples += [
            sample(f"{tank}.level", "2024-01-01 00:00", "50"),
            sample(f"{tank}.pump", "2024-01-06 00:00", "0"),
            sample(f"{tank}.pump", "08:00", "1"),
            sample(f"{tank}.pump", "09:00", "0"),
        ]
    return write_tables(
        tmp_path / "data",
        tag_samples=samples,
        tag_registry=map(registry_line, tanks),
        tank_config=[{"tank": tank} for tank in [*tanks, "ghost"]],
    )


def get_report_folder(output_dir, run_date):
    return output_dir / "reports" / f"run_date={run_date}"


def published(output_dir, run_date) -> list[dict]:
    rows = []
    for part_path in sorted(get_report_folder(output_dir, run_date).glob("*.csv")):
        with part_path.open(newline="") as csv_file:
            reader = csv.DictReader(csv_file)
            assert reader.fieldnames == list(DASHBOARD_HEADERS.values())
            rows += reader
    return rows


def test_run_log_records_failure_and_upserts_by_run_date(spark, data, tmp_path):
    log_df = nightly_run_log(spark, data, JAN_7, JAN_8, str(tmp_path))
    assert sorted(log_df.collect()) == [
        (JAN_7, "partial", 4, 1, 3, 0, 0, 3, 12),
        (JAN_8, "partial", 4, 2, 2, 0, 2, 4, 12),
    ]
    append_rows(
        data,
        "tag_samples",
        [sample(f"{tank}.kilos", "03:00", "####") for tank in ("b", "007")],
    )
    log_df = nightly_run_log(spark, data, JAN_8, JAN_8, str(tmp_path))
    assert log_df.collect() == [(JAN_8, "failed", 4, 4, 0, 0, 0, 0, 10)]
    stored_log_df = spark.read.parquet(str(tmp_path / "run_log"))
    assert column(stored_log_df, "status", "run_date") == ["partial", "failed"]
    assert min(column(stored_log_df, "extraction_seconds", "run_date")) > 0
