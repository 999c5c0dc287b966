"""Test the event report against hand-calculated results."""

import pytest

from tests.building import parse_utc, column, write_tables
from ullage.functions.times import MINUTE, SECOND
from ullage.operators.events import REPORT_COLUMNS, Plant
from ullage.plans.readings import (
    assign_pump_cycles,
    combine_extra_pumps,
    compute_level_rate_of_change,
)
from ullage.plans.report import continuous_events, phase_statistics, tank_event_report

LEVELS = [60, 58, None, 54, 55, 65, 75, 85, 84, 83, 82]
PUMPS = [0, 0, None, 0, 1, 1, None, 1, 0, 0, 0]


def readings(tank, pumps, levels=None, start="00:00", step=10 * MINUTE):
    """Build readings for a tank that holds 1000 kg per percentage point of level."""
    return [
        {
            "tank": tank,
            "ts": parse_utc(start) + index * step,
            "level_pct": level,
            "kilos": None if level is None else 1000 * level,
            "temperature": 20,
            "density": 0.8,
            "pump": pump,
        }
        for index, (pump, level) in enumerate(
            zip(pumps, levels or [50] * len(pumps), strict=True)
        )
    ]


def write_tables_with_config(data_dir, rows, **extra_tables):
    config = [{"tank": tank} for tank in dict.fromkeys(row["tank"] for row in rows)]
    return write_tables(
        data_dir, tank_readings=rows, tank_config=config, **extra_tables
    )


def test_reports_discharge_and_unloading_metrics(spark, tmp_path):
    rows = readings("plain", PUMPS, LEVELS) + readings("fixed", PUMPS, LEVELS)
    data_dir = write_tables_with_config(
        tmp_path, rows, quantity_factors=[{"tank": "fixed", "factor": 500}]
    )
    report = tank_event_report(spark, data_dir, plant=Plant("North", 7)).collect()
    events = {(event.tank, event.event_type): event for event in report}
    assert len(report) == len(events) == 4

    def get_metrics(tank, event_type):
        names = "level_mean quantity rate_approx rate_per_hour rate_per_minute railcars".split()
        return [events[tank, event_type][name] for name in names]

    assert get_metrics("plain", "Discharge") == pytest.approx(
        [57, 4.8, 0.2, 9.6, 0.16, 0]
    )
    assert get_metrics("plain", "Unloading") == pytest.approx(
        [70, 24, 1, 48, 0.8, 24 / 79]
    )
    assert get_metrics("fixed", "Discharge") == pytest.approx(
        [57, 3, 0.2, 9.6, 0.16, 0]
    )
    assert get_metrics("fixed", "Unloading") == pytest.approx(
        [70, 15, 1, 48, 0.8, 15 / 79]
    )
    unloading = events["plain", "Unloading"]
    assert (unloading.event_id, unloading.time_last) == tuple(
        parse_utc(time).astimezone().replace(tzinfo=None) for time in ("00:40", "01:10")
    )
    assert (unloading.duration_label, unloading.hours) == (" 30 minutes", 0.5)
    assert unloading.total_volume == 100
    assert (unloading.week, unloading.site, unloading.plant_code) == ("01", "North", 7)
    assert unloading.discharge_pump_pct is None


def test_min_event_duration_and_railcar_load_are_configurable(spark, tmp_path):
    data_dir = write_tables_with_config(tmp_path, readings("a", PUMPS, LEVELS))
    report = continuous_events(
        spark, data_dir, Plant(min_event_minutes=15, railcar_kg=48_000)
    )
    assert column(report, "minutes", "time_first") == [30, 30, 20]
    assert column(report, "railcars", "time_first") == pytest.approx([0, 0.5, 0])


def test_rate_of_change_is_interpolated_not_recomputed(spark, tmp_path):
    rates = compute_level_rate_of_change(
        spark, write_tables_with_config(tmp_path, readings("a", PUMPS, LEVELS))
    )
    assert column(rates, "roc") == [
        -200,
        -200,
        -100,
        0,
        100,
        1000,
        1000,
        1000,
        -100,
        -100,
        -100,
    ]


def test_phase_verdicts_at_duration_and_level_boundaries(spark, tmp_path):
    cases = {
        "one reading": ([50], 1201, "too_short"),
        "20 minutes": ([50, 40], 1200, "too_short"),
        "a second more": ([50, 40], 1201, "reported"),
        "full to empty": ([100, 0], 1201, "reported"),
        "no level": ([None, None], 1201, "reported"),
        "overfull": ([100.1, 40], 1201, "bad_level"),
        "negative": ([50, -0.1], 1201, "bad_level"),
    }
    rows = [
        row
        for tank, (levels, seconds, _) in cases.items()
        for row in readings(tank, [0] * len(levels), levels, step=seconds * SECOND)
    ]
    phases = phase_statistics(spark, write_tables_with_config(tmp_path, rows)).collect()
    expected = {tank: verdict for tank, (_, _, verdict) in cases.items()}
    assert {row.tank: row.verdict for row in phases} == expected


def test_new_cycle_starts_only_when_pump_state_increments_by_one(spark, tmp_path):
    rows = readings("a", [None, 1, 1, 0, 1]) + readings("b", [0, 2, 1, 2])
    cycles = assign_pump_cycles(spark, write_tables_with_config(tmp_path, rows))
    start_flags = column(cycles, "is_start", "reading_id")
    assert start_flags[:5] == [True, False, False, False, True]
    assert start_flags[5:] == [True, False, False, True]


def test_combines_extra_pump_states(spark, tmp_path):
    pump_states = {
        "sharing": [0, 0, 0, 1],
        "late": [None, 1, 1, 1],
        "indirect": [0, 0, 0, 0],
        "spot": [None, 1, 0, None],
        "garbled": [1, 1, 3e9, 1],
    }
    extra_pumps = {"sharing": "spot", "late": "nowhere", "indirect": "sharing, garbled"}
    data_dir = write_tables(
        tmp_path,
        tank_readings=[
            row
            for tank, states in pump_states.items()
            for row in readings(tank, states)
        ],
        tank_config=[
            {"tank": tank, "extra_pumps": pumps} for tank, pumps in extra_pumps.items()
        ],
    )
    combined = column(combine_extra_pumps(spark, data_dir), "pump", "reading_id")
    assert combined[0:4] == [1, 1, 0, 1]
    assert combined[4:8] == [0, 0, 0, 0]
    assert combined[8:] == [0, 0, 0, 1]


def test_midnight_splits_daily_events_but_not_continuous_events(spark, tmp_path):
    data_dir = write_tables_with_config(
        tmp_path, readings("a", [1] * 10, start="23:20")
    )
    assert column(tank_event_report(spark, data_dir), "minutes", "event_id") == [30, 50]
    assert column(continuous_events(spark, data_dir), "minutes", "event_id") == [90]


def test_tank_without_readings_is_recorded_and_report_is_empty(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", tank_config=[{"tank": "idle"}])
    report = tank_event_report(spark, data_dir, str(tmp_path))
    assert report.dtypes == list(REPORT_COLUMNS.items())
    assert report.isEmpty()
    missing_tanks_df = spark.read.parquet(str(tmp_path / "tanks_without_readings"))
    assert column(missing_tanks_df, "tank", "tank") == ["idle"]
