"""Test jobs on small edge cases against hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.building import parse_utc, payload, registry_line, sample, write_tables
from ullage.catalog import get_all_jobs

JOBS = get_all_jobs()
JAN_7, JAN_8 = date(2024, 1, 7), date(2024, 1, 8)


def collect_normalized_rows(df) -> set[tuple]:
    """Collect rows with UTC timestamps and floats rounded to six decimals; fail on duplicates."""
    rows = [
        tuple(
            round(value, 6) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in df.toArrow().to_pylist()
    ]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_normalized_rows(
        JOBS[name](spark, write_tables(tmp_path, **tables))
    )


def make_reading(tank, time, level=None, **signals):
    return {"tank": tank, "ts": parse_utc(time), "level_pct": level, **signals}


def make_samples(tag, values: dict):
    return [sample(tag, time, value) for time, value in values.items()]


def test_daily_calibration(run):
    readings = [
        make_reading("a", "00:00", 10, kilos=1000, density=0.8),
        make_reading("a", "00:02"),
        make_reading("a", "00:10", 20, kilos=4000, density=1.0),
        make_reading("a", "23:59", 0, kilos=500),
        make_reading("a", "2024-01-08 00:00", 10, kilos=1000),
        make_reading("unconfigured", "00:00", 10, kilos=1000, density=1),
    ]
    assert run(
        "daily_calibration", tank_readings=readings, tank_config=[{"tank": "a"}] * 2
    ) == {("a", 2024, 1, 7, 155.555556, 100, 200, 15555.555556, 10_000, 20_000, 0.925)}


def test_calibration_drift(run):
    ratios = {1: 100, 2: 200, 8: 300, 9: 500}
    readings = [
        make_reading("a", f"2024-01-0{day} 12:00", 1, kilos=kilos, density=1)
        for day, kilos in ratios.items()
    ]
    tank_rows = [{"tank": "a", "factor": 250}]
    assert run(
        "calibration_drift",
        tank_readings=readings,
        tank_config=tank_rows,
        quantity_factors=tank_rows,
    ) == {
        ("a", date(2024, 1, 1), 100, 0, None, None, 0.4),
        ("a", date(2024, 1, 2), 200, 1, 100, 2, 0.8),
        ("a", date(2024, 1, 8), 300, 2, 150, 2, 1.2),
        ("a", date(2024, 1, 9), 500, 2, 250, 2, 2),
    }


def test_align_signals_by_time(run):
    samples = [
        sample("a.level", "00:00:00.1", "bad", quality=0),
        *make_samples("a.level", {"00:00:00.9": "second", "00:00:00.5": " 5 "}),
        *make_samples("a.pump", {"00:00:00.7": "1", "00:00:01": None}),
    ]
    registry = [
        registry_line("a"),
        {"tank": "b", "kilos_tag": "a.level"},
        registry_line("silent"),
    ]
    assert run("align_signals_by_time", tag_samples=samples, tag_registry=registry) == {
        ("a", parse_utc("00:00:00"), None, " 5 ", "1", None, None, None),
        ("a", parse_utc("00:00:01"), None, None, None, None, None, None),
        ("b", parse_utc("00:00:00"), None, None, None, None, " 5 ", None),
    }


def test_align_signals_by_position(run):
    def make_response(tag, *points):
        samples = [
            {
                "TimeStamp": parse_utc(time).isoformat(),
                "Value": value,
                "Quality": quality,
            }
            for time, value, quality in points
        ]
        request = {"tag": tag, "retrieval_mode": "LAB", "data_date": JAN_7}
        return {**request, "payload": payload(*samples)}

    responses = [
        make_response("a.temperature"),
        make_response(
            "a.level", ("00:00", "1", 3), ("00:02", "2", 0), ("00:04", "3", 1)
        ),
        make_response(
            "a.pump", *[(f"00:0{minute}", "0", 3) for minute in (0, 2, 4, 6)]
        ),
        make_response("a.kilos", ("00:00:00.9", "10", 3), ("00:03", "20", 3)),
    ]
    registry = [registry_line("a")]
    assert run(
        "align_signals_by_position", sample_payloads=responses, tag_registry=registry
    ) == {
        ("a", JAN_7, 0, parse_utc("00:00"), None, "1", "0", None, "10", None, False),
        ("a", JAN_7, 1, parse_utc("00:03"), None, None, "0", None, "20", None, True),
        ("a", JAN_7, 2, None, None, "3", "0", None, None, None, False),
    }


def test_load_tag_registry(run):
    registry = [
        {"level_tag": "x"},
        {"tank": " 007", "level_tag": "ä#1#"},
        registry_line(" 007"),
    ]
    untagged_signals = ("temperature", "pump", "density", "kilos", "gcas")
    assert run("load_tag_registry", tag_registry=registry) == {
        (" 007", "level", 2, "ä#1#", "ä*1*"),
        *((" 007", signal, 2, None, None) for signal in untagged_signals),
    }


def test_audit_master_data(run):
    observed_tags = [
        "a.temperature",
        "a.level",
        "a.pump",
        "a.density",
        "a.kilos",
        "A.GCAS",
    ]
    assert run(
        "audit_master_data",
        tag_registry=[
            registry_line("a"),
            {"tank": "a"},
            {"tank": "b", "level_tag": "a.level"},
        ],
        tank_config=[
            {"tank": "a", "extra_pumps": "b, a,b"},
            {"tank": "c"},
            {"tank": "c", "extra_pumps": "ignored"},
        ],
        quantity_factors=[{"tank": "a", "factor": 1}, {"tank": "b", "factor": 1}],
        tag_samples=[sample(tag, "00:00", None, quality=0) for tag in observed_tags],
    ) == {
        ("repeated_in_registry", "a"),
        ("repeated_in_config", "c"),
        ("not_registered", "c"),
        ("not_configured", "b"),
        ("unused_factor", "b"),
        ("missing_tag", "b"),
        ("unknown_pump", "a,b"),
        ("shared_tag", "a.level"),
        ("silent_tag", "a.gcas"),
        ("unregistered_tag", "A.GCAS"),
    }


def test_extra_pump_usage(run):
    tank_a_readings = [
        make_reading("a", time)
        for time in ("00:00", "00:02", "00:02", "00:04", "00:06")
    ]
    pump_states = [
        ("00:00", 0),
        ("00:00", 1),
        ("00:02", 1),
        ("00:04", math.nan),
        ("00:07", 1),
    ]
    readings = [
        *tank_a_readings,
        *(make_reading("spot", time, pump=pump) for time, pump in pump_states),
    ]
    config = [
        {"tank": "a", "extra_pumps": "spot, typo"},
        {"tank": "idle", "extra_pumps": "spot"},
    ]
    assert run("extra_pump_usage", tank_readings=readings, tank_config=config) == {
        ("a", "spot", 5, 3, 2, parse_utc("00:02")),
        ("a", "typo", 5, 0, 0, None),
        ("idle", "spot", 0, 0, 0, None),
    }


def test_approx_chatty_tags(run):
    tags = ["flood"] * 296 + ["one percent"] * 3 + ["quiet"]
    samples = [
        *(sample(tag, "12:00", None) for tag in tags),
        sample("quiet", "2024-01-08", None),
    ]
    assert run("approx_chatty_tags", tag_samples=samples) == {
        (JAN_7, "flood", 296, 300),
        (JAN_7, "one percent", 3, 300),
        (JAN_8, "quiet", 1, 1),
    }


def test_raw_capacity_ratios(run):
    levels = make_samples(
        "a.level", {"2024-01-06 23:59:00.9": "50", "00:00": "off", "00:05:00.9": "0"}
    )
    masses = make_samples(
        "a.kilos", {"00:01:00.9": "1000", "00:01:01": "2000", "00:05:00.1": "30"}
    )
    registry = [registry_line("a")]
    assert run(
        "raw_capacity_ratios", tag_samples=levels + masses, tag_registry=registry
    ) == {
        ("a", parse_utc("00:01:00"), 1000, parse_utc("2024-01-06 23:59"), 50, 20, 2000),
        ("a", parse_utc("00:01:01"), 2000, None, None, None, None),
        ("a", parse_utc("00:05:00"), 30, parse_utc("00:05:00"), 0, None, None),
    }


def test_robust_tank_capacity(run):
    # Boundary case: one of tank b's ten values is exactly three standard deviations from the mean.
    masses = {"a": [1000] * 20 + [2000, 100_000], "b": [1000] * 9 + [2000]}
    readings = [
        make_reading(tank, "00:00", 100, kilos=mass)
        for tank in masses
        for mass in masses[tank]
    ]
    readings.append(make_reading("a", "00:00", 0, kilos=5))
    assert run("robust_tank_capacity", tank_readings=readings) == {
        ("a", 22, 5545.454545, 20, 1000, 2),
        ("b", 10, 1100, 10, 1100, 0),
    }


def test_time_weighted_hourly(run):
    values = {
        "00:30": "10",
        "00:30:00.5": "99",
        "00:40": "off",
        "00:50": "40",
        "02:00": "-7",
    }
    assert run("time_weighted_hourly", tag_samples=make_samples("t", values)) == {
        ("t", parse_utc("00:00"), 1800, 20, 10, 40),
        ("t", parse_utc("01:00"), 3600, 40, 40, 40),
    }


def test_pump_duty_daily(run):
    pump_states = {"20:00": "1", "21:00": "2", "21:30": "1", "22:00": "0"}
    pump_states |= {"2024-01-08 00:00": "1.0", "2024-01-08 00:10": "0"}
    samples = make_samples("a.pump", pump_states)
    registry = [registry_line("a")]
    assert run("pump_duty_daily", tag_samples=samples, tag_registry=registry) == {
        ("a", JAN_7, 5400, 7200, 1800, 0),
        ("a", JAN_8, 600, 0, 0, 1),
    }


def test_material_stock_daily(run):
    readings = [
        make_reading("a", "01:00", kilos=9000, gcas="old"),
        make_reading("a", "01:00", kilos=2000, gcas="m"),
        make_reading("a", "02:00", kilos=math.inf),
        make_reading("b", "01:00", kilos=500, gcas="m"),
        make_reading("c", "01:00", gcas="m"),
        make_reading("a", "2024-01-08 00:00"),
    ]
    assert run("material_stock_daily", tank_readings=readings) == {
        (JAN_7, "m", 3, 1, 2.5),
        (JAN_8, "unknown", 1, 1, None),
    }


def test_material_history(run):
    codes = {
        "01:00:00.5": "07",
        "02:00": "nan",
        "03:00": " 07 ",
        "04:00": "7",
        "05:00": "07",
    }
    samples = make_samples("a.gcas", codes)
    registry = [registry_line("a")]
    assert run("material_history", tag_samples=samples, tag_registry=registry) == {
        ("a", parse_utc("01:00"), parse_utc("04:00"), "07", None, 2),
        ("a", parse_utc("04:00"), parse_utc("05:00"), "7", "07", 1),
        ("a", parse_utc("05:00"), None, "07", "7", 1),
    }


def test_tag_health_daily(run):
    samples = [
        sample("t", "00:00:00.1", "1", received_at=parse_utc("01:00:00.1")),
        sample("t", "00:00:00.9", "41,7", received_at=parse_utc("01:00:01")),
        sample("t", "00:05", "off", quality=0),
        sample("t", "00:07", "off", quality=None),
        sample("t", "00:10", " NaN "),
        sample("t", "2024-01-08 00:00", "1"),
    ]
    assert run("tag_health_daily", tag_samples=samples) == {
        ("t", JAN_7, 5, 3, 1, 1, 1, 1, 600),
        ("t", JAN_8, 1, 1, 0, 0, 0, 0, None),
    }


def test_reading_coverage_daily(run):
    levels = {0: None, 2: 5, 4: math.nan, 6: None, 11: 6, 12: None}
    readings = [
        make_reading("a", f"00:{minute:02}", level, pump=0)
        for minute, level in levels.items()
    ]
    missing_signals = ("temperature", "density", "kilos", "discharge")
    assert run("reading_coverage_daily", tank_readings=readings) == {
        ("a", JAN_7, "level", 2, 2, 1, 1, 9),
        ("a", JAN_7, "pump", 6, 0, 0, 0, None),
        *(("a", JAN_7, signal, 0, 0, 0, 6, None) for signal in missing_signals),
    }


def test_stuck_sensors(run):
    def make_constant_samples(signal, count, end_time):
        initial_values = {f"00:0{minute}": "5" for minute in range(count - 1)}
        return make_samples(
            f"a.{signal}", initial_values | {"03:00": "off", end_time: "5.0"}
        )

    stuck = make_constant_samples("level", 10, "06:00")
    below_threshold = make_constant_samples(
        "kilos", 9, "06:00"
    ) + make_constant_samples("temperature", 10, "05:59:59")
    samples = stuck + below_threshold + make_constant_samples("density", 10, "06:00")
    assert run(
        "stuck_sensors", tag_samples=samples, tag_registry=[registry_line("a")]
    ) == {("a", "level", parse_utc("00:00"), parse_utc("06:00"), 10, 5)}


def test_level_spikes(run):
    levels = [99, 50, 50, 50, 60, 50, 50, None, 39.9, 50, 50, 50, 99, 50, 50]
    readings = [
        make_reading("a", f"00:{minute:02}", level)
        for minute, level in enumerate(levels)
    ]
    assert run("level_spikes", tank_readings=readings) == {
        (9, "a", parse_utc("00:08"), 39.9, 50)
    }


def test_fit_mass_level_line(run):
    valid_readings = [
        make_reading("a", "00:00", level, kilos=900 * level + 200 + error, gcas="m")
        for level in (10, 50, 100)
        for error in (-3, 3) * 5
    ]
    out_of_range = [
        make_reading("a", "00:00", level, kilos=1, gcas="m") for level in (0, 100.5)
    ]
    below_min_count = [row | {"gcas": "other"} for row in valid_readings[1:]]
    readings = valid_readings + out_of_range + below_min_count
    factors = [{"tank": "a", "factor": 880}]
    assert run(
        "fit_mass_level_line", tank_readings=readings, quantity_factors=factors
    ) == {("a", "m", 30, 900, 200, 3, 880)}


def test_fit_density_temperature(run):
    varying_temperature = [
        make_reading(
            tank,
            "00:00",
            temperature=degrees,
            density=1 - degrees / 500 + error,
            gcas="m",
        )
        for degrees in (0, 10, 50) * 5
        for tank, error in (("a", -0.01), ("b", 0.01))
    ]
    constant_temperature = [
        row | {"gcas": "other", "temperature": 20} for row in varying_temperature
    ]
    assert run(
        "fit_density_temperature",
        tank_readings=varying_temperature + constant_temperature,
    ) == {("m", 30, 2, -0.002, 0.96, 0.01)}


def test_forecast_run_out(run):
    readings = [
        make_reading(
            f"every {step}", f"{minute // 60:02}:{minute % 60:02}", 60 - minute / 60
        )
        for step in (2, 30, 60)
        for minute in range(0, 601, step)
    ]
    hourly_levels = {
        "low": [8, 8, 8, 8],
        "idle": [30, 30, 30, 30],
        "refilled": [22, 20, 52, 50],
    }
    for tank, levels in hourly_levels.items():
        readings += [
            make_reading(tank, f"{hour:02}:00", level)
            for hour, level in enumerate(levels, 7)
        ]
    assert run("forecast_run_out", tank_readings=readings) == {
        *((f"every {step}", parse_utc("10:00"), 50, 1, 40) for step in (2, 30, 60)),
        ("low", parse_utc("10:00"), 8, 0, 0),
        ("idle", parse_utc("10:00"), 30, 0, None),
        ("refilled", parse_utc("10:00"), 50, 2, 20),
    }


# (level, pump state) by tank and time. One percentage point of level equals one tonne.
EVENT_DAY_READINGS = {
    "a": {
        **{"00:00": (10, 1), "00:30": (40, 1), "00:40": (40, 0), "01:20": (30, 0)},
        **{"01:30": (30, 1), "02:00": (36, 1), "02:10": (36, 0)},
        **{"02:30": (36, 1), "03:00": (45, 1), "03:10": (45, 0)},
        **{"03:45": (45, 1), "04:15": (57, 1), "04:20": (57, 0)},
        **{"05:00": (58, 1), "05:30": (73, 1)},
    },
    "b": {
        **{"00:00": (50, 0), "00:30": (53, 0)},
        **{"00:40": (53, 0), "01:00": (50, 0), "01:10": (56, 0), "01:20": (55, 0)},
    },
    "c": {"00:30": (20, 1), "01:00": (22, 1)},
    "d": {"00:00": (10, 0), "00:30": (15, 0)},
}
MATERIAL_CODES = {("a", "00:00"): "m1", ("b", "00:40"): "m2", ("c", "00:30"): "m1"}


@pytest.fixture(scope="module")
def events_dir(tmp_path_factory):
    readings = [
        make_reading(tank, time, level, kilos=1000 * level, density=1, pump=pump)
        | {"gcas": MATERIAL_CODES.get((tank, time))}
        for tank, readings_by_time in EVENT_DAY_READINGS.items()
        for time, (level, pump) in readings_by_time.items()
    ]
    config = [
        {"tank": tank, "extra_pumps": "a" if tank in "bc" else None} for tank in "abcd"
    ]
    return write_tables(
        tmp_path_factory.mktemp("day"), tank_readings=readings, tank_config=config
    )


@pytest.fixture(scope="module")
def from_report(spark, events_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("published")
    JOBS["export_report_csv"](spark, events_dir, str(output_dir))
    return lambda name: collect_normalized_rows(
        JOBS[name](spark, events_dir, reports_dir=f"{output_dir}/reports")
    )


def test_delivery_intervals(spark, events_dir):
    assert collect_normalized_rows(JOBS["delivery_intervals"](spark, events_dir)) == {
        ("a", parse_utc("00:00"), 30, None, None, None),
        ("a", parse_utc("01:30"), 6, 1, 10, 3),
        ("a", parse_utc("02:30"), 9, 0.5, 0, None),
        ("a", parse_utc("03:45"), 12, 0.75, 0, None),
        ("a", parse_utc("05:00"), 15, 0.75, -1, None),
        ("b", parse_utc("00:00"), 3, None, None, None),
        ("c", parse_utc("00:30"), 2, None, None, None),
    }


def test_unexplained_fills(spark, events_dir):
    assert collect_normalized_rows(JOBS["unexplained_fills"](spark, events_dir)) == {
        ("b", parse_utc("00:00"), 6, 2)
    }


def test_peak_concurrent_unloadings(from_report):
    assert from_report("peak_concurrent_unloadings") == {
        (parse_utc("00:00"), 3, 90, 2, parse_utc("00:00")),
        (parse_utc("01:00"), 1, 30, 1, parse_utc("01:30")),
        (parse_utc("02:00"), 1, 30, 1, parse_utc("02:30")),
        (parse_utc("03:00"), 1, 15, 1, parse_utc("03:45")),
        (parse_utc("04:00"), 1, 15, 1, parse_utc("04:00")),
        (parse_utc("05:00"), 1, 30, 1, parse_utc("05:00")),
    }


def test_shared_pump_overlaps(from_report):
    assert from_report("shared_pump_overlaps") == {
        ("b", parse_utc("00:00"), "a", parse_utc("00:00"), 30, 3, 30)
    }


def test_unloading_rate_outliers(from_report):
    assert from_report("unloading_rate_outliers") == {
        ("a", parse_utc("00:00"), 1.0, 0.4, 0.1, 6),
        ("a", parse_utc("01:30"), 0.2, 0.4, 0.1, -2),
        ("a", parse_utc("02:30"), 0.3, 0.4, 0.1, -1),
        ("a", parse_utc("03:45"), 0.4, 0.4, 0.1, 0),
        ("a", parse_utc("05:00"), 0.5, 0.4, 0.1, 1),
    }


def test_daily_mass_balance(from_report):
    assert from_report("daily_mass_balance") == {
        ("a", JAN_7, 10, 73, 72, 10, 1),
        ("b", JAN_7, 50, 55, 3, 6, 8),
        ("c", JAN_7, 20, 22, 2, 0, 0),
        ("d", JAN_7, 10, 15, 0, 5, 10),
    }


def test_material_throughput_rollup(from_report):
    totals = {"m1": (7, 2, 74, 10), "m2": (1, 1, 0, 6), "unknown": (2, 2, 3, 5)}
    assert from_report("material_throughput_rollup") == {
        *(("day", material, JAN_7, *metrics) for material, metrics in totals.items()),
        *(
            ("material", material, None, *metrics)
            for material, metrics in totals.items()
        ),
        ("total", None, None, 10, 4, 77, 21),
    }
