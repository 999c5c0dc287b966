"""A small synthetic plant dataset with far more edge-case rows than real data would have.

All corrupted values and malformed responses here are synthetic test data.
"""

import csv
import io
import itertools
import math
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from random import Random

from tests.building import WIDE_VALUE_COLUMNS, parse_utc, payload, registry_line
from ullage.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND

TANKS = [
    "007",
    "7",
    " padded ",
    'say "hi",\nthen go',
    "Behälter #1",
    "𝔸",
    "Ａ",
    "",
    "hub",
]
MISSING_TEXT = [None, "", "  ", "NaN", " nan "]
INVALID_TEXT = [
    "No Signal",
    "41,7",
    "1d",
    "0x10",
    "1e999",
    "Infinity",
    "\t5",
    "5\n",
    ".",
    "1_0",
    "٣",
]
INVALID_PUMP_VALUES = [2.0, 3.0, -1.0, 0.5, 1.5, -0.5]
NULL_OR_NON_FINITE = [None, None, math.nan, math.inf, -math.inf]


def _build_config_tables() -> dict[str, list[dict]]:
    registry = [
        registry_line("007"),
        registry_line("7", density_tag=None, temperature_tag="007.temperature"),
        *map(registry_line, TANKS[2:]),
        registry_line(
            "twin", level_tag="hub.level", kilos_tag="hub.level", pump_tag="hub.pump"
        ),
        registry_line("007", level_tag="hub.level"),
        {**registry_line("nobody"), "tank": None},
        {"tank": "untagged"},
    ]
    extra_pumps = [
        ("7", "hub, hub, 7, unknown"),
        ("007", None),
        (None, "hub"),
        (" padded ", " "),
        (TANKS[3], None),
        ("Behälter #1", "007, hub,7, "),
        ("𝔸", "Ａ"),
        ("Ａ", "𝔸, hub"),
        ("", None),
        ("007", "hub"),
        ("twin", None),
        ("ghost", ""),
    ]
    factors = {"007": 500.0, "𝔸": 0.0, "retired": 9.0}
    return {
        "tag_registry": registry,
        "tank_config": [
            {"tank": tank, "extra_pumps": pumps} for tank, pumps in extra_pumps
        ],
        "quantity_factors": [
            {"tank": tank, "factor": value} for tank, value in factors.items()
        ],
    }


def _generate_signal_history(
    rng: Random, start: datetime, end: datetime
) -> Iterator[dict]:
    """Yield a tank's ground-truth readings at irregular, duplicate and boundary timestamps."""
    ts = start
    level = 50.0
    pump = rng.choice([0.0, 1.0])
    material = "m1"
    while ts < end:
        pump = 1 - pump if rng.random() < 0.15 else pump
        level = min(
            100.0, max(0.0, level + (1 if pump else -1) * rng.choice([0, 0.25, 2, 5]))
        )
        material = (
            rng.choice(["m1", "M1", "unknown"]) if rng.random() < 0.02 else material
        )
        temperature = rng.randrange(10, 30) / 2
        yield {
            "ts": ts + rng.choice([0, 0, 0, 1, -1, 250_000, 750_000]) * MICROSECOND,
            "level": rng.choice([-3.0, 104.0, 0.0]) if rng.random() < 0.03 else level,
            "temperature": temperature,
            "density": round(1 - temperature / 500 + rng.random() / 100, 4),
            "kilos": 900 * level + rng.randrange(50),
            "gcas": material,
            "pump": rng.choice(INVALID_PUMP_VALUES) if rng.random() < 0.04 else pump,
            "discharge": float(rng.randrange(100)),
        }
        ts += rng.choice([0, 0, 1, 2, 2, 10, 10, 20, 20, 30, 60, 120]) * MINUTE


def _format_value(rng: Random, value: float | str, bad_share: float) -> str | None:
    if rng.random() < bad_share:
        return rng.choice(INVALID_TEXT)
    if rng.random() < 0.05:
        return rng.choice(MISSING_TEXT)
    formats = (
        ["{}", " {} "] if isinstance(value, str) else ["{}", "{:g}", " {} ", "{:+.6E}"]
    )
    return rng.choice(formats).format(value)


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for tank in TANKS:
        for reading in _generate_signal_history(
            rng, parse_utc("2023-12-30 00:00"), parse_utc("2024-01-03 00:00")
        ):
            ts, reading["level_pct"] = reading.pop("ts"), reading.pop("level")
            missing_values = {
                name: None if name == "gcas" else rng.choice(NULL_OR_NON_FINITE)
                for name in reading
                if rng.random() < 0.15 or (tank, name, ts.day) == ("7", "level_pct", 1)
            }
            rows.append({"tank": tank, "ts": ts, **reading, **missing_values})
    rows.append({"tank": "𝔸", "ts": parse_utc("2024-01-01 12:00"), "pump": 3e9})
    rows.append({"tank": "Ａ", "ts": parse_utc("2024-01-01 12:00"), "pump": 0.0})
    rows.append(
        {
            "tank": "twin",
            "ts": parse_utc("1969-12-31 23:59:59.5"),
            "level_pct": 1.0,
            "pump": 0.0,
        }
    )
    return rng.sample(rows, len(rows))


def _generate_samples(rng: Random) -> list[dict]:
    rows = []
    for tank in [*TANKS, "stray"]:
        start = parse_utc("2024-01-02 18:00") + rng.choice([0, 0, 0, 50]) * HOUR
        for reading in _generate_signal_history(
            rng, start, parse_utc("2024-01-10 04:00")
        ):
            ts = reading.pop("ts")
            if tank == "007" and ts.day in (5, 6):
                continue
            if ts.day == 8:
                reading["temperature"] = 5.0
            for signal, value in reading.items():
                delay = rng.choice([-0.01, 0, 0, 0, 0, 0, 0, 1, 2, 30, 60]) * HOUR
                rows.append(
                    {
                        "tag": f"{tank}.{signal}",
                        "ts": ts,
                        "raw_value": _format_value(rng, value, bad_share=0.001),
                        "quality": rng.choice([3] * 12 + [0, 1, 2, None]),
                        "received_at": ts + delay,
                    }
                )
    for index, text in enumerate(INVALID_TEXT):
        rows.append({**rows[index * 7], "tag": "junk", "raw_value": text, "quality": 3})
    rows.append({**rows[0], "tag": "future", "ts": parse_utc("2024-01-10 03:00")})
    received_rows = rng.sample(rows, len(rows) * 3 // 4) + rng.sample(
        rows, len(rows) // 20
    )
    return sorted(received_rows, key=lambda row: row["received_at"])


def _build_response_body(rng: Random, history: list[dict], signal: str) -> str:
    samples = []
    for reading in history[: rng.choice([0, 25, None, None, None, None, None, None])]:
        ts = reading["ts"].astimezone(
            timezone(timedelta(minutes=rng.choice([0, 0, 330, -480])))
        )
        is_json_number = signal == "pump" and rng.random() < 0.5
        value = (
            int(reading[signal])
            if is_json_number
            else _format_value(rng, reading[signal], bad_share=0.001)
        )
        quality = rng.choice([3] * 15 + [0, 1, None, "3", 3.5])
        iso_ts = ts.isoformat().replace("+00:00", "Z")
        samples.append({"TimeStamp": iso_ts, "Value": value, "Quality": quality})
    return payload(*(reversed(samples) if rng.random() < 0.1 else samples))


def _corrupt_body(rng: Random, body: str) -> str | None:
    malformed_bodies = [
        body[:-2],
        body + "}",
        body + body,
        f"[{body}]",
        body.replace('"', "'"),
    ]
    invalid_ts_samples = [
        {"TimeStamp": "2024-02-30T00:00:00Z"},
        {"TimeStamp": "2024"},
        {"Value": True},
    ]
    error_bodies = [
        None,
        "",
        "<html>timed out</html>",
        '{"Data":[]}',
        '{"Data":[{"Samples":{}}]}',
    ]
    return rng.choice(
        [
            *malformed_bodies,
            *map(payload, [*invalid_ts_samples, None, 5]),
            *error_bodies,
        ]
    )


def _generate_payloads(rng: Random) -> list[dict]:
    rows = []
    for tank, day in itertools.product(
        TANKS, [parse_utc("2024-01-09 00:00"), parse_utc("2024-01-10 00:00")]
    ):
        history = list(_generate_signal_history(rng, day, day + DAY + HOUR))
        for signal in ("temperature", "level", "pump", "density", "kilos", "gcas"):
            other_mode = rng.choice(["RawByTime", "rawwithgaps", "interpolated"])
            attempts = [
                ("LAB", 0.5),
                (other_mode, 0.3),
                (other_mode, 0.3),
                ("lab", 0.03),
            ]
            for mode, failure_rate in attempts:
                body = _build_response_body(rng, history, signal)
                rows.append(
                    {
                        "response_id": len(rows),
                        "tag": f"{tank}.{signal}",
                        "retrieval_mode": mode,
                        "data_date": day.date(),
                        "fetched_at": day + DAY,
                        "payload": (
                            _corrupt_body(rng, body)
                            if rng.random() < failure_rate
                            else body
                        ),
                    }
                )
    rows_with_duplicates = rows + rng.sample(rows, 20)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_requests(rng: Random, samples: list[dict]) -> list[dict]:
    rows = []
    for request_id, base_sample in enumerate(rng.sample(samples, 120)):
        start = base_sample["ts"] + rng.choice([0, 0, 1, -1, 500_000]) * MICROSECOND
        end = start + rng.choice(
            [0 * HOUR, HOUR, HOUR - SECOND, 5 * HOUR, 5 * HOUR, -HOUR]
        )
        tags = [
            base_sample["tag"],
            *rng.choices([base_sample["tag"], "hub.level", "junk", "nope", None], k=2),
        ]
        modes = ["rawbytime", "RawWithGaps", "lab", "LAB", "lab ", "interpolated", None]
        rows.append(
            {
                "request_id": request_id,
                "tag_names": rng.choice([tags] * 10 + [None, [], [None]]),
                "retrieval_mode": rng.choice(modes),
                "interval_ms": rng.choice(
                    [60_000, 90_500, 120_000, 600_001, 10**10, 999, None]
                ),
                "start_ts": rng.choice([start] * 20 + [None]),
                "end_ts": end,
            }
        )
    return rows + rows[:5]


def _generate_wide_readings(rng: Random) -> list[dict]:
    rows, start = [], parse_utc("2023-12-30 12:00")
    for frame_id in range(6):
        histories = [_generate_signal_history(rng, start, start + DAY) for _ in "abcd"]
        for readings in zip(*histories):
            row = {
                "frame_id": frame_id,
                "ts": rng.choice([readings[0]["ts"]] * 30 + [None]),
            }
            for name in WIDE_VALUE_COLUMNS:
                signal, tank = name.split("_")
                bad_share = (
                    0.1
                    if (frame_id, name) in [(1, "pump_b"), (2, "pump_c")]
                    else 0.0005
                )
                row[name] = _format_value(
                    rng, readings["abcd".index(tank)][signal], bad_share
                )
            rows.append(row)
    return rng.sample(rows, len(rows))


def _format_csv_line(cells: list) -> str:
    line = io.StringIO()
    csv.writer(line, lineterminator="").writerow(cells)
    return line.getvalue()


def _generate_frame_lines(rng: Random) -> list[dict]:
    labels = {
        "level": "Level ",
        "temperature": "Temp. ",
        "density": "Density ",
        "kilos": "Kilos ",
    }
    labels |= {"gcas": "GCAS ", "pump": "", "discharge": "Discharge "}
    rows, start = [], parse_utc("2024-01-10 12:00")
    for frame_id in range(5):
        tanks = rng.sample(TANKS, 6)
        columns = rng.sample(list(itertools.product(tanks, labels)), 41)
        columns.append((tanks[0], "level"))
        header = [
            *(labels[signal] + tank for tank, signal in columns),
            "Time" * (frame_id > 0),
        ]
        lines = [_format_csv_line(header)] * 2
        for readings in zip(
            *[_generate_signal_history(rng, start, start + DAY) for _ in tanks]
        ):
            values = [readings[tanks.index(tank)][signal] for tank, signal in columns]
            timestamps = [f"{readings[0]['ts']:%F %T}"] * 30 + [
                "",
                "2024-02-30 00:00:00",
                "2024-01-11",
            ]
            raw_values = [
                _format_value(rng, value, bad_share=0.001) for value in values
            ]
            line = _format_csv_line([*raw_values, rng.choice(timestamps)])
            lines.append(
                rng.choice([line] * 30 + ["", f"{line},", f'"{line}', f'5"{line}'])
            )
        rows += [{"frame_id": frame_id, "csv_line": line} for line in lines]
    return [
        *rows,
        {"frame_id": 5, "csv_line": 'Time,"7'},
        {"frame_id": 5, "csv_line": "1,2"},
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    rng = Random(seed)
    samples = _generate_samples(rng)
    return {
        **_build_config_tables(),
        "tag_samples": samples,
        "tank_readings": _generate_readings(rng),
        "sample_payloads": _generate_payloads(rng),
        "frame_requests": _generate_requests(rng, samples),
        "wide_readings": _generate_wide_readings(rng),
        "csv_frame_lines": _generate_frame_lines(rng),
    }
