import math
from datetime import date

import pyarrow as pa
import pytest

from tests.awkward_data import INVALID_TEXT, MISSING_TEXT
from tests.building import parse_utc, column
from ullage.functions import times, values


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each input value, preserving order."""

    def evaluate(column_fn, inputs):
        df = spark.createDataFrame(
            pa.table({"place": range(len(inputs)), "input": list(inputs)})
        )
        return column(
            df.withColumn("output", column_fn("input")), "output", order="place"
        )

    return evaluate


def test_parses_decimal_strings_as_numbers(apply):
    cases = {
        "5": 5,
        " 5.0 ": 5,
        "+.5": 0.5,
        "-5.": -5,
        "7.170E+01": 71.7,
        "007": 7,
        "1e-2": 0.01,
    }
    assert apply(values.to_number, cases) == list(cases.values())
    assert not any(apply(values.is_bad_text, cases))


def test_missing_values_are_not_flagged_as_bad_text(apply):
    assert set(apply(values.to_number, MISSING_TEXT)) == {None}
    assert set(apply(values.is_bad_text, MISSING_TEXT)) == {False}


def test_invalid_strings_and_suffixes_are_flagged_as_bad_text(apply):
    assert set(apply(values.is_bad_text, [*INVALID_TEXT, "0" * 5000 + "x"])) == {True}


def test_non_finite_values_become_null(apply):
    assert apply(values.finite, [1.5, math.nan, math.inf, -math.inf, None]) == [
        1.5,
        *[None] * 4,
    ]


def test_week_numbers_match_strftime(apply):
    days = times.date_range(date(2000, 1, 1), date(2030, 12, 31))
    assert apply(times.sunday_week, days) == [day.strftime("%U") for day in days]


def test_duration_labels_round_down_and_use_only_hours_and_minutes(apply):
    cases = {
        1259.0: " 20 minutes",
        3599.9: " 59 minutes",
        3600.0: "1 hours 0 minutes",
        5430.0: "1 hours 30 minutes",
        90000.0: "25 hours 0 minutes",
    }
    assert apply(times.duration_label, cases) == list(cases.values())


def test_timestamp_parsing_requires_valid_date_and_timezone(apply):
    cases = {
        "2024-01-07T00:02:00.999Z": parse_utc("00:02"),
        "2024-01-07T00:02:00.1234567891Z": parse_utc("00:02"),
        "2024-01-07T05:32:00+05:30": parse_utc("00:02"),
        "2024-01-06T16:02:00-0800": parse_utc("00:02"),
        "2024-02-30T00:00:00Z": None,
        "2024-01-07T25:00:00Z": None,
        "2024-01-07T00:02:00": None,
        "2024": None,
        "now": None,
    }
    assert apply(times.parse_timestamp, cases) == list(cases.values())


def test_pre_epoch_timestamps_round_down(apply):
    timestamps = [parse_utc("1969-12-31 23:59:59.5")]
    assert apply(times.utc_date, timestamps) == [date(1969, 12, 31)]
    assert apply(times.whole_second, timestamps) == [parse_utc("1969-12-31 23:59:59")]


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after"):
        times.date_range(date(2024, 1, 2), date(2024, 1, 1))
