from datetime import date

import pytest

from tests.building import parse_utc, column, sample
from ullage.cli import build_parser, job_arguments
from ullage.operators.events import Plant


def parse_job_arguments(command: str) -> dict:
    return job_arguments(build_parser().parse_args(command.split()))


def test_parses_options_into_typed_arguments():
    command = "daily_report_job --data-dir in --output-dir out --run-date 2025-03-01 --plant-code 9"
    assert parse_job_arguments(command) == {
        "data_dir": "in",
        "output_dir": "out",
        "run_date": date(2025, 3, 1),
        "plant": Plant(plant_code=9),
    }


def test_parses_list_and_mapping_options():
    depot = parse_job_arguments(
        'wide_to_readings --data-dir in --tanks 12 30C --factors {"12":2.5}'
    )["depot"]
    assert (depot.tanks, depot.factors) == (["12", "30C"], {"12": 2.5})


@pytest.mark.parametrize("given", ["--output-dir out", "--run-date 2025-03-01"])
def test_run_date_and_output_dir_are_required(given):
    with pytest.raises(SystemExit):
        parse_job_arguments(f"daily_report_job --data-dir in {given}")


def test_optional_date_can_be_omitted():
    command = "payload_report_job --data-dir in --output-dir out"
    assert "since" not in parse_job_arguments(command)
    assert parse_job_arguments(f"{command} --since 2025-03-01")["since"] == date(
        2025, 3, 1
    )
