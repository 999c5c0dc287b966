"""Running the jobs of many tests at once. Alone, a small job leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame


def run_concurrently(
    request: pytest.FixtureRequest, run: Callable[[str], DataFrame]
) -> dict[str, Future]:
    """For a fixture: the rows, as an Arrow table, for the `name` of each selected test using it."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda each: run(each).toArrow(), name) for name in names
        }
