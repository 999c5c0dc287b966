"""Job discovery. A job is a public function whose first parameters are `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ullage import analytics, models, plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {name: function for name, function in functions if _is_job(function)}


def get_all_jobs() -> dict[str, Job]:
    """Scan the job packages and return all tank jobs, keyed by name."""
    jobs = {}
    for package in (plans, analytics, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return jobs
