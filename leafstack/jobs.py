"""Registry of runnable jobs.

A job is a function ``(spark, data_dir, *, settings...) -> DataFrame``. Its keyword-only parameters become
command-line options, and the first line of its docstring is its summary in ``python -m leafstack list``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("leafstack.plans", "leafstack.streaming")
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def load_expected_sql(function: Job) -> str | None:
    """Load the DuckDB reference query for a job or step from the adjacent ``sql`` directory, or None if missing."""
    path = Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
