"""Expose input tables and read-only jobs as temporary views for SQL queries."""

import inspect
from collections.abc import Iterable

from pyspark.sql import SparkSession

from leafstack.jobs import Job, get_all_jobs
from leafstack.sources.schemas import SCHEMAS
from leafstack.sources.tables import read_table


def get_read_only_jobs() -> dict[str, Job]:
    """Return the jobs that write no output and can therefore be registered as views."""
    return {
        name: job
        for name, job in get_all_jobs().items()
        if "output_dir" not in inspect.signature(job).parameters
    }


def list_view_names() -> list[str]:
    """Return all names accepted by :func:`register_views`."""
    return [*SCHEMAS, *get_read_only_jobs()]


def register_views(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Register the named input tables and read-only jobs as views. A view's as-of time is fixed at registration."""
    jobs = get_read_only_jobs()
    for name in names:
        if name not in SCHEMAS and name not in jobs:
            raise ValueError(f"{name} is neither an input table nor a read-only job.")
        df = (
            read_table(spark, data_dir, name)
            if name in SCHEMAS
            else jobs[name](spark, data_dir)
        )
        df.createOrReplaceTempView(name)
