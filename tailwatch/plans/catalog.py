"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tailwatch.plans import (
    activity,
    airfields,
    airspace,
    anomalies,
    current,
    estimates,
    feed,
    loads,
    models,
    quality,
    streams,
    tracks,
    warehouse,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    feed,
    loads,
    warehouse,
    current,
    anomalies,
    quality,
    activity,
    tracks,
    airfields,
    airspace,
    streams,
    estimates,
    models,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def get_reference_sql(job: Job) -> str | None:
    """Return a job's DuckDB reference query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
