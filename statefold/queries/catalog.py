"""Registry of the predefined jobs, keyed by name."""

from collections.abc import Callable
from inspect import getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

from statefold.queries import (
    audits,
    history,
    insights,
    loads,
    marketing,
    quality,
    steps,
    streams,
    tables,
)

Job = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a job.
_MODULES = (
    loads,
    steps,
    tables,
    quality,
    audits,
    history,
    marketing,
    streams,
    insights,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member) and getmodule(member) is module and not name.startswith("_")
}


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's DuckDB reference query, or ``None`` if it has no SQL equivalent."""
    return getattr(getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)
