"""Registry of jobs by name. Each takes a session and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.plans.identity import jobs as identity
from starloom.plans.incremental import jobs as incremental
from starloom.plans.layers import jobs as layers
from starloom.plans.models import jobs as models
from starloom.plans.profiling import jobs as profiling
from starloom.plans.quality import jobs as quality
from starloom.plans.reports import jobs as reports
from starloom.plans.upkeep import jobs as upkeep
from starloom.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    layers,
    quality,
    profiling,
    incremental,
    upkeep,
    streaming,
    identity,
    reports,
    models,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
