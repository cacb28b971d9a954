"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover and return all batch and streaming jobs, keyed by name."""
    for package in ("shardlearn.plans", "shardlearn.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
