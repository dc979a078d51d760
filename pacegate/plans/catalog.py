"""Job discovery and lookup by name.

A job is a public function that takes ``(spark, data_dir)`` in an area's ``queries`` module.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = [
    "plans",
    "road",
    "registry",
    "ingest",
    "detection",
    "streaming",
    "records",
    "maps",
    "analytics",
    "forecasting",
]

Job = Callable[..., DataFrame]


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return an area's jobs keyed by name, in definition order."""
    module = import_module(f"pacegate.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
