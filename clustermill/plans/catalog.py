"""Registry of the predefined jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clustermill.plans import (
    assigning,
    customers,
    describing,
    features,
    files,
    fitting,
    scoring,
    searching,
    seeding,
    streams,
    studies,
)

_JOB_MODULES = (
    files,
    features,
    seeding,
    assigning,
    fitting,
    describing,
    scoring,
    searching,
    customers,
    studies,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, ordered from loading to streaming."""
    return {
        name: value
        for module in _JOB_MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
