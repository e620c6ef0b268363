"""Registry of the built-in jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from shelfcast.plans import (
    analysis,
    data_quality,
    diagnosis,
    feature_tables,
    forecasts,
    modelling,
    preparation,
    streams,
    upkeep,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions by name, excluding imported ones."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    preparation,
    feature_tables,
    modelling,
    diagnosis,
    forecasts,
    analysis,
    data_quality,
    upkeep,
)
STREAMS = discover_jobs(streams)
