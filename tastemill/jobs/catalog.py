"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemill.jobs import (
    datasets,
    embeddings,
    features,
    ingest,
    metrics,
    recommendations,
    runs,
    search,
    streams,
    training,
)

JOB_MODULES = (
    ingest,
    features,
    datasets,
    training,
    search,
    runs,
    metrics,
    embeddings,
    recommendations,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all job modules, keyed by name and in pipeline order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
