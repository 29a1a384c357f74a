"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`. To choose the
location, call the job in `ratelens.plans` or `ratelens.streaming` with your own `ArtifactStore`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratelens.queries import (
    archive,
    cities,
    employers,
    files,
    maintenance,
    models,
    quality,
    rates,
    stages,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    stages,
    files,
    quality,
    rates,
    employers,
    cities,
    models,
    archive,
    maintenance,
    streams,
    steps,
)


def build_catalog() -> dict[str, Query]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
