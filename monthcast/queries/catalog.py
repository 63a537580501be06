"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from monthcast.queries import (
    daily,
    facts,
    loads,
    models,
    projections,
    reports,
    series,
    statement,
)
from monthcast.queries.settings import Settings


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }


QUERIES = discover_queries(
    daily, statement, loads, facts, reports, series, models, projections
)


def run_query(
    name: str, spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Run a query by name. Queries that cover all dates take no settings."""
    query = QUERIES[name]
    if "settings" in inspect.signature(query).parameters:
        return query(spark, data_dir, settings)
    return query(spark, data_dir)
