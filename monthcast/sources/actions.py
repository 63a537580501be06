"""Caching and concurrency helpers for running multiple Spark actions on the same data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from monthcast.session import temporary_setting

Result = TypeVar("Result")

_CACHE_COALESCING_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits, keeping lineage to recompute lost partitions."""
    # Allow AQE coalescing, or even a tiny DataFrame is cached at the full shuffle partition count.
    with temporary_setting(frame.sparkSession, _CACHE_COALESCING_CONF, "true"):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently so that small writes don't leave the cluster idle.

    Results are returned in input order. Any exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
