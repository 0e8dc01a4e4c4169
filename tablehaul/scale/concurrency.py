"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_JOBS = 4

# Catalog operations mostly wait on file system or database I/O, so they can run with higher concurrency.
CATALOG_JOBS = 16


def run_concurrently[I, R](
    spark: SparkSession,
    func: Callable[[I], R],
    items: Iterable[I],
    max_workers: int = DEFAULT_JOBS,
) -> list[R]:
    """Apply ``func`` to each item on up to ``max_workers`` threads and return the results in input order.

    The threads inherit the caller's job group.
    """
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
