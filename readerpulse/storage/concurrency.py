"""Run independent writes as concurrent Spark jobs to improve cluster utilization."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")

_MAX_CONCURRENT_JOBS = 16


def run_concurrently(
    spark: SparkSession, write_fn: Callable[[Item], object], items: Collection[Item]
) -> None:
    """Call ``write_fn`` on each item concurrently. A failure is raised only after all calls have finished."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn), item)
            for item in items
        ]
    for future in futures:
        future.result()
