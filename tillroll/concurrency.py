"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8


def run_concurrently[Item, Result](
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> list[Result]:
    """Apply `action` to each item in a thread pool and return the results in input order.

    Exceptions propagate only after all calls have finished. Each call inherits the caller's job
    group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
