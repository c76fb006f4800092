"""Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_THREADS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = DEFAULT_THREADS,
) -> list[Result]:
    """Apply `action` to each item and return the results in order.

    Worker threads inherit the caller's job group. Exceptions are raised only after all actions have
    finished. With a single thread, the first exception skips the remaining items.
    """
    if threads == 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
