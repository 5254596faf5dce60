"""Submit independent Spark actions concurrently so that short jobs share the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item on up to ``max_workers`` threads and return results in order.

    The threads inherit the caller's job group, scheduler pool and scratch space. On failure,
    pending actions are cancelled and the exception is raised once the running actions finish.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Each wrapper holds its own copy of the job properties, which Spark mutates per action.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
