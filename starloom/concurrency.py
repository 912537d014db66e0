"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, tasks: Sequence[Callable[[], T]]) -> list[T]:
    """Run the tasks in threads and return their results in order.

    All tasks finish before the first failure is raised, so no writes continue in the background.
    """
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def run_once(task: Callable[[], T]) -> Callable[[], T]:
    """Return a lazy, memoized wrapper for a task. Concurrent callers block until it completes."""
    lock, cached_task = Lock(), cache(task)

    def get_result() -> T:
        with lock:
            return cached_task()

    return get_result
