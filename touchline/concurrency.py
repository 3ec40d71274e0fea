"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

_MAX_THREADS = 8


def map_concurrently(
    spark: SparkSession, func: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Call `func` for each key in a thread pool and return the results by key.

    Running jobs concurrently keeps the cluster busy while one of them is blocked or waiting on stragglers. The
    threads inherit the caller's job group, so cancelling the group cancels all of their jobs. After an error, calls
    that have not started are cancelled.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), key
            )
            for key in keys
        }
        try:
            return {key: future.result() for key, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with `map_concurrently` and return their results in argument order."""
    return list(map_concurrently(spark, lambda func: func(), funcs).values())
