"""Run independent Spark actions concurrently to make use of idle executor cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENCY = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], at_once: int = MAX_CONCURRENCY
) -> list[Result]:
    """Run actions in a thread pool under the caller's job group and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
