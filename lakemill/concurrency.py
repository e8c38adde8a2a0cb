"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Maximum number of concurrent actions. Concurrency lets small actions use capacity that large ones leave idle.
CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def started(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = CONCURRENT_ACTIONS,
) -> Iterator[list[Future[Result]]]:
    """Submit `action` for each item and yield the futures in input order. Exiting the context waits for all of them.

    The threads inherit the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(limit) as pool:
        yield [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map `action` over the items concurrently, preserving order. The first failure is raised after all finish."""
    with started(spark, action, items) as futures:
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
