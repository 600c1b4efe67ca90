"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs in a thread pool so that small jobs do not leave the cluster idle.

    Waits for all jobs to finish, then returns their results or raises the first error, in
    submission order.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run ``job`` on each item concurrently and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *(partial(job, item) for item in items)))
    )
