"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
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
    """Apply an action that triggers Spark jobs to each item, and return the results in input order.

    A job's final tasks rarely saturate the cluster, so up to ``max_workers`` actions run concurrently. They
    inherit the caller's job group and tags, so cancelling the caller's jobs cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent callables concurrently, and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
