"""Helpers for jobs that run several Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to improve executor utilisation."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    newly_cached = [df.persist() for df in frames if not df.is_cached]
    try:
        yield
    finally:
        for df in newly_cached:
            df.unpersist()
