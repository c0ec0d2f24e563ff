"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run the actions concurrently in the caller's job group and return their results."""
    with_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [pool.submit(with_job_group(action)) for action in actions]
        return [future.result() for future in futures]
