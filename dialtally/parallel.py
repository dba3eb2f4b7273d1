"""Concurrent submission of independent Spark actions.

A job ends in several small writes, each of which leaves most executors idle while it is planned or
waits for its last task. Submitted concurrently, they take about as long as the slowest write.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 16


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    The first error is raised after all actions finish. Actions inherit the caller's job group, tags
    and scheduler pool, so cancelling the caller's jobs cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
