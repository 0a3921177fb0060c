"""Runtime helpers for running Spark actions concurrently and logging job summaries."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("askmill")

MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps executors busy with one action while another finishes its last few tasks.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def report(title: str, summary: DataFrame) -> None:
    """Collect and log a summary table, such as model metrics. It must have a small, fixed size."""
    for row in summary.collect():
        fields = ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        log.info("%s: %s", title, fields)
