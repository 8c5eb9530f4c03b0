"""Run independent Spark actions concurrently."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SCHEDULER_POOL_PROPERTY = "spark.scheduler.pool"


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Apply `func` to each item on up to `at_once` threads and return the results in input order.

    A single table rarely saturates a cluster in every stage, so concurrency improves utilization.
    Threads inherit the caller's job group. Unless the caller has set a scheduler pool, each thread
    uses its own, so that with `spark.scheduler.mode=FAIR` small tables do not queue behind a large
    one. An error cancels any items that have not started.
    """
    sc = spark.sparkContext

    def run_in_scheduler_pool(item: Item) -> Result:
        if sc.getLocalProperty(_SCHEDULER_POOL_PROPERTY) is None:
            sc.setLocalProperty(
                _SCHEDULER_POOL_PROPERTY, threading.current_thread().name
            )
        return func(item)

    executor = ThreadPoolExecutor(at_once, thread_name_prefix="tableferry")
    try:
        # Wrap once per item so that threads never share the same set of job properties.
        futures = [
            executor.submit(
                inheritable_thread_target(spark)(run_in_scheduler_pool), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        executor.shutdown(cancel_futures=True)
