"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps concurrently in the caller's job group, and return their results in order.

    All steps finish before the first error, if any, is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
    return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, names: Collection[str], func: Callable[[str], Result]
) -> dict[str, Result]:
    """Apply `func` to each name concurrently, and return the results keyed by name."""
    results = run_in_parallel(spark, *(partial(func, name) for name in names))
    return dict(zip(names, results, strict=True))
