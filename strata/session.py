"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run has several hundred stages; the default of 100 entries causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing this many paths on the driver is faster than the job Spark launches above 32 paths.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Metrics observed during a write are delivered through this queue, which drops events when full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
}


def session_builder(app_name: str = "strata") -> SparkSession.Builder:
    """Return a builder with the project settings; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items concurrently and return the results in input order.

    This lets jobs on small tables use cores that jobs on large tables leave idle. All calls
    finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return the results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
