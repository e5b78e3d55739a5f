"""Spark session configuration and a helper for running independent writes concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Bloom-filter a large table before its shuffle even when the join keys exceed the broadcast
    # size, which is Spark's default limit. The filter takes 16 MB and has a 2% false positive rate.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "128MB",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1GB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(1 << 24),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(1 << 24),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 27),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(1 << 27),
    # Larger jobs generate more than the default 100 classes, and streaming queries reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_WRITES = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``; ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("caremart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on every item as concurrent Spark jobs and return the results in order.

    Small independent loads would otherwise leave most of the cluster idle. The jobs inherit the
    caller's job group and tags, and a failure is raised only after all of them have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
