"""Create a Spark session and run independent actions on it concurrently."""

import os
import re
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12

_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Configure resources through ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("jobmart").config(
        map={**_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    distribute_package(spark)
    return spark


def distribute_package(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if is_local_mode(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Call ``action`` on each item in a thread pool, so that small Spark jobs can use cores a large one leaves idle.

    The calls inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
