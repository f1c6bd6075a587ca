"""Recommended Spark session settings and a helper for running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"

# Use with `SparkSession.builder.config(map=SETTINGS)`. These affect performance only, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    # HotSpot doesn't JIT-compile generated methods over 8,000 bytes, which makes form scans three times slower.
    METHOD_BYTES_SETTING: "8000",
    # Forms compress to a few hundred bytes but are expensive to validate, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The validation rules make thousands of Column calls, and capturing each call site costs more than the call itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@contextmanager
def compiled_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the codegen method size limit from `SETTINGS` for full-form scans, unless one is already set."""
    if spark.conf.get(METHOD_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(METHOD_BYTES_SETTING, SETTINGS[METHOD_BYTES_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(METHOD_BYTES_SETTING)


def in_parallel(spark: SparkSession, actions: Iterable[Callable[[], object]]) -> None:
    """Run Spark actions concurrently so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()
