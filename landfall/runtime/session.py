"""Session defaults and concurrent execution of independent Spark actions."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

# Performance tuning only; none of these settings affect results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site costs ten JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Daily merges and micro-batches repeat the same plans; these settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def _build_local_conf(cores: int) -> dict[str, str]:
    """Return settings for local mode, where a cluster's hundreds of tasks and 64 MB pages are pure overhead."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "4m",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    }


def build_session(
    local_cores: int | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `local_cores` local threads, or on the `spark-submit` master if that is None."""
    settings = {
        **RECOMMENDED_CONF,
        **(_build_local_conf(local_cores) if local_cores else {}),
        **(conf or {}),
    }
    return SparkSession.builder.appName("landfall").config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


_CONF_LOCK = threading.Lock()
# Maps (session, config key) to the original value, followed by the overrides that are still active.
_CONF_STACKS: dict[tuple[SparkSession, str], list[str]] = {}


@contextmanager
def temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings until the block exits. Blocks in different threads may exit in any order."""
    with _CONF_LOCK:
        for key, value in settings.items():
            _CONF_STACKS.setdefault((spark, key), [spark.conf.get(key)]).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key, value in settings.items():
                original, *overrides = _CONF_STACKS.pop((spark, key))
                overrides.remove(value)
                spark.conf.set(key, overrides[-1] if overrides else original)
                if overrides:
                    _CONF_STACKS[spark, key] = [original, *overrides]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
