"""Helpers for Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 64
_unsorted_writers: Counter[SparkSession] = Counter()
_unsorted_writers_lock = threading.Lock()

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to about three bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let AQE coalesce small shuffle partitions in cached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The same plans run for every table and batch, so cache their generated code and share it
    # with the sessions cloned for streaming and caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_SETTINGS`, overridden by ``settings``.

    If ``master`` is omitted, ``spark-submit`` determines it. Jobs also work with any other session.
    """
    builder = SparkSession.builder.appName("wattshed")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory that
    lasts until the Python process exits.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        base_dir = _get_local_scratch_dir().name
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wattshed-", ignore_cleanup_errors=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. If a job fails, the others still finish before its
    exception is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def settled(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and read it back to truncate its lineage."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so partitioned writes avoid sorting and spilling.

    Spark exposes this only at session level. A user-configured value is preserved; otherwise the
    setting is unset when the last overlapping context exits. It never affects which rows are written.
    """
    with _unsorted_writers_lock:
        owns_setting = (
            spark in _unsorted_writers
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
            _unsorted_writers[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_writers_lock:
                _unsorted_writers[spark] -= 1
                if not _unsorted_writers[spark]:
                    del _unsorted_writers[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
