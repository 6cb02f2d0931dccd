"""Spark session setup with the settings the jobs are tuned for, and accessors for tuning limits."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming queries keep state for every key they have seen, which would not fit on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Split skewed join partitions even if that adds a shuffle downstream.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
WRITE_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    # Once a result is written to shared storage, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SKEW_JOIN_SETTINGS,
    # Jobs overflow the default codegen cache, which would evict classes between iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording Python call sites makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Library-specific config keys. They select between execution plans and never affect results.
GROUP_LIMIT = "spark.tastekin.groupLimit"
BROADCAST_LIMIT = "spark.tastekin.broadcastLimit"
LOOKUP_COST = "spark.tastekin.lookupCost"

_DEFAULTS_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_DEFAULTS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tastekin").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings not already set on the session until the last context using them exits."""
    with _DEFAULTS_LOCK:
        keys = [
            k
            for k in settings
            if _DEFAULTS_REF_COUNTS[spark, k] or not spark.conf.get(k, None)
        ]
        for key in keys:
            _DEFAULTS_REF_COUNTS[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in keys:
                _DEFAULTS_REF_COUNTS[spark, key] -= 1
                if not _DEFAULTS_REF_COUNTS[spark, key]:
                    del _DEFAULTS_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to process together. Larger groups are split."""
    return int(spark.conf.get(GROUP_LIMIT, "2048"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, assuming a few ids and numbers per row."""
    return int(spark.conf.get(BROADCAST_LIMIT, "1000000"))


def lookup_cost(spark: SparkSession) -> float:
    """Return the cost of looking up one entry of a candidate pair, in rows of direct pairing."""
    return float(spark.conf.get(LOOKUP_COST, "8"))


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_tasks(spark: SparkSession, waves: int = 1) -> int:
    """Return the partition count for a stage that does far more work than its input size suggests.

    AQE would coalesce such a stage's partitions, so the count is fixed: the session's shuffle
    partitions setting, but at least ``waves`` tasks per core.
    """
    return max(
        waves * default_parallelism(spark), int(spark.conf.get(SHUFFLE_PARTITIONS, "1"))
    )
