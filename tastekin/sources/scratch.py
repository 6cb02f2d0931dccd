"""Intermediate tables staged in the cluster's shared checkpoint directory.

A staged table is plain Parquet. It survives executor loss, truncates the lineage of iterative jobs,
and gives the planner accurate size statistics, unlike estimates propagated through several joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastekin.session import WRITE_SETTINGS, defaults
from tastekin.sources.files import Location

_RUN_FOLDER = f"tastekin-{uuid.uuid4().hex}"
_SCOPE = ContextVar("scratch_scope", default=_RUN_FOLDER)
_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path inside this process's scratch directory."""
    return f"{_shared_folder(spark)}/{_SCOPE.get()}/{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged within the block on exit, so that loops do not accumulate files."""
    scope = f"{_SCOPE.get()}/{uuid.uuid4().hex}"
    token = _SCOPE.set(scope)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        Location(spark, f"{_shared_folder(spark)}/{scope}").remove()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and return a DataFrame that reads the written files."""
    spark = df.sparkSession
    path = scratch_path(spark)
    with defaults(spark, WRITE_SETTINGS):
        df.write.parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _STAGED_PATHS[staged_df] = path
    return staged_df


def stage_measured(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` like :func:`stage` and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    metrics = [F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()]
    return stage(df.observe(observation, *metrics)), observation.get


def stage_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` like :func:`stage` and also return its row count."""
    staged_df, metrics = stage_measured(df, rows_written="count(*)")
    return staged_df, metrics["rows_written"]


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`stage`. Others are ignored."""
    for df in dfs:
        if path := _STAGED_PATHS.pop(df, None):
            Location(df.sparkSession, path).remove()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Unsaved results become unreadable."""
    Location(spark, f"{_shared_folder(spark)}/{_RUN_FOLDER}").remove()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastekin-"))
    return sc.getCheckpointDir()
