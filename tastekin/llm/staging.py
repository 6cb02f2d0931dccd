"""Staging helpers for steps with corpus-sized shuffles."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from tastekin.session import defaults
from tastekin.sources import scratch

_STAGING_CONF = {
    # A step's shuffle files are no longer needed once its output is in the checkpoint directory.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and clean up its shuffle files."""
    with defaults(df.sparkSession, _STAGING_CONF):
        return scratch.stage(df)


def stage_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also evaluate SQL aggregates over the rows in the same pass."""
    with defaults(df.sparkSession, _STAGING_CONF):
        return scratch.stage_measured(df, **aggregates)


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also return the row count."""
    with defaults(df.sparkSession, _STAGING_CONF):
        return scratch.stage_counted(df)
