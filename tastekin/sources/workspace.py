"""Input and output locations for a job."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastekin.sources.files import Location
from tastekin.sources.published import PublishedTable
from tastekin.sources.readers import CATALOG_PREFIX, read_table
from tastekin.sources.scratch import scratch_path
from tastekin.sources.store import StoredTable

InputLocations = str | Mapping[str, str]


class Workspace:
    """The input tables and output directory of one job.

    ``data`` is a directory containing ``<table>.parquet`` for each input, or a mapping from table
    names to any location that :func:`read_table` accepts. ``out`` gets one subdirectory per result;
    pass it again to reuse, extend or resume them. It defaults to a new scratch directory.
    """

    def __init__(
        self, spark: SparkSession, data: InputLocations, out: str | None = None
    ) -> None:
        self.spark = spark
        self.out = out.rstrip("/") if out else scratch_path(spark)
        self._data = data

    def location(self, name: str) -> str:
        if not isinstance(self._data, Mapping):
            return f"{self._data}/{name}.parquet"
        if name not in self._data:
            raise ValueError(f"this job needs the input table {name!r}")
        return self._data[name]

    def read(
        self, name: str, *columns: str, stored_as: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read an input table, optionally selecting only ``columns``."""
        df = read_table(self.spark, self.location(name), name, stored_as)
        return df.select(*columns) if columns else df

    def sources(self, *names: str) -> dict[str, str]:
        """Return input locations for a build recipe, omitting inputs that are not configured."""
        configured = self._data if isinstance(self._data, Mapping) else names
        return {name: self.location(name) for name in names if name in configured}

    def state_of(self, name: str) -> list[int]:
        """Return a fingerprint of the input for change detection."""
        location = self.location(name)
        if location.startswith(CATALOG_PREFIX):
            return list(
                self.read(name).selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
            )
        files = Location(self.spark, location)
        return [files.size(), files.modified()]

    def result(self, name: str) -> PublishedTable:
        """Return a plain Parquet output table that each run replaces."""
        return PublishedTable(self.spark, self.out, name)

    def text(self, name: str) -> PublishedTable:
        """Return an output table that stores one string column as text, one line per row."""
        return PublishedTable(self.spark, self.out, name, "text")

    def table(self, name: str, schema: StructType | str | None = None) -> StoredTable:
        """Return a versioned table that runs or batches update incrementally."""
        return StoredTable(self.spark, f"{self.out}/{name}", schema)

    def working_copy(self, name: str) -> StoredTable:
        """Return a writable table initialised from input ``name``, leaving the input unchanged."""
        table = self.table(name)
        if not table.exists():
            table.replace(self.read(name))
        return table

    def holds(self, df: DataFrame) -> bool:
        """Return whether ``df`` is an unmodified scan of a table in the output directory."""
        path_parts = next(iter(df.inputFiles()), "").split("/")
        names = (
            name
            for name in Location(self.spark, self.out).names()
            if name in path_parts
        )
        tables = (
            factory(name) for name in names for factory in (self.result, self.table)
        )
        return any(
            table.exists() and df.sameSemantics(table.read()) for table in tables
        )

    def side_by_side(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps as concurrent Spark jobs, and return their results in order."""
        with ThreadPoolExecutor(len(steps)) as pool:
            thread_targets = map(inheritable_thread_target(self.spark), steps)
            futures = [pool.submit(copy_context().run, step) for step in thread_targets]
            return [future.result() for future in futures]
