"""Crash-safe versioned tables that support appends and upserts.

Each write goes to a new versioned directory under the table's path and is committed by Spark's
success marker. Nothing is overwritten, so readers see the previous version until the commit.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastekin.session import SKEW_JOIN_SETTINGS, defaults
from tastekin.sources.files import Location

# Upserts are merged on read; after this many, a write compacts them into a full snapshot.
MAX_PENDING_UPSERTS = 16

_FOLDER_NAME = re.compile(r"v(\d+)-(full|append|upsert)-[0-9a-f]+\.(\w+)")


class _Write(NamedTuple):
    version: int
    kind: str
    file_format: str
    path: str


def is_stored_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a stored table, checking one entry to avoid a full listing."""
    return _FOLDER_NAME.fullmatch(next(Location(spark, path).names(), "")) is not None


class StoredTable:
    """A table stored as full snapshots, with appends or upserts between them.

    Write methods take an optional ``version``. Rewriting a committed version is a no-op, so a
    stream that passes its batch id applies each batch exactly once. Concurrent writers are not
    supported. If ``schema`` is given, a table that was never written reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._file_format = file_format
        self._location = Location(spark, path)
        self._written_schemas: dict[str, StructType] = {}

    def version(self, as_of: int | None = None) -> int | None:
        """Return the latest committed version, no later than ``as_of`` if given."""
        writes = self._live_writes(as_of)
        return writes[-1].version if writes else None

    def exists(self) -> bool:
        return self.version() is not None

    def folders(self) -> list[str]:
        """Return the directories of the current version. The table's others may be deleted."""
        return [write.path for write in self._live_writes()]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or as of version ``as_of``."""
        writes = self._live_writes(as_of)
        if not writes:
            if self._schema is None:
                raise FileNotFoundError(f"no table is stored at {self.path}")
            return self.spark.createDataFrame([], self._schema).limit(0)
        return _upsert(
            self._scan([write for write in writes if write.kind != "upsert"]),
            self._scan([write for write in writes if write.kind == "upsert"]),
        )

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(df, "full", version)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self._write(df, "append", version)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        version: int | None = None,
        clear: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all rows with matching keys, and return the written rows.

        Existing rows whose keys are in ``clear`` are deleted even if ``df`` has no replacements.
        """
        version = self._next_version() if version is None else version
        changes = df.withColumn("_live", F.lit(True))
        if clear is not None:
            changes = changes.unionByName(clear.select(*key), allowMissingColumns=True)
        version_col = (
            F.lit(version).cast("bigint").alias("_version", metadata={"key": list(key)})
        )
        # Sort by key so that selective reads can skip data pages.
        changes = changes.select("*", version_col).sortWithinPartitions(*key)
        written = self._write(changes, "upsert", version)
        live_writes = self._live_writes()
        if len(live_writes) > MAX_PENDING_UPSERTS:
            self._save(self.read().orderBy(*key), "full", live_writes[-1].version)
            self._free_own_writes(before=live_writes[0].version)
        return written.filter("_live").drop("_live", "_version")

    def load_or_build(
        self, build: Callable[[], DataFrame], refresh: bool = False
    ) -> DataFrame:
        """Read the table, building it first if it is missing or ``refresh`` is set."""
        return self.read() if self.exists() and not refresh else self.replace(build())

    def _free_own_writes(self, before: int) -> None:
        """Delete this instance's writes that predate the snapshot just superseded."""
        for write in self._started_writes():
            if write.version < before and self._written_schemas.pop(write.path, None):
                Location(self.spark, write.path).remove()

    def _next_version(self) -> int:
        version = self.version()
        return 0 if version is None else version + 1

    def _write(self, df: DataFrame, kind: str, version: int | None) -> DataFrame:
        if version is None:
            return self._save(df, kind, self._next_version())
        for write in self._started_writes():
            if (write.version, write.kind) == (version, kind) and self._is_complete(
                write
            ):
                return self._scan([write])
        return self._save(df, kind, version)

    def _save(self, df: DataFrame, kind: str, version: int) -> DataFrame:
        path = f"{self.path}/v{version:06d}-{kind}-{uuid.uuid4().hex[:12]}.{self._file_format}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with defaults(self.spark, SKEW_JOIN_SETTINGS):
            writer.format(self._file_format).save(path)
        self._written_schemas[path] = df.schema
        return self._scan([_Write(version, kind, self._file_format, path)])

    def _scan(self, writes: list[_Write]) -> DataFrame | None:
        if not writes:
            return None
        return self.spark.read.option("lineSep", "\n").load(
            [write.path for write in writes],
            format=writes[-1].file_format,
            schema=self._written_schemas.get(writes[-1].path),
        )

    def _started_writes(self) -> list[_Write]:
        matches = filter(None, map(_FOLDER_NAME.fullmatch, self._location.names()))
        writes = [_Write(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches]
        return sorted(writes, key=lambda write: (write.version, write.kind == "full"))

    def _is_complete(self, write: _Write) -> bool:
        return self._location.holds(f"{write.path.rpartition('/')[2]}/_SUCCESS")

    def _live_writes(self, as_of: int | None = None) -> list[_Write]:
        """Return the latest full snapshot and the committed writes after it, oldest first."""
        live_writes = []
        for write in reversed(self._started_writes()):
            if (as_of is None or write.version <= as_of) and self._is_complete(write):
                live_writes.append(write)
                if write.kind == "full":
                    break
        return live_writes[::-1]


def _upsert(base: DataFrame | None, changes: DataFrame | None) -> DataFrame:
    if changes is None:
        return base
    key = changes.schema["_version"].metadata["key"]
    version_rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("_version")))
    latest = changes.withColumn("_age", version_rank).filter("_age = 1 AND _live")
    latest = latest.drop("_age", "_live", "_version")
    if base is None:
        return latest
    return latest.unionByName(base.join(changes.select(*key), key, "left_anti"))
