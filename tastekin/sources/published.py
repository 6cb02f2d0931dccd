"""Result tables that are overwritten in full and stored as plain files that any reader can open."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastekin.session import WRITE_SETTINGS, defaults
from tastekin.sources.files import Location

_LINEAGE_FILE = "_recipe.json"

#: The inputs and arguments that produced a result, as JSON values.
Lineage = Mapping[str, Any]


class PublishedTable:
    """A table at ``<parent>/<name>`` that contains only the files of the latest run.

    A new version is written under ``_drafts`` and moved into place once complete, so an interrupted
    write leaves the previous one readable and a job can overwrite a table it reads. The previous
    version is archived under ``_replaced`` rather than deleted; the library never reads it again.
    """

    def __init__(
        self, spark: SparkSession, parent: str, name: str, file_format: str = "parquet"
    ) -> None:
        self.spark, self.path = spark, f"{parent}/{name}"
        self._parent = parent
        self._name = name
        self._file_format = file_format

    def exists(self) -> bool:
        return Location(self.spark, self.path).holds(_LINEAGE_FILE)

    def recipe(self) -> dict[str, Any]:
        """Return the current version's lineage, including its unique ``edition`` id."""
        return json.loads(
            Location(self.spark, f"{self.path}/{_LINEAGE_FILE}").read_text()
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(self.path, self._file_format, schema, lineSep="\n")

    def replace(self, df: DataFrame, lineage: Lineage | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored copy."""
        version_id = uuid.uuid4().hex
        staging_path = f"{self._parent}/_drafts/{self._name}-{version_id}"
        with defaults(self.spark, WRITE_SETTINGS):
            df.write.save(staging_path, self._file_format)
        lineage_json = json.dumps({**(lineage or {}), "edition": version_id})
        Location(self.spark, f"{staging_path}/{_LINEAGE_FILE}").write_text(lineage_json)
        if Location(self.spark, self._parent).holds(self._name):
            archive_path = f"{self._parent}/_replaced/{self._name}-before-{version_id}"
            Location(self.spark, self.path).move_to(archive_path)
        Location(self.spark, staging_path).move_to(self.path)
        return self.read(df.schema if self._file_format == "parquet" else None)

    def load_or_build(
        self, build: Callable[[], DataFrame], lineage: Lineage, refresh: bool = False
    ) -> DataFrame:
        """Read the table, rebuilding it on ``refresh``, if missing or on a ``lineage`` mismatch."""
        expected_lineage = json.loads(json.dumps(lineage))
        if (
            not refresh
            and self.exists()
            and (stored_lineage := self.recipe()) == stored_lineage | expected_lineage
        ):
            return self.read()
        return self.replace(build(), lineage)
