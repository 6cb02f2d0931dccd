"""Read input tables from Parquet, CSV, JSON Lines, text, the catalog or a previous job's output."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tastekin.sources.files import Location
from tastekin.sources.schemas import SCHEMAS
from tastekin.sources.scratch import stage
from tastekin.sources.store import StoredTable, is_stored_table

CATALOG_PREFIX = "table:"

_FORMAT_BY_SUFFIX = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "parquet": "parquet",
    "txt": "text",
}
READ_OPTIONS = {
    # Columns are matched by position, not by header name; quotes are escaped by doubling.
    "csv": {"header": "true", "escape": '"'},
    "json": {},
    "parquet": {},
    "text": {"lineSep": "\n"},
}


def read_table(
    spark: SparkSession,
    location: str,
    name: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the input table ``name`` with its declared schema.

    ``location`` is a file, a directory of files, a :class:`StoredTable`, or ``table:NAME`` for a
    table or view in the session catalog. ``column_mapping`` maps declared column names to source
    column names.
    """
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    source_names = column_mapping or {}
    schema = StructType(
        [
            StructField(source_names.get(f.name, f.name), f.dataType)
            for f in declared_schema
        ]
    )
    if location.startswith(CATALOG_PREFIX):
        df = _cast_to_schema(spark.table(location.removeprefix(CATALOG_PREFIX)), schema)
    elif is_stored_table(spark, location):
        stored_df = StoredTable(spark, location).read()
        df = _cast_to_schema(stored_df.withColumnRenamed("value", "line"), schema)
    elif (
        file_format := detect_format(spark, location)
    ) == "csv" and name == "csv_lines":
        df = read_numbered_lines(spark, location)
    else:
        df = spark.read.load(location, file_format, schema, **READ_OPTIONS[file_format])
    return df.select(schema.names).toDF(*declared_schema.names) if source_names else df


def detect_format(spark: SparkSession, location: str) -> str:
    """Infer the format from the first file's suffix, then the location's; default to Parquet."""
    first_file = next(Location(spark, location).names(), "")
    for name in (first_file, location.rstrip("/").rpartition("/")[2]):
        for suffix in reversed(name.lower().split(".")[1:]):
            if suffix in _FORMAT_BY_SUFFIX:
                return _FORMAT_BY_SUFFIX[suffix]
    return "parquet"


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as ``file_name, line_no, line``, with 1-based line numbers.

    Large files stay split across tasks: lines are numbered within their block, then offset by the
    cumulative line count of the preceding blocks.
    """
    lines = stage(
        spark.read.text(location).selectExpr(
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS row_id",
            "value AS line",
        )
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("row_id").alias("last_row_id")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = stage(blocks.withColumn("shift", cumulative_lines - F.col("last_row_id")))
    return lines.join(offsets, ["file_name", "block"]).selectExpr(
        "file_name", "row_id + shift AS line_no", "line"
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])
