"""Validate and upsert incoming CSV files, provided as ``file_name, line_no, line`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import parse_decimal, parse_bigint
from tastekin.functions.text import split_csv_line
from tastekin.operators.ranking import first_per_group
from tastekin.operators.ratings import RATING_SCALE

_LINE_COLUMNS = ("file_name", "line_no", "line")


def rating_lines(lines: DataFrame) -> DataFrame:
    """Parse lines from ``ratings_*`` files into typed columns and a validation ``status``.

    Fields are read by position and extra fields are ignored. Malformed values become null. Only
    the timestamp may be null in an ``ok`` line.
    """
    parsed = _parse_csv_records(lines, "ratings_").select(
        *_LINE_COLUMNS,
        parse_bigint(_get_trimmed_field(0)).alias("user_id"),
        parse_bigint(_get_trimmed_field(1)).alias("movie_id"),
        parse_decimal(_get_trimmed_field(2)).alias("rating"),
        parse_bigint(_get_trimmed_field(3)).alias("timestamp"),
    )
    status = (
        F.when(F.isnull("user_id"), "bad_user")
        .when(F.isnull("movie_id"), "bad_movie")
        .when(F.col("rating").between(*RATING_SCALE), "ok")
        .otherwise("bad_rating")
    )
    return parsed.withColumn("status", status)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse lines from ``movies_*`` files into id, title, genres and a validation ``status``."""
    movie_id = parse_bigint(_get_trimmed_field(0))
    status = (
        F.when(F.size("fields") != 3, "bad_field_count")
        .when(movie_id.isNull(), "bad_movie")
        .otherwise("ok")
    )
    return _parse_csv_records(lines, "movies_").select(
        *_LINE_COLUMNS,
        movie_id.alias("movie_id"),
        F.expr("nullif(get(fields, 1), '') AS title"),
        F.expr("nullif(get(fields, 2), '') AS genres"),
        status.alias("status"),
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status = 'ok'")


def filter_quarantined(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and the ``reason``."""
    return parsed.filter("status != 'ok'").selectExpr(
        *_LINE_COLUMNS, "status AS reason"
    )


def get_rating_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming ratings at least as recent as the stored ones, with their ``change`` type.

    Both inputs must have one row per user and movie. A null timestamp is treated as the oldest.
    """
    existing = stored.selectExpr(
        "user_id", "movie_id", "timestamp AS stored_at", "true AS known"
    )
    joined = incoming.join(existing, ["user_id", "movie_id"], "left")
    upserts = joined.filter("stored_at IS NULL OR timestamp >= stored_at")
    return _add_change_type(upserts, incoming.columns)


def get_movie_upserts(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest accepted line per movie as a catalogue row with its ``change`` type."""
    latest = first_per_group(
        lines, ["movie_id"], [F.desc("file_name"), F.desc("line_no")]
    )
    existing = stored.selectExpr("movie_id", "true AS known")
    return _add_change_type(latest.join(existing, "movie_id", "left"), stored.columns)


def apply_upserts(
    upserts: DataFrame, stored: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the full merged table: the upserts plus the unchanged stored rows."""
    unchanged = stored.join(upserts, list(key_columns), "left_anti").withColumn(
        "change", F.lit("kept")
    )
    return upserts.unionByName(unchanged)


def _add_change_type(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(*columns, "IF(known, 'updated', 'inserted') AS change")


def _parse_csv_records(lines: DataFrame, file_prefix: str) -> DataFrame:
    """Split the lines of matching files into ``fields``, skipping headers and blank lines."""
    matching_lines = lines.filter(F.col("file_name").startswith(file_prefix))
    records = matching_lines.filter("line_no != 1 AND trim(line) != ''")
    return records.withColumn("fields", split_csv_line("line"))


def _get_trimmed_field(position: int) -> Column:
    return F.trim(F.get("fields", position))
