"""Nested film and user documents. An id may have several versions, ordered by ``doc_no``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import parse_decimal, parse_digits
from tastekin.operators.joins import join_lookup
from tastekin.operators.ranking import first_per_group, with_row_number

# Films from before this year are filtered out.
FIRST_YEAR = 2012
# Users with more watched entries than this are considered active.
ACTIVE_USER_THRESHOLD = 100
# Array columns used as a film's content features.
FEATURE_COLUMNS = ("directors", "screenwriters", "casts", "types", "tags")


def get_latest_documents(documents: DataFrame) -> DataFrame:
    return first_per_group(documents, ["id"], [F.desc("doc_no")])


def get_earliest_documents(documents: DataFrame) -> DataFrame:
    return first_per_group(documents, ["id"], ["doc_no"])


def distinct_ids(documents: DataFrame, alias: str = "id") -> DataFrame:
    return documents.select(F.col("id").alias(alias)).distinct()


def filter_stored(df: DataFrame, id_column: str, documents: DataFrame) -> DataFrame:
    """Return the rows whose ``id_column`` matches a document id."""
    return join_lookup(df, distinct_ids(documents, id_column), id_column, "left_semi")


def filter_not_stored(df: DataFrame, id_column: str, documents: DataFrame) -> DataFrame:
    """Return the rows whose ``id_column`` does not match any document id."""
    return join_lookup(df, distinct_ids(documents, id_column), id_column, "left_anti")


def assign_doc_numbers(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign unique ``doc_no`` values above the stored maximum and cast to the stored schema."""
    max_doc_no = stored.agg(F.expr("coalesce(max(doc_no), 0L)")).scalar()
    documents = incoming.withColumn(
        "doc_no", max_doc_no + 1 + F.monotonically_increasing_id()
    )
    return documents.select(
        [F.col(field.name).cast(field.dataType) for field in stored.schema]
    )


def index_ids(documents: DataFrame, group_columns: list[str]) -> DataFrame:
    """Count ``documents`` per group and id, and assign a dense ``position`` in first-seen order."""
    ids = documents.groupBy(*group_columns, "id").agg(
        F.min("doc_no").alias("first_no"), F.count("*").alias("documents")
    )
    return with_row_number(ids, group_columns, ["first_no"], "position").selectExpr(
        *group_columns, "id", "position - 1 AS position", "documents"
    )


def get_recent_films(films: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return each film's latest document, with parsed year and rate, from ``first_year`` on."""
    typed = get_latest_documents(films).withColumns(
        {
            "year": parse_digits(F.trim("year"), 4, 4),
            "rate": parse_decimal(F.trim("rate")),
        }
    )
    return typed.filter(F.col("year") >= first_year)


def extract_film_features(films: DataFrame) -> DataFrame:
    """Return distinct ``id, trait`` features from each film's latest document.

    Each ``trait`` is prefixed with the name of its source column.
    """
    feature_arrays = (
        f"transform(filter(coalesce({name}, array()), text -> text != ''), t -> '{name}:' || t)"
        for name in FEATURE_COLUMNS
    )
    feature_expr = (
        f"explode(array_distinct(concat({', '.join(feature_arrays)}))) AS trait"
    )
    return get_latest_documents(films).selectExpr("id", feature_expr)


def watched_count() -> Column:
    """Return the length of a user's watched list, without filtering any entries."""
    return F.expr("coalesce(array_size(collect_movie), 0)")


def filter_active_users(
    users: DataFrame, threshold: int = ACTIVE_USER_THRESHOLD
) -> DataFrame:
    return users.filter(watched_count() > threshold)


def explode_watched_entries(users: DataFrame) -> DataFrame:
    """Explode each user's latest watched list into ``user_id, position, item_id, score`` rows."""
    entries = get_latest_documents(users).select(
        F.col("id").alias("user_id"),
        F.posexplode("collect_movie").alias("position", "entry"),
    )
    entries = entries.selectExpr(
        "user_id", "position", "entry.id AS item_id", "entry.score"
    )
    return entries.filter("item_id IS NOT NULL")


def extract_watched_ratings(users: DataFrame) -> DataFrame:
    """Return the last watched entry per user and film as a rating, if its score is 1 to 5."""
    entries = explode_watched_entries(users).groupBy("user_id", "item_id")
    return entries.agg(F.expr("max_by(score, position) AS rating")).filter(
        "rating BETWEEN 1 AND 5"
    )


def get_list_memberships(users: DataFrame) -> DataFrame:
    """Return ``watched``, ``wished`` and ``watching`` flags per user and listed ``item_id``."""
    lists = (
        "map('watched', collect_movie.id, 'wished', wish_movie, 'watching', do_movie)"
    )
    entries = (
        get_latest_documents(users)
        .selectExpr("id AS user_id", f"explode({lists}) AS (list, films)")
        .selectExpr("user_id", "list", "explode(films) AS item_id")
        .filter("item_id IS NOT NULL")
    )
    list_names = ("watched", "wished", "watching")
    flags = [F.expr(f"bool_or(list = '{name}') AS {name}") for name in list_names]
    return entries.groupBy("user_id", "item_id").agg(*flags)


def assemble_users(profiles: DataFrame, entries: DataFrame) -> DataFrame:
    """Nest list entries under each profile in page order. Missing lists become empty arrays."""

    def collect_entries(list_type: str, value_expr: str) -> Column:
        entry = f"IF(list_type = '{list_type}', struct(start, url, position, {value_expr} AS v), NULL)"
        return F.expr(f"sort_array(collect_list({entry})).v AS {list_type}_movie")

    lists = entries.groupBy(F.col("user_id").alias("id")).agg(
        collect_entries("collect", "struct(film_id AS id, score)"),
        collect_entries("wish", "film_id"),
        collect_entries("do", "film_id"),
    )
    list_exprs = [f"coalesce({name}, array()) AS {name}" for name in lists.columns[1:]]
    return profiles.join(lists, "id", "left").selectExpr(*profiles.columns, *list_exprs)
