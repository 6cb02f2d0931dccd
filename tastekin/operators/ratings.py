"""Validate and deduplicate raw ratings, and build views of the ratings table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum and maximum valid rating.
RATING_SCALE = (0.5, 5.0)

# Aggregations that deduplicate ratings per user and item. Structs sort nulls first, so "last"
# takes the latest timestamp and breaks ties by the higher rating.
DUPLICATE_RULES = {
    "avg": "avg(rating)",
    "last": "max(struct(timestamp, rating)).rating",
    "sum": "sum(rating)",
}


def select_valid_ratings(
    raw_df: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    timestamp: str | None = "timestamp",
    scale: tuple[float, float] = RATING_SCALE,
) -> DataFrame:
    """Select ``user_id, item_id, rating, timestamp`` for rows with non-null ids and in-range ratings."""
    return raw_df.select(
        F.col(user).alias("user_id"),
        F.col(item).alias("item_id"),
        F.col(rating).try_cast("double").alias("rating"),
        (F.col(timestamp) if timestamp else F.lit(None).cast("bigint")).alias(
            "timestamp"
        ),
    ).filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL"
        f" AND rating BETWEEN double({scale[0]}) AND double({scale[1]})"
    )


def repartition_by_id_range(
    df: DataFrame, id_cols: Sequence[str] = ("user_id", "item_id")
) -> DataFrame:
    """Range-partition by both ids, replacing the shuffle that deduplication would otherwise need.

    This co-locates a vector's entries unless there are too many for one task. Later per-vector
    aggregations then shuffle one row per vector instead of one from every task.
    """
    return df.repartitionByRange(*id_cols)


def deduplicate_ratings(df: DataFrame, duplicates: str = "avg") -> DataFrame:
    """Deduplicate valid rows to one rating per user and item using one of the ``DUPLICATE_RULES``."""
    if duplicates not in DUPLICATE_RULES:
        raise ValueError(f"duplicates must be one of {', '.join(DUPLICATE_RULES)}")
    rating = F.expr(DUPLICATE_RULES[duplicates]).alias("rating")
    return df.groupBy("user_id", "item_id").agg(rating)


def compare_duplicate_rules(df: DataFrame) -> DataFrame:
    """Return the row count (``copies``) and the rating under every rule for each user and item."""
    return df.groupBy("user_id", "item_id").agg(
        F.count("*").alias("copies"),
        *[
            F.expr(rule).alias(f"{name}_rating")
            for name, rule in DUPLICATE_RULES.items()
        ],
    )


def get_latest_ratings(df: DataFrame) -> DataFrame:
    """Return the latest rating and its timestamp for each user and item, as in the "last" rule."""
    latest = df.groupBy("user_id", "item_id").agg(
        F.expr("max(struct(timestamp, rating)) AS row")
    )
    return latest.select("user_id", "item_id", "row.rating", "row.timestamp")


def split_by_time(df: DataFrame, cutoff: int) -> DataFrame:
    """Average ratings per user and item, flagging ``held_out`` if any is at or after ``cutoff``."""
    return df.groupBy("user_id", "item_id").agg(
        F.avg("rating").alias("rating"),
        F.expr(f"coalesce(max(timestamp) >= {int(cutoff)}, false) AS held_out"),
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute each user's ``mean_rating``. A rating of 0 means unrated and is excluded."""
    return ratings.groupBy("user_id").agg(
        F.expr("avg(nullif(rating, 0)) AS mean_rating")
    )


def build_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's sorted item ids and their ratings, with the count, mean and L2 norm.

    This is an output format only. No operator depends on it, because its row size is unbounded.
    """
    vectors = ratings.groupBy("user_id").agg(
        F.expr("sort_array(collect_list(struct(item_id, rating))) AS history"),
        F.expr("count(*) AS rated"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr("sqrt(sum(rating * rating)) AS norm"),
    )
    array_exprs = ["history.item_id AS item_ids", "history.rating AS item_ratings"]
    return vectors.selectExpr("user_id", *array_exprs, "rated", "mean_rating", "norm")


def build_rating_matrix(
    ratings: DataFrame, item_columns: Mapping[str, Any]
) -> DataFrame:
    """Pivot ratings to one row per user. ``item_columns`` maps output column names to item ids."""
    pivot_cols = [
        F.avg(F.when(F.col("item_id") == F.lit(item_id), F.col("rating"))).alias(name)
        for name, item_id in item_columns.items()
    ]
    return ratings.groupBy("user_id").agg(*pivot_cols)
