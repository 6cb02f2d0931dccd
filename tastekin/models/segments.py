"""Audience segments: users clustered by the genres that they watch."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastekin.operators.joins import sized_join
from tastekin.operators.ranking import with_row_number
from tastekin.sources.scratch import stage, stage_counted

# What the catalogue says for a movie without genres.
NO_GENRE = "(none)"


def compute_genre_shares(watched: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user with any genre: the ``top_genre``, and a map of ``shares`` that sum to 1."""
    genres = movies.select(
        F.col("movie_id").alias("item_id"),
        F.array_except(F.split("genres", r"\|"), F.lit(["", NO_GENRE])).alias("genres"),
    )
    counts = (
        sized_join(watched, genres, movies.count(), ["item_id"], ["user_id"])
        .select("user_id", F.explode("genres").alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("movies"))
    )
    users = counts.groupBy("user_id").agg(
        F.expr("min(struct(-movies, genre)).genre AS top_genre"),
        F.expr("map_from_entries(collect_list(struct(genre, movies))) AS counts"),
        F.expr("sum(movies) AS total"),
    )
    return users.selectExpr(
        "user_id",
        "top_genre",
        "transform_values(counts, (genre, n) -> n / total) AS shares",
    )


def assign_segments(users: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Add the k-means ``segment`` of each user's ``shares``."""
    points = stage(users.join(_vectorise_shares(users), "user_id"))
    if len(points.select("features").distinct().take(2)) < 2:
        return users.withColumn("segment", F.lit(0))
    # Starting from random users gives segments of useful size, but may leave one of them empty.
    # The far-apart start seldom does, at the price of spending segments on outliers.
    for start in ("random", "k-means||"):
        kmeans = KMeans(k=segments, initMode=start, maxIter=60, tol=1e-3, seed=seed)
        model = kmeans.setPredictionCol("segment").fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            break
    return model.transform(points).drop("features")


def _vectorise_shares(users: DataFrame) -> DataFrame:
    """``user_id, features``: sparse vectors with a dimension per genre, however many there are."""
    shares = users.select("user_id", F.explode("shares").alias("genre", "share"))
    genres = with_row_number(shares.select("genre").distinct(), [], ["genre"], "place")
    genres, size = stage_counted(genres)
    placed = sized_join(shares, genres, size, ["genre"], ["user_id"]).groupBy("user_id")
    cells = placed.agg(
        F.expr("sort_array(collect_list(struct(place - 1 AS at, share))) AS cells")
    )
    # No SQL function builds a sparse vector, but its stored form can be read from JSON.
    stored = (
        f"struct(0 AS type, {size} AS size, cells.at AS indices, cells.share AS values)"
    )
    schema = StructType().add("v", VectorUDT())
    parsed = F.from_json(F.expr(f"to_json(struct({stored} AS v))"), schema)
    return cells.select("user_id", parsed["v"].alias("features"))


def describe_segments(users: DataFrame) -> DataFrame:
    """Per segment, its number of ``users`` and their ``mean_shares``."""
    sizes = users.groupBy("segment").agg(F.count("*").alias("users"))
    means = "map_from_entries(sort_array(collect_list(struct(genre, total / users))))"
    return (
        users.select("segment", F.explode("shares").alias("genre", "share"))
        .groupBy("segment", "genre")
        .agg(F.sum("share").alias("total"))
        .join(sizes, "segment")
        .groupBy("segment", "users")
        .agg(F.expr(means).alias("mean_shares"))
    )
