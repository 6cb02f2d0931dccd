"""Jobs that run iterative algorithms on the rating and similarity graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.functions.numbers import round_half_up
from tastekin.operators import graphs
from tastekin.operators.joins import join_lookup
from tastekin.operators.popularity import POPULAR_ABOVE
from tastekin.operators.similarity import cosine_links_with_counts
from tastekin.plans.common import (
    LIST_LENGTH,
    NUM_NEIGHBOURS,
    NUM_SIMILAR_ITEMS,
    SIMILARITY_THRESHOLD,
    select_movie_columns,
    movie_ratings,
    neighbour_table,
)
from tastekin.sources.workspace import InputLocations, Workspace


def taste_communities(
    spark: SparkSession,
    data: InputLocations,
    *,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Group users into connected components, linking pairs with cosine similarity >= ``threshold``.

    A community is identified by its smallest user id. Isolated users form singleton communities.
    """
    ratings = movie_ratings(Workspace(spark, data))
    edges = cosine_links_with_counts(ratings, "user", threshold).filter("partners > 0")
    all_users = ratings.selectExpr("user_id AS id").distinct()
    memberships = all_users.join(
        graphs.connected_components(edges), "id", "left"
    ).selectExpr("id AS user_id", "coalesce(component, id) AS community_id")
    sizes = memberships.groupBy("community_id").agg(F.count("*").alias("members"))
    return join_lookup(memberships, sizes, "community_id").select(
        "user_id", "community_id", "members"
    )


def dense_rating_core(
    spark: SparkSession,
    data: InputLocations,
    *,
    movies_above: int = 10,
    raters_above: int = POPULAR_ABOVE,
) -> DataFrame:
    """Iteratively prune users and movies until all that remain exceed the rating count limits."""
    core = graphs.find_dense_core(
        movie_ratings(Workspace(spark, data)), movies_above, raters_above
    )
    return select_movie_columns(
        core, "rating", "user_items AS user_movies", "item_raters AS movie_raters"
    )


def propagate_neighbour_scores(
    spark: SparkSession,
    data: InputLocations,
    *,
    rounds: int = 3,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend movies by propagating ratings over multiple hops of the neighbour graph."""
    ratings = movie_ratings(Workspace(spark, data))
    neighbours = neighbour_table(
        ratings, "user", NUM_NEIGHBOURS, min_sim=SIMILARITY_THRESHOLD
    )
    top_scores = graphs.propagate_ratings(
        neighbours, ratings, rounds, keep=0.5, best=length
    )
    return select_movie_columns(
        top_scores.filter(round_half_up("score") > 0), "rank", "score"
    )


def movie_graph_centrality(
    spark: SparkSession,
    data: InputLocations,
    *,
    similar: int = NUM_SIMILAR_ITEMS,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank centrality on the movie similarity graph, normalized to a mean of 1."""
    ratings = movie_ratings(Workspace(spark, data), "item")
    movies = ratings.selectExpr("item_id AS id").distinct()
    ranks = graphs.centrality(
        movies, neighbour_table(ratings, "item", similar), damping
    )
    return ranks.withColumnRenamed("id", "movie_id")
