"""Movie recommenders and predictors with alternative neighbour selection or weighting.

Jobs that accept ``users`` (one id or a table with ``user_id``) compute neighbours and lists only
for those users. Any user can still be a neighbour, so their results match those of a full run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tastekin.functions.numbers import round_half_up
from tastekin.operators import copies, recommenders
from tastekin.operators.measures import DIRECTED_COSINE, PEARSON
from tastekin.operators.pairs import symmetrise_pairs, filter_by_ids
from tastekin.operators.popularity import POPULAR_ABOVE
from tastekin.operators.ranking import with_row_number
from tastekin.operators.recommenders import SCORE_PLACES
from tastekin.operators.scoring import predict, aggregate_votes
from tastekin.operators.serving import select_route_requests
from tastekin.operators.shortlists import score_all_unseen
from tastekin.plans.common import (
    LIST_LENGTH,
    NUM_NEIGHBOURS,
    NUM_SIMILAR_ITEMS,
    Users,
    build_targets,
    get_requesting_users,
    cosine_stages,
    select_movie_columns,
    movie_ratings,
    neighbour_table,
    materialize_ratings,
)
from tastekin.sources.scratch import stage
from tastekin.sources.workspace import InputLocations, Workspace

# Length of a Pearson list, and number of nearest neighbours whose rated movies are all candidates.
PEARSON_LIST_LENGTH = 20
CLOSEST = 2
# Number of individual ratings in a list of neighbour favourites.
FAVOURITES = 5

METHODS = ("pearson", "nearest", "favourites", "weighted_sum")


def recommend_directed_cosine(
    spark: SparkSession,
    data: InputLocations,
    *,
    neighbours: int = NUM_NEIGHBOURS,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend movies from neighbours who rated the co-rated movies higher than the user did."""
    ratings = movie_ratings(Workspace(spark, data))
    neighbours_df = neighbour_table(ratings, "user", neighbours, DIRECTED_COSINE)
    return select_movie_columns(
        recommenders.recommend_by_weighted_sum(neighbours_df, ratings, length),
        "rank",
        "score",
    )


def score_weighted_sum(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    neighbours: int = NUM_NEIGHBOURS,
    users: Users = None,
) -> DataFrame:
    """Score every unseen movie rated by a user's neighbours as the cosine-weighted sum of ratings.

    Writes ``user_ratings`` and ``user_neighbours``, and scores from temp views of the same names.
    """
    workspace = Workspace(spark, data, out)
    ratings, _ = materialize_ratings(workspace, "user_ratings", refresh=True)
    neighbours_df = neighbour_table(
        ratings, "user", neighbours, targets=build_targets(workspace, users)
    )
    neighbours_df = workspace.result("user_neighbours").replace(neighbours_df)
    ratings.createOrReplaceTempView("user_ratings")
    neighbours_df.createOrReplaceTempView("user_neighbours")
    return weighted_sums_of_tables(spark, "user_neighbours", "user_ratings")


def weighted_sums_of_tables(
    spark: SparkSession, neighbours: str, ratings: str
) -> DataFrame:
    """Compute :func:`score_weighted_sum` scores from two catalog tables with compatible schemas."""
    scores = score_all_unseen(spark.table(neighbours), spark.table(ratings))
    return select_movie_columns(scores, "support", "score")


def neighbour_favourites(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    length: int = FAVOURITES,
    users: Users = None,
    refresh: bool = False,
) -> DataFrame:
    """Return the highest ratings from each user's ten neighbours for movies the user has not rated.

    Persists ``cosine_ratings`` and, when run for all users, ``cosine_neighbours``. A rerun on the
    same input reuses them unless ``refresh`` is set.
    """
    workspace = Workspace(spark, data, out)
    ratings, lineage = materialize_ratings(workspace, "cosine_ratings", refresh)
    find_neighbours = partial(neighbour_table, ratings, "user", NUM_NEIGHBOURS)
    if users is None:
        neighbours_df = workspace.result("cosine_neighbours").load_or_build(
            find_neighbours, lineage
        )
    else:
        neighbours_df = find_neighbours(targets=build_targets(workspace, users))
    return recommenders.favourites(neighbours_df, ratings, length).selectExpr(
        "user_id", "rank", "item_id AS movie_id", "neighbour_id", "rating"
    )


def recommend_item_based(
    spark: SparkSession,
    data: InputLocations,
    *,
    similar: int = NUM_SIMILAR_ITEMS,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend the movies with the highest cosine similarity to those a user has rated."""
    ratings = movie_ratings(Workspace(spark, data))
    similar_items = stage(neighbour_table(ratings, "item", similar))
    recommendations = recommenders.recommend_by_similar_items(
        similar_items, ratings, length
    )
    return select_movie_columns(recommendations, "rank", "score", "support")


def recommend_nearest_neighbours(
    spark: SparkSession,
    data: InputLocations,
    *,
    neighbours: int = CLOSEST,
    users: Users = None,
) -> DataFrame:
    """Rank all unseen movies from a user's top Pearson neighbours by the nearest rater's rating."""
    workspace = Workspace(spark, data)
    candidates = _nearest_rater_candidates(
        movie_ratings(workspace), build_targets(workspace, users), neighbours
    )
    return select_movie_columns(
        candidates, "int(rank) AS rank", "rating", "neighbour_id"
    )


def recommend_pearson(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    length: int = PEARSON_LIST_LENGTH,
    popular_above: int = POPULAR_ABOVE,
    users: Users = None,
    refresh: bool = False,
) -> DataFrame:
    """Recommend popular, unseen movies using the ratings of all positively correlated users.

    Persists ``pearson_ratings``. A run for all users also persists ``user_copies``, which groups
    users with identical ratings, and ``positive_correlations`` between the groups' first and last
    members, one row per pair. A rerun on the same input reuses them unless ``refresh`` is set.
    """
    workspace = Workspace(spark, data, out)
    ratings, lineage = materialize_ratings(workspace, "pearson_ratings", refresh)
    if users is None:
        members = workspace.result("user_copies").load_or_build(
            lambda: copies.find_duplicate_users(ratings), lineage
        )
        pairs = workspace.result("positive_correlations").load_or_build(
            lambda: copies.correlate_representatives(ratings, members), lineage
        )
        target_members = members
        positive_neighbours = copies.add_neighbour_weights(
            symmetrise_pairs(pairs, "sim"), members
        )
    else:
        members = stage(copies.find_duplicate_users(ratings))
        target_members = filter_by_ids(members, build_targets(workspace, users))
        positive_neighbours = stage(
            copies.find_leader_links(ratings, members, target_members)
        )
    # Users with identical ratings get identical recommendations, so score each group only once.
    group_recommendations = recommenders.recommend_by_rounded_prediction(
        positive_neighbours, ratings, length, popular_above
    )
    recommendations = copies.expand_to_members(
        group_recommendations, target_members, "user_id", "item_id"
    )
    return select_movie_columns(recommendations, "rank", "score", "support")


def recommend_chosen_users(
    spark: SparkSession,
    data: InputLocations,
    *,
    users: Users = None,
    methods: Sequence[str] = METHODS,
    view_prefix: str = "chosen_",
) -> DataFrame:
    """Run several neighbour-based methods for the requested users and union the results.

    The methods correspond to :func:`recommend_pearson`, :func:`recommend_nearest_neighbours`,
    :func:`neighbour_favourites` and :func:`score_weighted_sum`. ``users`` defaults to all users
    with a ``recommend`` request. The temp views ``ratings``, ``norms``, ``dot_products`` and
    ``similarities``, each prefixed with ``view_prefix``, expose the cosine computation to SQL.
    """
    if isinstance(methods, str) or not methods or not set(methods) <= set(METHODS):
        raise ValueError(
            f"methods must be a list out of {', '.join(METHODS)}, got {methods!r}"
        )
    workspace = Workspace(spark, data)
    ratings, targets = workspace.side_by_side(
        lambda: movie_ratings(workspace), lambda: get_requesting_users(workspace, users)
    )
    for name, df in cosine_stages(ratings, targets).items():
        df.createOrReplaceTempView(view_prefix + name)
    if {"favourites", "weighted_sum"} & set(methods):
        neighbours_df = stage(
            neighbour_table(ratings, "user", NUM_NEIGHBOURS, targets=targets)
        )

    def recommend_by_method(method: str) -> DataFrame:
        if method == "pearson":
            positive_neighbours = stage(
                copies.find_positive_neighbours(ratings, targets)
            )
            recommendations = recommenders.recommend_by_rounded_prediction(
                positive_neighbours, ratings, PEARSON_LIST_LENGTH
            )
        elif method == "nearest":
            recommendations = _nearest_rater_candidates(ratings, targets, CLOSEST)
        elif method == "favourites":
            recommendations = recommenders.favourites(
                neighbours_df, ratings, FAVOURITES
            )
        else:
            scores = (
                aggregate_votes(neighbours_df, ratings)
                .filter("NOT seen")
                .withColumnRenamed("weighted_sum", "score")
            )
            recommendations = with_row_number(
                scores, ["user_id"], [round_half_up("score").desc(), "item_id"], "rank"
            )
        return recommendations.withColumnRenamed("rating", "score").selectExpr(
            "user_id",
            f"'{method}' AS method",
            "int(rank) AS rank",
            "item_id AS movie_id",
            "score",
        )

    method_results = workspace.side_by_side(
        *(partial(recommend_by_method, method) for method in dict.fromkeys(methods))
    )
    return reduce(DataFrame.union, method_results)


def predict_requested_pearson(spark: SparkSession, data: InputLocations) -> DataFrame:
    """Predict each requested rating from all positively correlated users who rated the movie."""
    workspace = Workspace(spark, data)
    requests = select_route_requests(
        workspace.read("api_requests"), "predict", "user_id", "movie_id"
    ).dropna()
    ratings, requested_pairs = workspace.side_by_side(
        lambda: movie_ratings(workspace),
        lambda: stage(requests.toDF("user_id", "item_id")),
    )
    positive_neighbours = stage(
        copies.find_positive_neighbours(
            ratings, requested_pairs.select("user_id").distinct()
        )
    )
    predictions = predict(requested_pairs, positive_neighbours, ratings)
    predictions = predictions.withColumn(
        "predicted", round_half_up("predicted", SCORE_PLACES)
    )
    return select_movie_columns(predictions, "support", "predicted")


def predict_all_movies(
    spark: SparkSession, data: InputLocations, *, rules: Sequence[str] = ()
) -> DataFrame:
    """Predict ratings for all movies that can be scored for each user with a ``recommend`` request.

    The ``unhot`` rule filters out unpopular movies; ``rated`` filters out those the user has rated.
    """
    recommenders.validate_filter_rules(rules)
    workspace = Workspace(spark, data)
    requests = select_route_requests(
        workspace.read("api_requests"), "recommend", "user_id"
    )
    ratings, targets = workspace.side_by_side(
        lambda: movie_ratings(workspace), lambda: stage(requests)
    )
    positive_neighbours = stage(copies.find_positive_neighbours(ratings, targets))
    predictions = recommenders.predict_all(positive_neighbours, ratings, rules)
    return select_movie_columns(predictions, "predicted", "popular", "unseen")


def _nearest_rater_candidates(
    ratings: DataFrame, targets: DataFrame | None, neighbours: int
) -> DataFrame:
    neighbours_df = neighbour_table(
        ratings, "user", neighbours, PEARSON, targets=targets
    )
    return recommenders.recommend_by_nearest_rater(neighbours_df, ratings)
