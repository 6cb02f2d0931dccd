"""The main user-based cosine movie recommender and the jobs built on its recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.functions.numbers import round_half_up
from tastekin.operators import recommenders
from tastekin.operators.deliveries import filter_accepted, rating_lines
from tastekin.operators.joins import join_lookup
from tastekin.operators.measures import COSINE
from tastekin.operators.popularity import (
    POPULAR_ABOVE,
    fill_with_popular,
    popular_items,
    popular_unseen,
)
from tastekin.operators.ranking import top_items
from tastekin.operators.ratings import deduplicate_ratings, select_valid_ratings
from tastekin.operators.recommenders import SCORE_PLACES
from tastekin.operators.scoring import aggregate_votes
from tastekin.operators.similarity import refresh_nearest
from tastekin.plans.common import (
    LIST_LENGTH,
    NUM_NEIGHBOURS,
    MIN_SUPPORT,
    SIMILARITY_THRESHOLD,
    Users,
    round_neighbour_weights,
    get_requesting_users,
    cosine_stages,
    select_movie_columns,
    movie_ratings,
    neighbour_table,
)
from tastekin.plans.loading import profile_inputs
from tastekin.sources.scratch import stage, stage_counted
from tastekin.sources.workspace import InputLocations, Workspace


def recommend_user_cosine(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    neighbours: int = NUM_NEIGHBOURS,
    threshold: float = SIMILARITY_THRESHOLD,
    support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Save each user's top unseen movies, scored from cosine neighbours, with their titles.

    Movies are ranked before the join to the catalogue, so a movie missing from it leaves a gap in
    the ranks. Writes ``recommendations``, and the statistics of both inputs to ``input_profile``.
    """
    workspace = Workspace(spark, data, out)

    def write_recommendations() -> DataFrame:
        ratings = movie_ratings(workspace)
        neighbours_df = _cosine_neighbours(ratings, neighbours, threshold)
        recommendations = _recommend_with_titles(
            workspace, neighbours_df, ratings, support, length
        )
        output_df = select_movie_columns(
            recommendations, "rank", "score", "support", "title"
        )
        return workspace.result("recommendations").replace(output_df)

    def write_input_profile() -> None:
        workspace.result("input_profile").replace(profile_inputs(spark, data))

    return workspace.side_by_side(write_recommendations, write_input_profile)[0]


def recommend_requested_users(
    spark: SparkSession,
    data: InputLocations,
    *,
    users: Users = None,
    view_prefix: str = "requested_",
) -> DataFrame:
    """Recommend movies, with titles, to the requested users and expose each step as a temp view.

    ``users`` is one id or a table with ``user_id``; it defaults to all users with a ``recommend``
    request. Neighbours and movies are ranked on values rounded to two decimal places. Registers the
    views ``ratings``, ``movies``, ``norms``, ``dot_products``, ``similarities``, ``neighbours`` and
    ``top_movies``, each prefixed with ``view_prefix``.
    """
    workspace = Workspace(spark, data)
    ratings, targets = workspace.side_by_side(
        lambda: movie_ratings(workspace), lambda: get_requesting_users(workspace, users)
    )
    neighbour_filters = {"min_sim": SIMILARITY_THRESHOLD, "targets": targets}
    neighbours_df, views = workspace.side_by_side(
        lambda: neighbour_table(
            ratings, "user", NUM_NEIGHBOURS, places=2, **neighbour_filters
        ),
        lambda: cosine_stages(ratings, targets),
    )
    weights = round_neighbour_weights(neighbours_df, places=2)
    candidates = aggregate_votes(weights, ratings).filter(
        f"NOT seen AND support >= {MIN_SUPPORT}"
    )
    scores = candidates.withColumn(
        "score", round_half_up("weighted_mean", SCORE_PLACES)
    )
    views |= {
        "movies": workspace.read("movies"),
        "neighbours": weights.toDF("user_id", "other_id", "weight", "rank"),
        "top_movies": select_movie_columns(
            top_items(scores, LIST_LENGTH), "rank", "score", "support"
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(view_prefix + name)
    return spark.sql(
        """SELECT user_id, movie_id, rank, score, title
           FROM IDENTIFIER(:top_movies) JOIN IDENTIFIER(:movies) USING (movie_id)""",
        args={name: view_prefix + name for name in ("top_movies", "movies")},
    )


def explain_recommendations(spark: SparkSession, data: InputLocations) -> DataFrame:
    """Return each neighbour's contribution to each of the main job's recommendations."""
    workspace = Workspace(spark, data)
    ratings = movie_ratings(workspace)
    neighbours_df = stage(_cosine_neighbours(ratings))
    contributions = recommenders.explain_scores(
        _recommend_with_titles(workspace, neighbours_df, ratings),
        round_neighbour_weights(neighbours_df),
        ratings,
    )
    return select_movie_columns(
        contributions, "neighbour_id", "weight", "rating", "contribution", "share"
    )


def recommend_with_fallback(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Pad each user's recommendations from the main job with popular movies they have not rated.

    Writes ``filled_lists``, with one row per user.
    """
    workspace = Workspace(spark, data, out)
    ratings = movie_ratings(workspace)
    popular = popular_items(ratings).join(
        _read_movie_titles(workspace), "item_id", "left_semi"
    )
    recommendations, fallback_items = workspace.side_by_side(
        lambda: _recommend_with_titles(
            workspace, _cosine_neighbours(ratings), ratings, length=length
        ),
        lambda: popular_unseen(
            ratings.select("user_id").distinct(), ratings, popular, length
        ),
    )
    filled_df = stage(fill_with_popular(recommendations, fallback_items, length))
    workspace.result("filled_lists").replace(
        recommenders.collect_item_lists(filled_df, "movie_ids")
    )
    return select_movie_columns(
        filled_df, "rank", "IF(filled, 'popular', 'neighbours') AS source", "score"
    )


def popular_unseen_movies(
    spark: SparkSession,
    data: InputLocations,
    *,
    length: int = LIST_LENGTH,
    more_than: int = POPULAR_ABOVE,
) -> DataFrame:
    """Return the top popular movies that each user has not rated, ranked by number of raters."""
    ratings = movie_ratings(Workspace(spark, data))
    users = ratings.select("user_id").distinct()
    recommendations = popular_unseen(
        users, ratings, popular_items(ratings, more_than), length
    )
    return select_movie_columns(recommendations, "rank", "raters")


def refresh_recommendations(
    spark: SparkSession, data: InputLocations, out: str | None = None
) -> DataFrame:
    """Incrementally update the stored lists from incoming rating files and return the changes.

    Only users whose own or whose neighbours' ratings changed are rescored, but the lists match
    those of a full run. A redelivered file replaces its previously applied lines. Maintains
    ``current_lists``, ``current_neighbours``, the ``list_changes`` report and ``applied_lines``.
    ``applied_lines`` is written last and commits the others, so retrying an interrupted run
    produces the same report and rerunning a completed one is a no-op.
    """
    workspace = Workspace(spark, data, out)
    base_ratings = select_valid_ratings(workspace.read("ratings"))
    incoming_lines = filter_accepted(rating_lines(workspace.read("csv_lines"))).drop(
        "line", "status"
    )
    lists_store = workspace.table("current_lists")
    neighbours_store = workspace.table("current_neighbours")
    applied_store = workspace.table("applied_lines", incoming_lines.schema)

    def build_lists(neighbours_df: DataFrame, ratings: DataFrame) -> DataFrame:
        return recommenders.collect_item_lists(
            _recommend_with_titles(workspace, neighbours_df, ratings), "movie_ids"
        )

    def build_initial_lists() -> DataFrame:
        ratings = stage(deduplicate_ratings(base_ratings))
        neighbours_df = neighbour_table(
            ratings, "user", NUM_NEIGHBOURS, min_sim=SIMILARITY_THRESHOLD
        )
        return build_lists(neighbours_store.replace(neighbours_df, version=0), ratings)

    def ingest_lines() -> tuple[DataFrame, int, DataFrame]:
        files = workspace.read("csv_lines", "file_name").distinct()
        previous_lines = join_lookup(
            applied_store.read(), files, "file_name", "left_semi"
        ).select(incoming_lines.columns)
        changed_lines = (
            incoming_lines.union(previous_lines)
            .groupBy(incoming_lines.columns)
            .count()
            .filter("count = 1")
        )
        merged_lines = join_lookup(
            applied_store.read(), files, "file_name", "left_anti"
        ).unionByName(incoming_lines)
        return *stage_counted(changed_lines), stage(
            deduplicate_ratings(base_ratings.union(select_valid_ratings(merged_lines)))
        )

    _, (changed_lines, changed_line_count, ratings) = workspace.side_by_side(
        lambda: lists_store.load_or_build(build_initial_lists), ingest_lines
    )
    committed_version = applied_store.version() or 0
    affected_users, neighbours_df = refresh_nearest(
        ratings,
        "user",
        COSINE,
        NUM_NEIGHBOURS,
        previous=neighbours_store.read(as_of=committed_version),
        changed=changed_lines.select("user_id").distinct(),
        min_sim=SIMILARITY_THRESHOLD,
    )
    neighbours_df = stage(neighbours_df)
    previous_lists = lists_store.read(as_of=committed_version).join(
        affected_users.toDF("user_id"), "user_id", "left_semi"
    )
    changes = stage(
        recommenders.diff_lists(previous_lists, build_lists(neighbours_df, ratings))
    )
    if changed_line_count:
        workspace.result("list_changes").replace(changes)
        version = lists_store.version() + 1
        line_keys = ["file_name", "line_no"]
        updated_lists = changes.filter("change != 'removed'").selectExpr(
            "user_id", "new_list movie_ids"
        )
        lists_store.upsert(updated_lists, ["user_id"], version, clear=changes)
        neighbours_store.upsert(neighbours_df, ["id"], version, clear=affected_users)
        applied_store.upsert(
            incoming_lines.join(changed_lines, line_keys, "left_semi"),
            line_keys,
            version,
            clear=changed_lines,
        )
    return changes


def _cosine_neighbours(
    ratings: DataFrame, k: int = NUM_NEIGHBOURS, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    return neighbour_table(ratings, "user", k, min_sim=threshold)


def _read_movie_titles(workspace: Workspace) -> DataFrame:
    return workspace.read("movies").select(F.col("movie_id").alias("item_id"), "title")


def _recommend_with_titles(
    workspace: Workspace,
    neighbours: DataFrame,
    ratings: DataFrame,
    support: int = MIN_SUPPORT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    recommendations = recommenders.recommend_by_weighted_mean(
        round_neighbour_weights(neighbours), ratings, length, support
    )
    return recommendations.withColumn(
        "score", round_half_up("score", SCORE_PLACES)
    ).join(_read_movie_titles(workspace), "item_id")
