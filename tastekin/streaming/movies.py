"""Streaming jobs over ratings and prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastekin.operators.measures import COSINE
from tastekin.operators.popularity import POPULAR_ABOVE
from tastekin.operators.ratings import deduplicate_ratings, select_valid_ratings
from tastekin.operators.scoring import predict
from tastekin.operators.serving import select_route_requests
from tastekin.operators.similarity import refresh_nearest
from tastekin.plans.common import (
    NUM_NEIGHBOURS,
    SIMILARITY_THRESHOLD,
    round_neighbour_weights,
    neighbour_table,
    materialize_ratings,
)
from tastekin.sources.scratch import stage
from tastekin.sources.workspace import InputLocations, Workspace
from tastekin.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    MicroBatch,
    read_input_stream,
    process_available_batches,
)

_PAIR = ["user_id", "item_id"]


def stream_movie_rating_stats(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each movie's rater count, mean, norm and popularity in ``movie_stats``.

    A user's newer rating of a movie replaces the older one, and stale ratings are ignored. Each
    batch applies deltas to the running totals, without reading the movie's other ratings.
    """
    workspace = Workspace(spark, data, out)
    updates = deduplicate_ratings(
        select_valid_ratings(read_input_stream(workspace, "ratings", batches)),
        duplicates="last",
    )
    ratings_table = workspace.table("newest_ratings", updates.schema)
    stats_table = workspace.table(
        "movie_stats",
        "movie_id bigint, raters bigint, total double, squares double,"
        " mean_rating double, norm double, popular boolean",
    )

    def process_batch(batch: MicroBatch) -> None:
        previous_ratings = batch.touched(batch.before(ratings_table), batch.rows, _PAIR)
        signed_ratings = batch.rows.selectExpr("*", "1L AS n").union(
            previous_ratings.selectExpr("*", "-1L")
        )
        deltas = signed_ratings.selectExpr(
            "item_id AS movie_id",
            "n AS raters",
            "n * rating AS total",
            "total * rating AS squares",
        )
        updated_stats = batch.add_counts(stats_table, deltas, ["movie_id"]).selectExpr(
            "*",
            "total / raters AS mean_rating",
            "sqrt(squares) AS norm",
            f"raters > {POPULAR_ABOVE} AS popular",
        )
        workspace.side_by_side(
            lambda: batch.upsert(stats_table, updated_stats, ["movie_id"]),
            lambda: batch.upsert(ratings_table, batch.rows, _PAIR),
        )

    process_available_batches(workspace, "movie_stats", updates, process_batch)
    return stats_table.read().drop("total", "squares")


def stream_user_neighbours(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    neighbours: int = NUM_NEIGHBOURS,
    threshold: float = SIMILARITY_THRESHOLD,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each user's nearest neighbours by cosine similarity in ``live_neighbours``.

    Each batch recomputes only the users it can affect, and removes stale neighbours. A small batch
    reads only the relevant ratings, looked up through ``mean_ratings`` and ``movie_raters``.
    """
    workspace = Workspace(spark, data, out)
    updates = deduplicate_ratings(
        select_valid_ratings(read_input_stream(workspace, "ratings", batches))
    )
    ratings_table = workspace.table("mean_ratings")
    raters_table = workspace.table("movie_raters")
    knn_table = workspace.table(
        "live_neighbours", "id bigint, other_id bigint, sim double, rank int"
    )

    def read_candidate_ratings(
        batch: MicroBatch, changed_users: DataFrame
    ) -> DataFrame:
        """Read ratings of users who share a movie with a changed user or its reverse neighbours."""
        reverse_neighbours = batch.touched(
            batch.before(knn_table), changed_users.toDF("other_id"), ["other_id"]
        )
        seed_ratings = batch.touched(
            ratings_table.read(),
            changed_users.union(reverse_neighbours.select("id")),
            ["user_id"],
        )
        co_raters = batch.touched(raters_table.read(), stage(seed_ratings), ["item_id"])
        return batch.touched(ratings_table.read(), stage(co_raters), ["user_id"])

    def process_batch(batch: MicroBatch) -> None:
        workspace.side_by_side(
            lambda: batch.upsert(ratings_table, batch.rows, _PAIR),
            lambda: batch.upsert(
                raters_table, batch.rows.select(_PAIR[::-1]), _PAIR[::-1]
            ),
        )
        changed_users = batch.rows.select("user_id").distinct()
        affected_users, updated_neighbours = refresh_nearest(
            stage(
                read_candidate_ratings(batch, changed_users)
                if batch.is_small
                else ratings_table.read()
            ),
            "user",
            COSINE,
            neighbours,
            previous=batch.before(knn_table),
            changed=changed_users,
            min_sim=threshold,
            whole=not batch.is_small,
        )
        batch.upsert(knn_table, updated_neighbours, ["id"], clear=affected_users)

    process_available_batches(workspace, "live_neighbours", updates, process_batch)
    return knn_table.read().selectExpr("id AS user_id", "other_id", "rank", "sim")


def stream_rating_predictions(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    refresh: bool = False,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Score each incoming prediction request once, appending to ``predictions``.

    ``served_ratings`` and ``served_neighbours`` are materialized before the stream starts, and are
    reused by later runs unless ``refresh`` is set.
    """
    workspace = Workspace(spark, data, out)
    ratings, recipe = materialize_ratings(workspace, "served_ratings", refresh)
    weights = workspace.result("served_neighbours").load_or_build(
        lambda: round_neighbour_weights(
            neighbour_table(
                ratings, "user", NUM_NEIGHBOURS, min_sim=SIMILARITY_THRESHOLD
            )
        ),
        recipe,
    )
    request_cols = ["request_id", "user_id", "movie_id"]
    requests = select_route_requests(
        read_input_stream(workspace, "api_requests", batches), "predict", *request_cols
    )
    predictions_table = workspace.table(
        "predictions",
        "request_id bigint, user_id bigint, movie_id bigint, support bigint, predicted double",
    )

    def process_batch(batch: MicroBatch) -> None:
        predictions = predict(
            batch.rows.withColumnRenamed("movie_id", "item_id"), weights, ratings
        )
        batch.append(
            predictions_table, predictions.withColumnRenamed("item_id", "movie_id")
        )

    process_available_batches(workspace, "predictions", requests, process_batch)
    return predictions_table.read()
