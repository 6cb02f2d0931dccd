"""Jobs for offline evaluation of recommenders and their parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastekin.functions.numbers import SMALLEST_POSITIVE
from tastekin.operators import evaluation, recommenders
from tastekin.operators.measures import COOCCURRENCE, COSINE, JACCARD, PEARSON
from tastekin.operators.popularity import popular_items, popular_unseen
from tastekin.operators.similarity import nearest_per_measure
from tastekin.plans.common import (
    MIN_FAVOURITE_RATING,
    HOLDOUT_CUTOFF,
    LIST_LENGTH,
    NUM_NEIGHBOURS,
    MIN_SUPPORT,
    movie_ratings,
    neighbour_table,
    train_holdout_split,
)
from tastekin.sources.scratch import stage
from tastekin.sources.workspace import InputLocations, Workspace


def holdout_prediction_error(
    spark: SparkSession,
    data: InputLocations,
    *,
    cutoff: int = HOLDOUT_CUTOFF,
    sizes: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Compute prediction error on the holdout ratings for each cosine neighbourhood size."""
    training, held_out = train_holdout_split(Workspace(spark, data), cutoff)
    targets = held_out.select("user_id").distinct()
    neighbours = stage(neighbour_table(training, "user", max(sizes), targets=targets))
    return evaluation.evaluate_predictions(held_out, neighbours, training, sizes)


def holdout_ranking_quality(
    spark: SparkSession,
    data: InputLocations,
    *,
    cutoff: int = HOLDOUT_CUTOFF,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Compare weighted-sum, weighted-mean and popularity lists by recall on holdout favourites."""
    workspace = Workspace(spark, data)
    training, held_out = train_holdout_split(workspace, cutoff)
    training_users = training.select("user_id").distinct()
    favourites = stage(
        held_out.filter(f"rating >= {MIN_FAVOURITE_RATING}").join(
            training_users, "user_id"
        )
    )
    eval_users = favourites.select("user_id").distinct()

    def recommend_from_neighbours() -> dict[str, DataFrame]:
        limits = {"min_sim": SMALLEST_POSITIVE, "targets": eval_users}
        neighbours = stage(neighbour_table(training, "user", NUM_NEIGHBOURS, **limits))
        return {
            "weighted_sum": recommenders.recommend_by_weighted_sum(
                neighbours, training, length
            ),
            "weighted_mean": recommenders.recommend_by_weighted_mean(
                neighbours, training, length, MIN_SUPPORT
            ),
        }

    neighbour_recs, popular_recs = workspace.side_by_side(
        recommend_from_neighbours,
        lambda: popular_unseen(
            eval_users, training, popular_items(training, 0), length
        ),
    )
    return evaluation.evaluate_rankings(
        {**neighbour_recs, "popular": popular_recs}, favourites
    )


def neighbour_threshold_sweep(
    spark: SparkSession,
    data: InputLocations,
    *,
    percents: Sequence[int] = tuple(range(10, 100, 10)),
) -> DataFrame:
    """Count the users who have neighbours at each cosine similarity threshold."""
    return evaluation.sweep_thresholds(movie_ratings(Workspace(spark, data)), percents)


def similarity_measure_agreement(
    spark: SparkSession, data: InputLocations, *, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Measure the overlap in user neighbours between cosine, Pearson, Jaccard and co-occurrence."""
    measures = (COOCCURRENCE, COSINE, JACCARD, PEARSON)
    links = nearest_per_measure(
        movie_ratings(Workspace(spark, data)), "user", measures, neighbours
    )
    return evaluation.compute_link_agreement(
        links, [measure.name for measure in measures]
    )
