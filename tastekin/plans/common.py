"""Common input and output steps shared by the movie rating jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastekin.functions.numbers import round_half_up
from tastekin.operators.measures import COSINE, SimilarityMeasure
from tastekin.operators.pairs import AXES, to_vector_entries, compute_vector_totals
from tastekin.operators.ratings import (
    deduplicate_ratings,
    repartition_by_id_range,
    split_by_time,
    select_valid_ratings,
)
from tastekin.operators.serving import select_route_requests
from tastekin.operators.similarity import nearest, similar_to_targets
from tastekin.sources.published import Lineage
from tastekin.sources.scratch import stage
from tastekin.sources.workspace import Workspace

# Defaults for the main recommender: neighbours per user, minimum cosine similarity, decimal places
# for neighbour weights, minimum neighbours who rated a movie, and recommendations per user.
NUM_NEIGHBOURS = 10
SIMILARITY_THRESHOLD = 0.6
WEIGHT_PLACES = 4
MIN_SUPPORT = 2
LIST_LENGTH = 10

# Number of similar items to keep per item.
NUM_SIMILAR_ITEMS = 50

# Ratings at or after this timestamp (2023-07-01 UTC) are held out for evaluation.
HOLDOUT_CUTOFF = 1688169600
# Minimum rating for a movie to count as a favourite.
MIN_FAVOURITE_RATING = 4.0

#: A single user id, or a DataFrame with a ``user_id`` column.
Users = int | DataFrame | None


def movie_ratings(workspace: Workspace, axis: str = "user") -> DataFrame:
    """Return valid ratings, averaged per user and movie and staged for scans along ``axis``."""
    return stage(
        deduplicate_ratings(
            repartition_by_id_range(
                select_valid_ratings(workspace.read("ratings")), AXES[axis]
            )
        )
    )


def materialize_ratings(
    workspace: Workspace, table_name: str, refresh: bool
) -> tuple[DataFrame, Lineage]:
    """Load or build the cleaned ratings; also return lineage for tables derived only from them."""
    table = workspace.result(table_name)
    ratings = table.load_or_build(
        lambda: deduplicate_ratings(
            repartition_by_id_range(select_valid_ratings(workspace.read("ratings")))
        ),
        workspace.sources("ratings"),
        refresh,
    )
    return ratings, {table_name: table.recipe()["edition"]}


def build_targets(workspace: Workspace, users: Users) -> DataFrame | None:
    """Return the distinct target user ids, or None (all users) if ``users`` is None."""
    if isinstance(users, DataFrame):
        return stage(users.select("user_id").distinct())
    return (
        None
        if users is None
        else workspace.spark.range(users, users + 1).toDF("user_id")
    )


def get_requesting_users(workspace: Workspace, users: Users) -> DataFrame:
    """Return the given users, defaulting to all users who sent a ``recommend`` request."""
    if users is None:
        users = select_route_requests(
            workspace.read("api_requests"), "recommend", "user_id"
        )
    return build_targets(workspace, users)


def train_holdout_split(
    workspace: Workspace, cutoff: int
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into a training set (before ``cutoff``) and a holdout set."""
    ratings = stage(
        split_by_time(
            repartition_by_id_range(select_valid_ratings(workspace.read("ratings"))),
            cutoff,
        )
    )
    training = ratings.filter("NOT held_out")
    held_out = ratings.filter("held_out")
    return training.drop("held_out"), held_out.drop("held_out")


def neighbour_table(
    ratings: DataFrame, axis: str, k: int, measure: SimilarityMeasure = COSINE, **limits
) -> DataFrame:
    """Return neighbours as ``id, other_id, sim, rank``, passing ``limits`` to :func:`nearest`."""
    return nearest(ratings, axis, measure, k, **limits).select(
        "id", "other_id", "sim", "rank"
    )


def cosine_stages(ratings: DataFrame, targets: DataFrame) -> dict[str, DataFrame]:
    """Return each step of the target users' cosine computation, keyed by SQL view name."""
    pairs = similar_to_targets(ratings, "user", COSINE, min_sim=None, targets=targets)
    return {
        "ratings": select_movie_columns(ratings, "rating"),
        "norms": compute_vector_totals(
            to_vector_entries(ratings, "user"), ["norm"]
        ).toDF("user_id", "norm"),
        "dot_products": pairs.selectExpr("id AS user_id", "other_id", "dot"),
        "similarities": pairs.selectExpr("id AS user_id", "other_id", "sim"),
    }


def round_neighbour_weights(
    neighbours: DataFrame, places: int = WEIGHT_PLACES
) -> DataFrame:
    """Round ``sim`` to ``places`` decimals for use as the weight of each neighbour's ratings."""
    return neighbours.withColumn("sim", round_half_up("sim", places))


def select_movie_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``user_id``, ``item_id`` as ``movie_id``, and any extra columns or SQL expressions."""
    return df.selectExpr("user_id", "item_id AS movie_id", *columns)
