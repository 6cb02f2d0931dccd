"""Recommenders that rank items using ratings and a nearest-neighbour table."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import round_half_up
from tastekin.operators.joins import (
    JoinStats,
    join_lookup,
    expand,
    fits_broadcast,
    compute_join_stats,
)
from tastekin.operators.parcels import ProductSpec
from tastekin.operators.popularity import POPULAR_ABOVE, popular_items
from tastekin.operators.ranking import (
    collect_in_rank_order,
    with_row_number,
    top_items,
    top_k,
)
from tastekin.operators.ratings import user_means
from tastekin.operators.scoring import (
    exclude_seen,
    build_item_candidates,
    supporting_ratings,
    aggregate_votes,
    aggregate_similar_item_votes,
    build_vote_entries,
)
from tastekin.operators.shortlists import (
    Shortlist,
    select_top_unseen,
    exceeds_broadcast_limit,
)
from tastekin.operators.tiles import can_tile, multiply_tiled
from tastekin.session import group_limit
from tastekin.sources.scratch import stage

# Number of decimal places in reported rating predictions.
SCORE_PLACES = 2

# Candidate filters, named for what they remove: unpopular items, and those the user has rated.
FILTER_RULES = {"unhot": "popular", "rated": "unseen"}


def recommend_by_weighted_mean(
    neighbours: DataFrame, ratings: DataFrame, n: int, min_support: int
) -> DataFrame:
    """Return the top ``n`` unseen items by predicted rating, each rated by enough neighbours."""
    return select_top_unseen(
        neighbours, ratings, Shortlist("weighted_mean", n, max(min_support, 1))
    )


def recommend_by_weighted_sum(
    neighbours: DataFrame, ratings: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unseen items by ``sum(sim * rating)``, which rewards neighbour agreement."""
    return select_top_unseen(neighbours, ratings, Shortlist("weighted_sum", n))


def recommend_by_similar_items(
    item_neighbours: DataFrame, ratings: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unseen items by total rating-weighted similarity to the user's liked items."""
    return _shortlist_similar_items(
        item_neighbours, ratings, Shortlist("weighted_sum", n)
    )


def recommend_by_nearest_items(
    item_neighbours: DataFrame, ratings: DataFrame, n: int
) -> DataFrame:
    """Like :func:`recommend_by_similar_items`, but rank by similarity only and add ``weighted_mean``."""
    return _shortlist_similar_items(
        item_neighbours, ratings, Shortlist("closeness", n), "weighted_mean"
    )


def _shortlist_similar_items(
    item_neighbours: DataFrame,
    ratings: DataFrame,
    shortlist: Shortlist,
    *extra_cols: str,
) -> DataFrame:
    if fits_broadcast(item_neighbours, item_neighbours.count()) or not can_tile(
        ratings, "user_id", "item_id"
    ):
        total_sim = F.sum("sim").alias("closeness")
        return shortlist.select(
            aggregate_similar_item_votes(item_neighbours, ratings, total_sim),
            *extra_cols,
        )
    # Non-positive ratings do not contribute to scores, but their items still count as seen.
    vote_exprs = "greatest(rating, 0) AS rating", "IF(rating > 0, 1, 0) AS voices"
    users = ratings.selectExpr("user_id AS id", "item_id AS key", *vote_exprs)
    items = build_item_candidates(item_neighbours).toDF("key", "id", "sim")
    return shortlist.select_in_tiles(
        users, items, compute_join_stats(users, items, ["key"]), *extra_cols
    )


def recommend_by_rounded_prediction(
    neighbours: DataFrame,
    ratings: DataFrame,
    n: int,
    popular_above: int = POPULAR_ABOVE,
) -> DataFrame:
    """Return the top ``n`` popular, unseen items by rounded predicted rating."""
    shortlist = Shortlist("weighted_mean", n, places=SCORE_PLACES)
    recommendations = select_top_unseen(
        neighbours, _filter_to_popular_items(ratings, popular_above), shortlist
    )
    return recommendations.withColumn("score", round_half_up("score", SCORE_PLACES))


def recommend_by_mean_centring(
    neighbours: DataFrame, ratings: DataFrame, n: int, missing: str = "zero"
) -> DataFrame:
    """Return the top ``n`` unseen items by the user's mean plus the neighbours' weighted deviation.

    With ``missing="zero"``, a neighbour's missing rating is imputed as 0, which favours items
    that many neighbours have rated. With ``"skip"``, that neighbour is excluded for the item.
    """
    means = user_means(ratings)
    if missing == "skip":
        centred = join_lookup(ratings, means, "user_id").selectExpr(
            "user_id", "item_id", "rating - mean_rating AS rating"
        )
        votes = aggregate_votes(neighbours, centred)
        user_stats = means
        score_expr = "mean_rating + weighted_mean"
    elif missing == "zero":
        neighbour_stats = (
            join_lookup(
                neighbours, means.withColumnRenamed("user_id", "other_id"), "other_id"
            )
            .groupBy(F.col("id").alias("user_id"))
            .agg(
                F.expr("sum(sim * mean_rating) AS usual"),
                F.expr("sum(abs(sim)) AS weight"),
            )
        )
        votes = aggregate_votes(neighbours, ratings)
        user_stats = means.join(neighbour_stats, "user_id")
        score_expr = "mean_rating + try_divide(weighted_sum - usual, weight)"
    else:
        raise ValueError(f"missing must be zero or skip, got {missing!r}")
    candidates = join_lookup(votes.filter("NOT seen"), user_stats, "user_id")
    return top_items(
        candidates.selectExpr("user_id", "item_id", f"{score_expr} AS score"), n
    )


def recommend_by_nearest_rater(neighbours: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rank all unseen candidate items by the rating of the top-ranked neighbour who rated each."""
    nearest_aggs = [
        F.expr(f"min_by({name}, rank) AS {name}") for name in ("rating", "neighbour_id")
    ]
    candidates = aggregate_votes(neighbours, ratings, *nearest_aggs).filter("NOT seen")
    candidates = candidates.select("user_id", "item_id", "rating", "neighbour_id")
    return with_row_number(
        candidates, ["user_id"], [F.desc("rating"), "item_id"], "rank"
    )


def favourites(neighbours: DataFrame, ratings: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` individual neighbour ratings of unseen items; items may repeat.

    For a user who has seen ``s`` items, a neighbour's top ``n + s`` include ``n`` unseen ones. Long
    histories are therefore paginated by descending rating, and each user joins only the pages needed.
    """
    page_size = group_limit(ratings.sparkSession)
    order_by = [F.desc("rating"), "item_id"]
    edges = neighbours.selectExpr("id AS user_id", "other_id AS neighbour_id")
    histories = ratings.selectExpr("user_id AS neighbour_id", "item_id", "rating")
    user_counts = ratings.groupBy("user_id").count()
    join_keys = ["neighbour_id"]
    num_ratings, max_history = user_counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    if exceeds_broadcast_limit(ratings, num_ratings):
        voters, votes = build_vote_entries(
            neighbours.withColumn("sim", F.lit(1.0)), ratings
        )
        edges = voters.filter("sim IS NOT NULL").selectExpr(
            "id AS user_id", "key AS neighbour_id"
        )
        join_stats = compute_join_stats(voters, votes, ["key"])
        if (
            max_history <= page_size
            or join_stats.output_rows <= join_stats.left_rows * page_size / 2
        ):
            items = _top_rated_unseen(voters, votes, join_stats, n)
            candidates = items.join(edges, "user_id").join(
                histories, ["neighbour_id", "item_id"]
            )
            candidates = candidates.select(
                "neighbour_id", "user_id", "item_id", "rating"
            )
            return top_k(candidates, ["user_id"], [*order_by, "neighbour_id"], n)
    if max_history > page_size:
        ranked = with_row_number(histories, ["neighbour_id"], order_by, "page")
        histories = stage(ranked.withColumn("page", F.ceil(F.col("page") / page_size)))
        pages_expr = f"explode(sequence(1L, ceil((nvl(count, 0) + {int(n)}) / {page_size}))) AS page"
        edges = edges.join(user_counts, "user_id", "left").selectExpr(
            *edges.columns, pages_expr
        )
        join_keys = ["neighbour_id", "page"]

    def select_top_candidates(candidates: DataFrame) -> DataFrame:
        return top_k(
            exclude_seen(candidates, ratings),
            ["user_id"],
            [*order_by, "neighbour_id"],
            n,
        )

    return expand(edges, histories, ["user_id"], join_keys, select_top_candidates).drop(
        "page"
    )


def _top_rated_unseen(
    voters: DataFrame, votes: DataFrame, join_stats: JoinStats, n: int
) -> DataFrame:
    """Return each user's top ``n`` unseen items by max rating; these cover the top ``n`` ratings."""
    product = ProductSpec(
        {
            "seen": lambda joined: np.isnan(joined["sim"]),
            "best": lambda joined: joined["other_rating"],
        },
        [
            lambda pairs: np.where(
                pairs["seen"] == 0, np.fmax(pairs["best"], -np.inf), np.nan
            )
        ],
        highest=["best"],
        k=n,
        places=None,
    )
    return multiply_tiled(voters, votes, join_stats, product).selectExpr(
        "id AS user_id", "other_id AS item_id"
    )


def validate_filter_rules(rules: Collection[str]) -> None:
    if isinstance(rules, str) or not set(rules) <= FILTER_RULES.keys():
        raise ValueError(
            f"rules must be a list out of {', '.join(FILTER_RULES)}, got {rules!r}"
        )


def predict_all(
    neighbours: DataFrame,
    ratings: DataFrame,
    rules: Collection[str] = (),
    popular_above: int = POPULAR_ABOVE,
) -> DataFrame:
    """Predict a rounded rating for every item that a neighbour rated and that passes ``rules``."""
    validate_filter_rules(rules)
    if "unhot" in rules:
        scores = aggregate_votes(
            neighbours, _filter_to_popular_items(ratings, popular_above)
        )
        scores = scores.withColumn("popular", F.lit(True))
    else:
        popular = popular_items(ratings, popular_above).selectExpr(
            "item_id", "true AS popular"
        )
        scores = join_lookup(
            aggregate_votes(neighbours, ratings), popular, "item_id", "left"
        )
    predictions = scores.select(
        "user_id",
        "item_id",
        round_half_up("weighted_mean", SCORE_PLACES).alias("predicted"),
        "support",
        F.expr("popular IS NOT NULL AS popular"),
        F.expr("NOT seen AS unseen"),
    )
    return predictions.filter(
        " AND ".join(["true", *(FILTER_RULES[rule] for rule in rules)])
    )


def explain_scores(
    recommendations: DataFrame, neighbours: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Break down each recommendation's score into per-neighbour ``contribution`` and ``share``."""
    key_cols = ["user_id", "item_id"]
    votes = supporting_ratings(recommendations.select(*key_cols), neighbours, ratings)
    return votes.select(
        *key_cols,
        "neighbour_id",
        F.col("sim").alias("weight"),
        "rating",
        F.expr("sim * rating AS contribution"),
        F.expr("sim / total_sim AS share"),
    )


def collect_item_lists(recommendations: DataFrame, output_col: str) -> DataFrame:
    """Collect each user's recommended item ids into an array in rank order."""
    return recommendations.groupBy("user_id").agg(
        collect_in_rank_order("item_id").alias(output_col)
    )


def collect_neighbours_as_json(neighbours: DataFrame) -> DataFrame:
    """Collect each id's ranked neighbours into an array and a JSON object of their similarities."""
    grouped = neighbours.groupBy("id").agg(
        collect_in_rank_order("struct(other_id, sim)").alias("entries")
    )
    return grouped.selectExpr(
        "id",
        "entries.other_id AS similar_ids",
        "entries[0].sim AS best_sim",
        "to_json(map_from_entries(entries)) AS similar_json",
    )


def diff_lists(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two ``(user_id, list)`` tables and return the added, removed and changed users."""
    joined = old_df.toDF("user_id", "old_list").join(
        new_df.toDF("user_id", "new_list"), "user_id", "full"
    )
    return joined.filter("old_list IS DISTINCT FROM new_list").selectExpr(
        "user_id",
        """CASE WHEN old_list IS NULL THEN 'added'
                WHEN new_list IS NULL THEN 'removed'
                ELSE 'changed' END AS change""",
        "coalesce(old_list, array()) AS old_list",
        "coalesce(new_list, array()) AS new_list",
    )


def _filter_to_popular_items(ratings: DataFrame, threshold: int) -> DataFrame:
    return stage(
        join_lookup(ratings, popular_items(ratings, threshold), "item_id", "left_semi")
    )
