"""Score items from the ratings of neighbours.

``neighbours`` is a table of ``id, other_id, sim``. It may also have either a ``rank`` or a
``voices`` column. With ``voices``, a row represents that many identical neighbours and ``sim`` is
their summed weight.

Recommenders only need vote aggregates per user and item: the number of neighbours who rated the
item and the weighted sum of their ratings. Every scoring rule is an expression over these.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastekin.operators.joins import (
    JoinStats,
    Transform,
    join_lookup,
    expand,
    fits_broadcast,
    compute_join_stats,
    salted_join,
    sifted,
)
from tastekin.operators.parcels import LazyColumns, ProductSpec
from tastekin.operators.tiles import can_tile, multiply_tiled
from tastekin.sources.scratch import stage, stage_counted

_PAIR = ["user_id", "item_id"]

# Below this ratio of lookups to ratings, direct lookups are cheaper than shuffling all ratings.
_FEW_LOOKUPS = 0.25


def neighbour_ratings(
    neighbours: DataFrame, ratings: DataFrame, then: Transform | None = None
) -> DataFrame:
    """Return all ratings by each user's neighbours as ``user_id, neighbour_id, item_id, rating``.

    Extra columns of ``neighbours`` are passed through. ``then`` may aggregate within each user.
    """
    return expand(
        _to_user_links(neighbours),
        _to_neighbour_ratings(ratings),
        ["user_id"],
        ["neighbour_id"],
        then,
    )


def exclude_seen(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop candidate items that the user has already rated."""
    return candidates.join(ratings, _PAIR, "left_anti")


def aggregate_votes(
    neighbours: DataFrame, ratings: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate neighbour ratings per user and item into ``support, weighted_sum, weighted_mean``.

    ``seen`` flags items that the user has also rated. It is derived from an unweighted self-link
    per user, which avoids shuffling all candidates for an anti join.
    """
    links = with_self_links(neighbours)
    return neighbour_ratings(
        links, ratings, lambda votes: _sum_votes(votes, *extra_aggs)
    )


def aggregate_similar_item_votes(
    similar_items: DataFrame, ratings: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Item-based version of :func:`aggregate_votes`: each liked item votes for similar items."""
    return expand(
        ratings.selectExpr("user_id", "item_id AS id", "rating"),
        build_item_candidates(similar_items).withColumnRenamed("other_id", "item_id"),
        row=["user_id"],
        via=["id"],
        then=lambda votes: _sum_votes(
            votes.filter("sim IS NULL OR rating > 0"), *extra_aggs
        ),
    )


def build_item_candidates(similar_items: DataFrame) -> DataFrame:
    """Return the similar items plus a self-link with a null ``sim`` for each ``other_id``."""
    self_links = (
        similar_items.select("other_id")
        .distinct()
        .selectExpr("other_id AS id", "other_id")
    )
    return similar_items.select("id", "other_id", "sim").unionByName(self_links, True)


def build_vote_entries(
    neighbours: DataFrame, ratings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build both join sides of :func:`aggregate_votes` as ``id, key`` tables for tiling."""
    multiplicity_cols = ["voices"] if "voices" in neighbours.columns else []
    links = with_self_links(neighbours).selectExpr(
        "id", "other_id AS key", "sim", *multiplicity_cols
    )
    return stage(links), ratings.selectExpr("item_id AS id", "user_id AS key", "rating")


def supporting_ratings(
    target_pairs: DataFrame, neighbours: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the neighbour ratings for each of the given distinct ``user_id, item_id`` pairs.

    ``total_sim`` is the sum of ``sim`` over the rows of a pair.
    """
    links = _to_user_links(neighbours)
    raters = _to_neighbour_ratings(ratings)
    total_sim = F.sum("sim").over(Window.partitionBy(*_PAIR))
    if "rank" in links.columns and not fits_broadcast(
        ratings, num_ratings := ratings.count()
    ):
        target_pairs, num_pairs = stage_counted(target_pairs)
        if (
            num_pairs * links.selectExpr("nvl(max(rank), 0)").first()[0]
            < num_ratings * _FEW_LOOKUPS
        ):
            return _prefilter_lookup_inputs(target_pairs, links, raters).withColumn(
                "total_sim", total_sim
            )
        if _can_tile_votes(target_pairs, num_pairs, links, raters):
            left, right = _build_vote_join_sides(target_pairs, links, raters)
            stats = compute_join_stats(left, right, ["key"])
            # Point lookups are cheaper when heavy users make the average neighbour history long.
            if stats.output_rows <= stats.left_rows * stats.limit / 2:
                return _join_votes_tiled(
                    left, right, stats, target_pairs.drop(*_PAIR).columns
                )
    return _lookup_neighbour_ratings(target_pairs, links, raters).withColumn(
        "total_sim", total_sim
    )


def _prefilter_lookup_inputs(
    target_pairs: DataFrame, links: DataFrame, raters: DataFrame
) -> DataFrame:
    """Join pairs to links and ratings, filtering unneeded rows at scan time before any shuffle."""
    target_links = sifted(links, target_pairs, ["user_id"])
    join_keys = ["neighbour_id", "item_id"]
    lookups = stage(salted_join(target_pairs, target_links, ["user_id"], ["item_id"]))
    return lookups.join(sifted(raters, lookups, join_keys), join_keys)


def _can_tile_votes(
    target_pairs: DataFrame, pairs: int, links: DataFrame, raters: DataFrame
) -> bool:
    """Check that id types match, other columns except rank are doubles, and pairs are unique."""
    expected_types = {**dict(target_pairs.select(*_PAIR).dtypes), "rank": "int"}
    expected_types["neighbour_id"] = expected_types["user_id"]
    dtypes = target_pairs.dtypes + links.dtypes + raters.dtypes
    return (
        can_tile(target_pairs, *_PAIR)
        and set(links.columns) == {"user_id", "neighbour_id", "sim", "rank"}
        and all(dtype == expected_types.get(name, "double") for name, dtype in dtypes)
        and target_pairs.select(*_PAIR).distinct().count() == pairs
    )


def _build_vote_join_sides(
    target_pairs: DataFrame, links: DataFrame, raters: DataFrame
) -> tuple[DataFrame, ...]:
    """Reshape links and ratings to ``id, key``. Self-links join users to their target items."""
    users = stage(target_pairs.select("user_id").distinct())
    self_links = users.selectExpr(
        "user_id", "user_id AS neighbour_id", "0 AS rank", "1 AS _wanted"
    )
    left = links.unionByName(self_links, allowMissingColumns=True).withColumn(
        "key", F.col("neighbour_id")
    )
    markers = target_pairs.withColumnRenamed("user_id", "neighbour_id").withColumn(
        "_wanted", F.lit(1)
    )
    right = raters.unionByName(markers, allowMissingColumns=True).filter(
        "item_id IS NOT NULL"
    )
    return (
        left.withColumnsRenamed({"user_id": "id", "rank": "link_rank"}),
        right.withColumnsRenamed({"item_id": "id", "neighbour_id": "key"}),
    )


def _join_votes_tiled(
    asks: DataFrame, offers: DataFrame, stats: JoinStats, extra_cols: list[str]
) -> DataFrame:
    """Join target items to full histories in tiles, to avoid shuffling a row per pair and link."""

    def is_vote(entries: LazyColumns) -> np.ndarray:
        return np.isnan(entries["_wanted"]) & np.isnan(entries["other__wanted"])

    marker_aggs = {
        name: lambda e, name=name: e["_wanted"] * e[f"other_{name}"]
        for name in ("_wanted", *extra_cols)
    }
    product = ProductSpec(
        {**marker_aggs, "total_sim": lambda e: np.nan_to_num(e["sim"]) * is_vote(e)},
        [lambda p: p["_wanted"]],
        highest=list(marker_aggs),
        itemised=is_vote,
        details=["neighbour_id", "sim", "link_rank", "other_rating"],
    )
    votes = multiply_tiled(asks, offers, stats, product).withColumnRenamed(
        "other_rating", "rating"
    )
    numeric_exprs = (
        f"nanvl({name}, NULL) AS {name}"
        for name in (*extra_cols, "sim", "rating", "total_sim")
    )
    id_exprs = "id AS user_id", "other_id AS item_id", "neighbour_id"
    return votes.selectExpr(*id_exprs, "link_rank AS rank", *numeric_exprs)


def _lookup_neighbour_ratings(
    target_pairs: DataFrame, links: DataFrame, raters: DataFrame
) -> DataFrame:
    """Join each pair to the user's neighbours and to their ratings of the item.

    Ranked neighbour lists are short. Unranked lists can be long, so in that case each pair is
    joined first to the smaller side: the user's neighbours or the item's raters.
    """

    def join_via_neighbours(pairs: DataFrame) -> DataFrame:
        return expand(pairs, links, _PAIR, ["user_id"]).join(
            raters, ["neighbour_id", "item_id"]
        )

    def join_via_raters(pairs: DataFrame) -> DataFrame:
        return expand(pairs, raters, _PAIR, ["item_id"]).join(
            links, ["user_id", "neighbour_id"]
        )

    if "rank" in links.columns:
        return join_via_neighbours(target_pairs)
    link_counts = links.groupBy("user_id").agg(F.count("*").alias("links"))
    rater_counts = raters.groupBy("item_id").agg(F.count("*").alias("raters"))
    with_counts = stage(
        join_lookup(
            join_lookup(target_pairs, link_counts, "user_id"), rater_counts, "item_id"
        )
    )
    return join_via_neighbours(
        with_counts.filter("links <= raters").select(target_pairs.columns)
    ).unionByName(
        join_via_raters(
            with_counts.filter("links > raters").select(target_pairs.columns)
        )
    )


def predict(
    target_pairs: DataFrame, neighbours: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add ``support`` and the weighted mean rating ``predicted`` to each user-item row.

    If no neighbour rated the item, the support is 0 and the prediction is null.
    """
    votes = supporting_ratings(
        target_pairs.select(*_PAIR).distinct(), neighbours, ratings
    )
    predictions = _sum_votes(votes).select(*_PAIR, "support", "weighted_mean")
    return join_lookup(target_pairs, predictions, _PAIR, "left").selectExpr(
        *target_pairs.columns,
        "coalesce(support, 0L) AS support",
        "weighted_mean AS predicted",
    )


def with_self_links(neighbours: DataFrame) -> DataFrame:
    """Add a self-link with a null ``sim`` for each id. Ranked neighbours are scanned only once."""
    if "rank" not in neighbours.columns:
        self_links = neighbours.selectExpr("id", "id AS other_id").distinct()
        return neighbours.unionByName(self_links, allowMissingColumns=True)
    link = "struct(other_id, sim)"
    self_link = "struct(id AS other_id, NULL AS sim)"
    links = f"inline(IF(rank = 1, array({link}, {self_link}), array({link})))"
    return neighbours.selectExpr("id", "rank", links)


def _sum_votes(votes: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = votes.groupBy(*_PAIR).agg(
        F.expr("sum(voices)" if "voices" in votes.columns else "count(sim)").alias(
            "support"
        ),
        F.expr("sum(sim * rating) AS weighted_sum"),
        F.expr("try_divide(sum(sim * rating), sum(abs(sim))) AS weighted_mean"),
        F.expr("bool_or(sim IS NULL) AS seen"),
        *extra_aggs,
    )
    return sums.filter("support > 0")


def _to_user_links(neighbours: DataFrame) -> DataFrame:
    return neighbours.withColumnsRenamed({"id": "user_id", "other_id": "neighbour_id"})


def _to_neighbour_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr("user_id AS neighbour_id", "item_id", "rating")
