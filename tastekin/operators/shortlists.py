"""Select each user's top unseen items without replicating very large rating histories.

A *heavy user* who rated most of the catalogue correlates with half of all users. Among the items
that only this neighbour rated, only the highest rated can make a user's shortlist. So a heavy user
contributes just the *head* of their history (their top ratings) as candidates, and their ratings
of other neighbours' candidates are looked up. Any shortlist that cannot be proven exact this way
is recomputed from the full histories.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import DECIMAL_PLACES
from tastekin.operators.joins import (
    JoinStats,
    join_lookup,
    expand,
    fits_broadcast,
    compute_join_stats,
)
from tastekin.operators.parcels import LazyColumns, ProductSpec
from tastekin.operators.ranking import first_per_group, top_items, top_k
from tastekin.operators.scoring import (
    aggregate_votes,
    build_vote_entries,
    with_self_links,
)
from tastekin.operators.tiles import can_tile, multiply_tiled
from tastekin.session import group_limit
from tastekin.sources.scratch import stage, stage_measured

# Head size as a multiple of the shortlist length. Leaves a margin for seen or outranked items.
_HEAD_FACTOR = 10


@dataclass(frozen=True)
class Shortlist:
    """Criteria for the top ``n`` unseen items rated by at least ``min_support`` neighbours."""

    #: ``weighted_sum``, ``weighted_mean``, or ``closeness`` (the sum of the similarities).
    score: str
    #: In tiled mode, None keeps all items and omits the rank.
    n: int | None
    min_support: int = 1
    #: Decimal places used to rank scores; ties go to the smaller item id.
    places: int = DECIMAL_PLACES

    def select(self, vote_totals: DataFrame, *extra_cols: str) -> DataFrame:
        eligible = vote_totals.filter(
            f"NOT seen AND support >= {int(self.min_support)}"
        )
        columns = [
            "user_id",
            "item_id",
            f"{self.score} AS score",
            "support",
            *extra_cols,
        ]
        return top_items(eligible.selectExpr(*columns), self.n, places=self.places)

    def select_in_tiles(
        self, users: DataFrame, items: DataFrame, stats: JoinStats, *extra_cols: str
    ) -> DataFrame:
        """Compute :meth:`select` from the two join sides without materialising the vote totals.

        One side has the ``sim`` and the other the ``rating``. A null ``sim`` marks a seen item.
        """
        sim_col, rating_col = (
            ("sim", "other_rating")
            if "sim" in users.columns
            else ("other_sim", "rating")
        )
        has_multiplicity = "voices" in users.columns
        min_support = max(self.min_support, 1)
        score_col = self.score

        def effective_sim(entries: LazyColumns) -> np.ndarray:
            return np.where(np.isnan(entries[sim_col]), 0.0, entries[sim_col]) * (
                entries["voices"] > 0 if has_multiplicity else 1
            )

        sums = {
            "seen": lambda e: np.isnan(e[sim_col]),
            "support": lambda e: np.where(
                np.isnan(e[sim_col]), 0.0, e["voices"] if has_multiplicity else 1.0
            ),
            "weighted_sum": lambda e: np.where(
                np.isnan(vote := e[sim_col] * e[rating_col]), 0.0, vote
            ),
        }
        derived_cols = {"support": F.expr("bigint(support)")}
        if "weighted_mean" in (score_col, *extra_cols):
            sums["weight"] = lambda e: np.abs(effective_sim(e))
            derived_cols["weighted_mean"] = F.expr("try_divide(weighted_sum, weight)")
        if "closeness" in (score_col, *extra_cols):
            sums["closeness"] = effective_sim

        def score_pairs(pairs: LazyColumns) -> np.ndarray:
            if score_col == "weighted_mean":
                pairs[score_col] = np.where(
                    pairs["weight"] > 0,
                    pairs["weighted_sum"] / pairs["weight"],
                    -np.inf,
                )
            return np.where(
                (pairs["seen"] == 0) & (pairs["support"] >= min_support),
                pairs[score_col],
                np.nan,
            )

        scored = multiply_tiled(
            users,
            items,
            stats,
            ProductSpec(sums, [score_pairs], k=self.n, places=self.places),
        )
        rank_cols = ["rank"] * (self.n is not None)
        return scored.withColumns(derived_cols).selectExpr(
            "id AS user_id",
            "other_id AS item_id",
            f"{score_col} AS score",
            "support",
            *extra_cols,
            *rank_cols,
        )


def exceeds_broadcast_limit(ratings: DataFrame, num_ratings: int) -> bool:
    """Return whether the ratings are too large to broadcast and their id types support tiling."""
    return can_tile(ratings, "user_id", "item_id") and not fits_broadcast(
        ratings, num_ratings
    )


def score_all_unseen(neighbours: DataFrame, ratings: DataFrame) -> DataFrame:
    """Score all unseen candidates by weighted sum, as ``user_id, item_id, score, support``."""
    if not exceeds_broadcast_limit(ratings, ratings.count()):
        unseen = aggregate_votes(neighbours, ratings).filter("NOT seen")
        return unseen.selectExpr(
            "user_id", "item_id", "weighted_sum AS score", "support"
        )
    links, histories = build_vote_entries(neighbours, ratings)
    stats = compute_join_stats(links, histories, ["key"])
    return Shortlist("weighted_sum", None).select_in_tiles(links, histories, stats)


def select_top_unseen(
    neighbours: DataFrame, ratings: DataFrame, shortlist: Shortlist
) -> DataFrame:
    """Return each user's exact shortlist as ``user_id, item_id, score, support, rank``."""
    history_sizes = ratings.groupBy(F.col("user_id").alias("other_id")).agg(
        F.count("*").alias("size")
    )
    num_ratings, max_history_size = history_sizes.selectExpr(
        "nvl(sum(size), 0)", "nvl(max(size), 0)"
    ).first()
    limit = group_limit(ratings.sparkSession)
    if exceeds_broadcast_limit(ratings, num_ratings):
        links, histories = build_vote_entries(neighbours, ratings)
        stats = compute_join_stats(links, histories, ["key"])
        # Truncating histories only helps when heavy users make the average neighbour history long.
        if (
            max_history_size <= limit
            or stats.output_rows <= stats.left_rows * limit / 2
        ):
            return shortlist.select_in_tiles(links, histories, stats)
        neighbours = links.filter("sim IS NOT NULL").withColumnRenamed(
            "key", "other_id"
        )
    elif max_history_size <= limit:
        return shortlist.select(aggregate_votes(neighbours, ratings))

    heavy_users = history_sizes.filter(F.col("size") > limit)
    multiplicity_expr = "voices" if "voices" in neighbours.columns else "1L AS voices"
    neighbours = stage(
        neighbours.selectExpr("id", "other_id", "sim", multiplicity_expr)
    )
    heavy_links = join_lookup(neighbours.filter("sim > 0"), heavy_users, "other_id")
    heaviest_links = stage(
        first_per_group(heavy_links, ["id"], [F.desc("size"), "other_id"]).drop("size")
    )
    histories = ratings.withColumnRenamed("user_id", "other_id")
    heavy_histories = stage(
        join_lookup(histories, heavy_users, "other_id", "left_semi")
    )
    top_ratings, upper_bounds = _split_histories(
        heavy_histories, _HEAD_FACTOR * shortlist.n
    )

    candidates = _aggregate_votes_with_heads(
        neighbours, heaviest_links, histories, top_ratings, heavy_histories
    )
    sentinels = heaviest_links.join(upper_bounds, "other_id").selectExpr(
        "id AS user_id",
        "item_id",
        "voices AS support",
        "sim * rating AS weighted_sum",
        "sim * rating / sim AS weighted_mean",
        "false AS seen",
        "true AS stands_in",
    )
    ranked, metrics = stage_measured(
        shortlist.select(
            candidates.unionByName(sentinels, allowMissingColumns=True), "stands_in"
        ),
        doubts="count_if(stands_in)",
    )
    if not metrics["doubts"]:
        return ranked.drop("stands_in")
    unverified_users = ranked.filter("stands_in").select("user_id").distinct()
    recomputed = aggregate_votes(
        neighbours.join(unverified_users.toDF("id"), "id", "left_semi"), ratings
    )
    verified = ranked.drop("stands_in").join(unverified_users, "user_id", "left_anti")
    return verified.unionByName(shortlist.select(recomputed))


def _split_histories(
    histories: DataFrame, head_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each heavy user's top ratings, and two sentinel rows as upper bounds on the rest.

    One sentinel is the next rating in order. The other has the next lower value and a null item
    id, so it wins any tie caused by rounding. A shortlist without a sentinel is therefore exact.
    """
    ranked = stage(
        top_k(histories, ["other_id"], [F.desc("rating"), "item_id"], head_size + 1)
    )
    first_excluded = ranked.filter(f"rank > {head_size}").drop("rank")
    next_lower = (
        histories.join(
            first_excluded.selectExpr("other_id", "rating AS cutoff"), "other_id"
        )
        .filter("rating < cutoff")
        .groupBy("other_id")
        .agg(F.max("rating").alias("rating"))
    )
    top_ratings = ranked.filter(f"rank <= {head_size}").drop("rank")
    return top_ratings, first_excluded.unionByName(next_lower, allowMissingColumns=True)


def _aggregate_votes_with_heads(
    neighbours: DataFrame,
    heaviest_links: DataFrame,
    histories: DataFrame,
    top_ratings: DataFrame,
    heavy_histories: DataFrame,
) -> DataFrame:
    """Aggregate exact votes for the heaviest neighbour's top items and other neighbours' items."""

    def union_with_head_flag(full_df: DataFrame, head_df: DataFrame) -> DataFrame:
        return full_df.selectExpr("*", "false AS head").unionByName(
            head_df.selectExpr("*", "true head")
        )

    def sum_other_votes(votes: DataFrame) -> DataFrame:
        return votes.groupBy("id", "item_id").agg(
            F.expr("sum(voices) FILTER (WHERE NOT head) AS voters"),
            F.expr("sum(sim * rating) FILTER (WHERE NOT head) AS total"),
            F.expr("sum(abs(sim)) FILTER (WHERE NOT head) AS weight"),
            F.expr("bool_or(sim IS NULL) AS seen"),
        )

    other_links = with_self_links(neighbours).join(
        heaviest_links, ["id", "other_id"], "left_anti"
    )
    partial_totals = expand(
        union_with_head_flag(other_links, heaviest_links),
        union_with_head_flag(histories, top_ratings),
        ["id"],
        ["other_id", "head"],
        sum_other_votes,
    )
    joined = partial_totals.join(heaviest_links, "id", "left")
    joined = joined.join(heavy_histories, ["other_id", "item_id"], "left")
    return joined.selectExpr(
        "id AS user_id",
        "item_id",
        "nvl(voters, 0L) + nvl2(rating, voices, 0L) AS support",
        "nvl(total, 0D) + nvl(sim * rating, 0D) AS weighted_sum",
        "try_divide(weighted_sum, nvl(weight, 0D) + nvl2(rating, sim, 0D)) AS weighted_mean",
        "seen",
    )
