"""Iterative graph algorithms. State is staged, so executor loss recomputes at most one step."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastekin.operators.grids import can_broadcast_each_step, pinned
from tastekin.operators.joins import Transform, compute_join_stats, sized_join
from tastekin.operators.pairs import symmetrise_pairs
from tastekin.operators.parcels import ProductSpec
from tastekin.operators.ranking import top_items
from tastekin.operators.scoring import neighbour_ratings
from tastekin.operators.shortlists import (
    Shortlist,
    score_all_unseen,
    select_top_unseen,
    exceeds_broadcast_limit,
)
from tastekin.operators.tiles import multiply_tiled
from tastekin.session import default_parallelism
from tastekin.sources.scratch import discard, stage, stage_counted, stage_measured

_STEPS_PER_STAGE = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component`` for each non-root node of the ``id, other_id`` edges.

    A component is labelled by its root, the smallest id. Uses the alternating large-star and
    small-star algorithm (Kiveris et al., 2014): the edge count never grows, and the number of
    rounds is logarithmic in the length of the longest chain.
    """
    links = edges.selectExpr(
        "greatest(id, other_id) AS id", "least(id, other_id) AS other_id"
    )
    metric_exprs = {"links": "count(*)", "checksum": "bit_xor(xxhash64(id, other_id))"}
    links, metrics = stage_measured(
        links.filter("id != other_id"), links=metric_exprs["links"]
    )
    while True:
        prev_links = links
        prev_metrics = metrics
        max_nodes = 2 * metrics["links"]
        links, metrics = stage_measured(
            _small_star(_large_star(prev_links, max_nodes), max_nodes), **metric_exprs
        )
        discard(prev_links)
        if metrics == prev_metrics:
            return links.withColumnRenamed("other_id", "component")


def _large_star(links: DataFrame, max_nodes: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum id in its neighbourhood."""
    min_ids = (
        symmetrise_pairs(links)
        .groupBy("other_id")
        .agg(F.expr("least(other_id, min(id)) AS low"))
    )
    joined = sized_join(links, min_ids, max_nodes, ["other_id"], ["id"])
    return joined.selectExpr("id", "low AS other_id").distinct()


def _small_star(links: DataFrame, max_nodes: int) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum id among them."""
    min_ids = links.groupBy("id").agg(F.min("other_id").alias("low"))
    joined = sized_join(links, min_ids, max_nodes, ["id"], ["other_id"])
    return joined.selectExpr(
        "IF(other_id = low, id, other_id) AS id", "low AS other_id"
    ).distinct()


def solve_linear(
    nodes: DataFrame, links: DataFrame, contraction: float, max_steps: int = 3000
) -> DataFrame:
    """Solve ``value(id) = constant(id) + sum of weight * value(other_id)`` iteratively.

    ``nodes`` has ``id, constant, guess, tolerance`` and ``links`` has ``id, other_id, weight``.
    Returns ``id, value`` with every residual within its tolerance. ``contraction``, below 1,
    estimates the factor by which a fixed-point step shrinks the error. It sets the momentum of a
    second-order Richardson iteration, which at 0.85 needs fewer than half as many steps. Momentum
    can fail on graphs with long directed cycles, so it is disabled once the residual stops falling.
    """
    nodes, size = stage_counted(nodes)
    state = nodes.selectExpr("id", "guess AS value", "guess AS earlier")
    # A null-weight self-loop gives each node its own state, so a step reads the state only once.
    self_loops = nodes.selectExpr("id", "id AS other_id", "constant", "tolerance")
    links = stage(
        links.select("id", "other_id", "weight").unionByName(self_loops, True)
    )
    momentum = 2 / (1 + math.sqrt(1 - contraction**2))
    prev_residual = math.inf
    with _make_state_joiner(links, size) as join_state:
        for _ in range(0, max_steps, _STEPS_PER_STAGE):
            prev_state = state
            for _ in range(_STEPS_PER_STAGE):
                state = _compute_next_state(join_state, state, momentum)
            state, metrics = stage_measured(
                state, unsettled="count_if(miss > tolerance)", miss="sum(miss)"
            )
            discard(prev_state)
            if not metrics["unsettled"]:
                return state.selectExpr("id", "earlier AS value")
            if metrics["miss"] >= prev_residual:
                momentum = 1.0
            prev_residual = metrics["miss"]
    raise RuntimeError(f"the iteration has not settled after {max_steps} steps")


@contextmanager
def _make_state_joiner(links: DataFrame, size: int) -> Iterator[Transform]:
    """Yield a function that joins node state to the links, which are shuffled only once."""
    if not can_broadcast_each_step(links, size):
        with pinned(links) as join_state:
            yield join_state
        return
    # Broadcasting the state and co-locating each node's few links avoids a shuffle per step.
    links = links.repartition(default_parallelism(links.sparkSession), "id").persist()
    try:
        yield lambda state: sized_join(links, state, size, ["other_id"], ["id"])
    finally:
        links.unpersist()


def _compute_next_state(
    join_state: Transform, state: DataFrame, momentum: float
) -> DataFrame:
    """Return the next state, with the prior values (``earlier``) and their residual (``miss``)."""
    update_expr = "sum(coalesce(weight * value, constant))"
    current_value, prev_value = (
        f"sum(nvl2(weight, 0D, {name}))" for name in ("value", "earlier")
    )
    neighbour_state = state.selectExpr("id AS other_id", "value", "earlier")
    return (
        join_state(neighbour_state)
        .groupBy("id")
        .agg(
            F.expr(
                f"{momentum!r}D * {update_expr} - {momentum - 1!r}D * {prev_value} AS value"
            ),
            F.expr(f"{current_value} AS earlier"),
            F.expr(f"abs({update_expr} - {current_value}) AS miss"),
            F.expr("max(tolerance) AS tolerance"),
        )
    )


def centrality(
    nodes: DataFrame,
    neighbours: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 9e-4,
) -> DataFrame:
    """Compute PageRank over top-k ``neighbours`` weighted by ``sim``, normalised to a mean of 1.

    Teleportation is uniform, including from dangling nodes. It only scales the solution, so the
    iteration ignores it and the result is divided by its mean. Each result has a relative error of
    at most ``rel_tol``, because the ratio of an equation's residual to its constant bounds it.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    links = _normalise_edge_weights(neighbours).selectExpr(
        "other_id AS id", "id AS other_id", f"{float(damping)!r}D * share AS weight"
    )
    reset_prob = 1.0 - damping
    equations = nodes.selectExpr(
        "id",
        f"{reset_prob!r}D AS constant",
        "1D AS guess",
        f"{reset_prob * rel_tol / 2!r}D AS tolerance",
    )
    scores = solve_linear(equations, links, damping)
    mean = scores.agg(F.avg("value")).scalar()
    return scores.select("id", (F.col("value") / mean).alias("centrality"))


def propagate_ratings(
    neighbours: DataFrame,
    ratings: DataFrame,
    rounds: int,
    keep: float,
    best: int | None = None,
) -> DataFrame:
    """Propagate ratings over top-k ``neighbours`` to score unrated items.

    Returns ``user_id, item_id, score``. In each round, a user's value for an item becomes ``keep``
    times their own rating plus ``1 - keep`` times the weighted mean of their neighbours' values.
    Missing values count as 0. If ``best`` is set, only that many top scores per user are returned,
    with their ``rank``.
    """
    if rounds < 1:
        raise ValueError(f"rounds must be at least 1, got {rounds}")
    if exceeds_broadcast_limit(ratings, ratings.count()):
        weights = _propagate_weights(neighbours, ratings, rounds, keep)
        if best is None:
            return score_all_unseen(weights, ratings).drop("support")
        shortlist = Shortlist("weighted_sum", best)
        return select_top_unseen(weights, ratings, shortlist).drop("support")
    # As in neighbour scoring, add null-share self-loops; here they carry each user's own ratings.
    self_loops = ratings.selectExpr("user_id AS id", "user_id AS other_id").distinct()
    links = stage(
        _normalise_edge_weights(neighbours).unionByName(
            self_loops, allowMissingColumns=True
        )
    )
    values = ratings.selectExpr(
        "user_id", "item_id", "rating AS own", "rating AS score"
    )
    own_rating = "max(IF(share IS NULL, rating.own, NULL))"
    score_expr = (
        f"{float(keep)!r}D * coalesce({own_rating}, 0D)"
        f" + {1.0 - keep!r}D * coalesce(sum(share * rating.score), 0D)"
    )

    def aggregate_scores(contributions: DataFrame) -> DataFrame:
        grouped = contributions.groupBy("user_id", "item_id")
        return grouped.agg(
            F.expr(f"{own_rating} AS own"), F.expr(f"{score_expr} AS score")
        )

    for round_no in range(rounds):
        messages = (stage(values) if round_no else values).withColumn(
            "rating", F.struct("own", "score")
        )
        values = neighbour_ratings(links, messages, aggregate_scores)
    scores = values.filter("own IS NULL").drop("own")
    return scores if best is None else top_items(scores, best)


def _propagate_weights(
    neighbours: DataFrame, ratings: DataFrame, rounds: int, keep: float
) -> DataFrame:
    """Return ``id, other_id, sim``, the weight of another user's ratings after all rounds.

    Each round is linear in the values, so one weight can be propagated instead of a rating history.
    """
    self_weights = ratings.selectExpr(
        "user_id AS id", "user_id AS key", f"{float(keep)!r}D AS weight"
    )
    weight_expr = f"{1.0 - keep!r}D * share AS weight"
    links = stage(
        _normalise_edge_weights(neighbours).selectExpr(
            "id", "other_id AS key", weight_expr
        )
    )
    product = ProductSpec(
        {"sim": lambda e: e["weight"] * e["other_weight"]}, [lambda p: p["sim"]]
    )
    self_weights = stage(self_weights.distinct())
    weights = links.toDF("id", "other_id", "sim")
    for _ in range(rounds - 1):
        prev_weights = weights
        state = weights.toDF("key", "id", "weight").unionByName(self_weights)
        propagated = multiply_tiled(
            links, state, compute_join_stats(links, state, ["key"]), product
        )
        weights = stage(propagated.select("id", "other_id", "sim"))
        discard(prev_weights)
    return weights.filter("id != other_id")


def _normalise_edge_weights(neighbours: DataFrame) -> DataFrame:
    weight = F.col("sim") / F.sum("sim").over(Window.partitionBy("id"))
    return neighbours.select("id", "other_id", weight.alias("share"))


def find_dense_core(
    ratings: DataFrame, user_threshold: int, item_threshold: int
) -> DataFrame:
    """Return the largest subset where all user and item rating counts exceed their thresholds.

    Adds ``user_items`` and ``item_raters``, both counted within that subset. Only the degree table
    changes between rounds: the edges of newly pruned nodes are subtracted from their neighbours'
    degrees. User and item ids must have the same type.
    """
    above_threshold = (
        f"degree > IF(is_user, {int(user_threshold)}, {int(item_threshold)})"
    )
    edges = ratings.selectExpr(
        "stack(2, true, user_id, item_id, false, item_id, user_id) AS (is_user, id, other_id)"
    )
    node_key, to_discard = ["is_user", "id"], []
    degrees = edges.groupBy(node_key).agg(F.count("*").alias("degree"))
    while True:
        degrees, metrics = stage_measured(
            degrees, weak=f"count_if(NOT ({above_threshold}))", size="count(*)"
        )
        discard(*to_discard)
        if not metrics["weak"]:
            break
        pruned_nodes = degrees.filter(f"NOT ({above_threshold})")
        pruned_edges = sized_join(
            edges, pruned_nodes, metrics["weak"], node_key, ["other_id"], "left_semi"
        )
        pruned_edges = pruned_edges.selectExpr(
            "NOT is_user AS is_user", "other_id AS id"
        )
        remaining = degrees.filter(above_threshold).join(
            pruned_edges.groupBy(node_key).count(), node_key, "left"
        )
        to_discard = [degrees]
        degrees = remaining.selectExpr(*node_key, "degree - nvl(count, 0) AS degree")
    users = degrees.filter("is_user").selectExpr(
        "id AS user_id", "degree AS user_items"
    )
    items = degrees.filter("NOT is_user").selectExpr(
        "id AS item_id", "degree AS item_raters"
    )
    size = metrics["size"]
    item_ids = ratings.select("item_id")
    core = sized_join(ratings, users, size, ["user_id"], ["item_id"])
    return sized_join(core, items, size, ["item_id"], ["user_id"], keys=item_ids)


def reach(
    start: DataFrame, item_to_user: DataFrame, user_to_item: DataFrame
) -> DataFrame:
    """Search breadth-first from the ``start`` items and return ``user_id, first_round``.

    Both edge tables have ``user_id, item_id`` and are scanned once per round.
    """
    items, visited = start, None
    for round_no in count(1):
        users = item_to_user.join(items, "item_id", "left_semi")
        users = users.selectExpr("user_id", f"{round_no} AS first_round")
        combined = users if visited is None else users.union(visited)
        is_new = f"first_round = {round_no}"
        to_discard = [] if visited is None else [visited]
        visited, metrics = stage_measured(
            combined.groupBy("user_id").agg(F.min("first_round").alias("first_round")),
            new=f"count_if({is_new})",
        )
        discard(*to_discard)
        if not metrics["new"]:
            return visited
        items = (
            user_to_item.join(visited.filter(is_new), "user_id")
            .select("item_id")
            .distinct()
        )
