"""Baseline rating model with jointly fitted user and item biases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.operators.graphs import solve_linear
from tastekin.operators.joins import sized_join
from tastekin.sources.scratch import stage_measured

# L2 regularisation weight: each bias is shrunk as if its id had this many extra neutral ratings.
DEFAULT_PENALTY = 10.0


def fit_baselines(
    ratings: DataFrame, penalty: float = DEFAULT_PENALTY, tolerance: float = 4e-4
) -> DataFrame:
    """Fit mean + user bias + item bias by minimising squared error with L2-regularised biases.

    At the optimum, each bias is the damped mean of its id's residuals after subtracting the global
    mean and the other side's biases. This linear system is solved until every bias is within
    ``tolerance`` of the exact solution. User and item ids must have the same type.

    Returns ``is_user, id, rated, baseline``, where the baseline is the global mean plus the bias.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be above 0, got {penalty}")
    damped_count = f"(rated + {float(penalty)!r}D)"
    stacked = ratings.selectExpr(
        "stack(2, true, user_id, false, item_id) AS (is_user, id)", "rating"
    )
    totals = stacked.groupBy("is_user", "id").agg(
        F.count("*").alias("rated"), F.sum("rating").alias("total")
    )
    nodes, metrics = stage_measured(
        totals.withColumn("node", F.monotonically_increasing_id()),
        size="count(*)",
        mean="coalesce(sum(total) / sum(rated), 0D)",
        contraction=f"coalesce(sum(rated / {damped_count} * rated) / sum(rated), 0D)",
    )
    mean = f"{metrics['mean']!r}D"
    equations = nodes.selectExpr(
        "node AS id",
        f"(total - rated * {mean}) / {damped_count} AS constant",
        "constant AS guess",
        f"greatest({tolerance * penalty!r}D / {damped_count}, 1e-13) AS tolerance",
    )
    node_expr = f"struct(node, -1 / {damped_count} AS weight)"
    users = nodes.filter("is_user").selectExpr("id AS user_id", f"{node_expr} AS u")
    items = nodes.filter("NOT is_user").selectExpr("id AS item_id", f"{node_expr} AS i")
    num_nodes = metrics["size"]
    item_keys = ratings.select("item_id")
    with_users = sized_join(ratings, users, num_nodes, ["user_id"], ["item_id"])
    edges = (
        sized_join(
            with_users, items, num_nodes, ["item_id"], ["user_id"], keys=item_keys
        )
        .selectExpr("stack(2, u.node, i.node, u.weight, i.node, u.node, i.weight)")
        .toDF("id", "other_id", "weight")
    )
    biases = solve_linear(equations, edges, metrics["contraction"]).toDF(
        "node", "offset"
    )
    return nodes.join(biases, "node").selectExpr(
        "is_user", "id", "rated", f"{mean} + offset AS baseline"
    )
