"""A biased matrix factorisation model for ratings, stored as a plain table.

The model has a ``kind, id, offset, factors`` row for each ``user`` and ``item``, plus one row of
kind ``mean``. A predicted rating is the global mean, plus the user and item biases (``offset``),
plus the dot product of their latent factor vectors.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.operators.grids import can_broadcast_each_step, pinned
from tastekin.operators.joins import sized_join
from tastekin.operators.ratings import RATING_SCALE
from tastekin.sources.scratch import discard, stage, stage_counted

# Each bias is shrunk as if its id had this many extra ratings at the mean.
OFFSET_DAMPING = 3


def fit_factors(
    ratings: DataFrame,
    rank: int = 8,
    sweeps: int = 5,
    penalty: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Fit damped biases, then factorise the residuals with alternating least squares (ALS)."""
    spark = ratings.sparkSession
    scale_midpoint = F.lit(sum(RATING_SCALE) / 2)
    [mean] = ratings.agg(F.coalesce(F.avg("rating"), scale_midpoint)).first()
    residuals = ratings.withColumn("rating", F.col("rating") - mean)
    biases = []
    num_nodes = 0
    for kind, other in [("item", "user"), ("user", "item")]:
        key = [f"{kind}_id"]
        bias_expr = f"sum(rating) / (count(*) + {OFFSET_DAMPING}) AS offset"
        fitted, num_ids = stage_counted(residuals.groupBy(key).agg(F.expr(bias_expr)))
        joined = sized_join(
            residuals, fitted, num_ids, key, [f"{other}_id"], keys=ratings.select(key)
        )
        residuals = joined.selectExpr("user_id", "item_id", "rating - offset AS rating")
        biases.append(fitted.toDF("id", "offset").withColumn("kind", F.lit(kind)))
        num_nodes += num_ids
    residuals = stage(residuals)

    init_exprs = (
        f"(pmod(xxhash64(id, {seed}, {n}), 2001) - 1000) / 2000" for n in range(rank)
    )
    items = residuals.selectExpr("item_id AS id").distinct()
    factors = {
        "item": stage_counted(
            items.selectExpr("id", f"array({', '.join(init_exprs)}) factors")
        )
    }
    sides = [("user", "item"), ("item", "user")]
    with ExitStack() as stack:
        joins = {}
        for kind, other in sides:
            edges = residuals.withColumnsRenamed(
                {f"{kind}_id": "id", f"{other}_id": "other_id"}
            )
            if can_broadcast_each_step(edges, num_nodes):
                joins[kind] = partial(
                    sized_join, edges, size=num_nodes, on=["other_id"], spread=["id"]
                )
            else:
                joins[kind] = stack.enter_context(
                    pinned(edges, sum_size=(rank + 3) / 2)
                )
        for kind, other in sides * sweeps:
            rated = joins[kind](factors[other][0].toDF("other_id", "factors"))
            discard(*factors.get(kind, ())[:1])
            factors[kind] = stage_counted(_solve_least_squares(rated, rank, penalty))

    items, users = (
        bias_df.join(factor_df, "id")
        for bias_df, (factor_df, _) in zip(biases, factors.values())
    )
    mean_df = spark.sql("SELECT 'mean' AS kind, :mean AS offset", args={"mean": mean})
    return items.union(users).unionByName(mean_df, allowMissingColumns=True)


def _solve_least_squares(rated: DataFrame, rank: int, penalty: float) -> DataFrame:
    """Solve for each ``id``'s ``factors``, holding the other side's factors fixed.

    The normal equations are sums over an id's ratings. Each task computes partial aggregates, so
    the fit is exact regardless of how many ratings an id has.
    """
    rows, columns = np.triu_indices(rank)
    gram = F.array(
        *(F.expr(f"sum(factors[{i}] * factors[{j}])") for i, j in zip(rows, columns))
    )
    moments = F.array(*(F.expr(f"sum(factors[{i}] * rating)") for i in range(rank)))

    @F.arrow_udf("array<double>")
    def solve(grams: pa.Array, rhs: pa.Array, counts: pa.Array) -> pa.Array:
        matrices = np.empty((len(counts), rank, rank))
        upper_triangles = grams.flatten().to_numpy().reshape(-1, len(rows))
        matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
        matrices += penalty * counts.to_numpy()[:, None, None] * np.eye(rank)
        factors = np.linalg.solve(
            matrices, rhs.flatten().to_numpy().reshape(-1, rank, 1)
        )
        return pa.FixedSizeListArray.from_arrays(factors.ravel(), rank).cast(
            pa.list_(pa.float64())
        )

    return rated.groupBy("id").agg(solve(gram, moments, F.count("*")).alias("factors"))


def predict_ratings(model: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` (clipped to the rating scale) and ``warm`` (both ids are in the model)."""
    joined, model_size = pairs, model.count()
    for kind, other in [("user", "item"), ("item", "user")]:
        params = model.filter(f"kind = '{kind}'").selectExpr(
            f"id AS {kind}_id", f"offset AS {kind}_offset", f"factors AS {kind}_factors"
        )
        keys = pairs.select(f"{kind}_id")
        joined = sized_join(
            joined, params, model_size, keys.columns, [f"{other}_id"], "left", keys
        )
    mean = model.filter("kind = 'mean'").select("offset").scalar()
    dot_product = "aggregate(zip_with(user_factors, item_factors, (u, i) -> u * i), 0D, (s, x) -> s + x)"
    rating = mean + F.expr(
        f"nvl(user_offset, 0D) + nvl(item_offset, 0D) + nvl({dot_product}, 0D)"
    )
    min_rating, max_rating = map(F.lit, RATING_SCALE)
    return joined.select(
        *pairs.columns,
        F.expr("user_offset IS NOT NULL AND item_offset IS NOT NULL AS warm"),
        F.greatest(min_rating, F.least(max_rating, rating)).alias("predicted"),
    )
