"""Evaluation metrics for tuning recommenders and similarity measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import round_half_up
from tastekin.operators.scoring import supporting_ratings
from tastekin.operators.similarity import cosine_links_with_counts

_USER_ITEM_KEY = ["user_id", "item_id"]


def build_report(df: DataFrame, row_specs: Sequence[Mapping[str, str]]) -> DataFrame:
    """Build one row per spec in a single pass. A spec maps column names to SQL aggregates.

    Unlike a grouped aggregation, this returns every report row even if the input is empty.
    """
    structs = (
        ", ".join(f"{expr} AS {name}" for name, expr in spec.items())
        for spec in row_specs
    )
    array_expr = f"array({', '.join(f'struct({fields})' for fields in structs)})"
    return df.selectExpr(f"{array_expr} AS lines").selectExpr("inline(lines)")


def evaluate_predictions(
    held_out: DataFrame,
    neighbours: DataFrame,
    training: DataFrame,
    k_values: Sequence[int],
) -> DataFrame:
    """Report coverage, MAE and RMSE of weighted-mean predictions per top-k neighbourhood size."""
    actuals = held_out.selectExpr(*_USER_ITEM_KEY, "rating AS actual")
    error_exprs = [
        F.expr(
            f"try_divide(sum(sim * rating) {rank_filter}, sum(sim) {rank_filter}) - actual AS miss_{k}"
        )
        for k in k_values
        for rank_filter in [f"FILTER (WHERE rank <= {k})"]
    ]
    errors = (
        supporting_ratings(actuals, neighbours, training)
        .groupBy(actuals.columns)
        .agg(*error_exprs)
    )
    combined = errors.drop("actual").unionByName(actuals, allowMissingColumns=True)
    row_specs = [
        {
            "k": str(k),
            "held_out": "count(actual)",
            "predicted": f"count(miss_{k})",
            "mae": f"avg(abs(miss_{k}))",
            "rmse": f"sqrt(avg(miss_{k} * miss_{k}))",
        }
        for k in k_values
    ]
    return build_report(combined, row_specs)


def evaluate_rankings(
    rankings: Mapping[str, DataFrame], relevant: DataFrame
) -> DataFrame:
    """Count how many of each method's distinct ``user_id, item_id`` pairs are in ``relevant``.

    ``users`` counts users with a relevant item. ``recall`` is the fraction of relevant pairs found.
    """
    labelled = (
        df.select(*_USER_ITEM_KEY, F.lit(name).alias("method"))
        for name, df in rankings.items()
    )
    recommended = reduce(DataFrame.union, labelled)
    with_hits = recommended.join(
        relevant.selectExpr(*_USER_ITEM_KEY, "true AS hit"), _USER_ITEM_KEY, "left"
    )
    relevant_counts = relevant.groupBy("user_id").agg(F.count("*").alias("relevant"))
    row_specs = [
        {
            "method": f"'{name}'",
            "users": "count(relevant)",
            "recommended": f"count_if(method = '{name}')",
            "hits": f"count_if(method = '{name}' AND hit)",
            "recall": f"count_if(method = '{name}' AND hit) / sum(relevant)",
        }
        for name in rankings
    ]
    return build_report(
        with_hits.unionByName(relevant_counts, allowMissingColumns=True), row_specs
    )


def sweep_thresholds(ratings: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Count qualifying user pairs and users with neighbours at each cosine threshold."""
    thresholds = [percent / 100 for percent in percents]
    links = cosine_links_with_counts(
        ratings, "user", min(thresholds), thresholds
    ).withColumn("sim", round_half_up("sim"))
    count_exprs = [
        F.expr(f"sum(partners) FILTER (WHERE sim >= {p} / 100) AS at_{p}")
        for p in percents
    ]
    all_users = ratings.select("user_id").distinct()
    combined = (
        links.groupBy("id")
        .agg(*count_exprs)
        .unionByName(all_users, allowMissingColumns=True)
    )
    row_specs = [
        {
            "threshold_percent": str(percent),
            "pairs": f"coalesce(sum(at_{percent}) div 2, 0L)",
            "users": "count(user_id)",
            "with_one": f"count_if(at_{percent} >= 1)",
            "with_two": f"count_if(at_{percent} >= 2)",
            "with_ten": f"count_if(at_{percent} >= 10)",
        }
        for percent in percents
    ]
    return build_report(combined, row_specs)


def compute_link_agreement(links: DataFrame, measures: Sequence[str]) -> DataFrame:
    """For each pair of measures, count each one's ``id, other_id`` links and their overlap."""
    link_flags = links.groupBy("id", "other_id").agg(
        *[F.expr(f"bool_or(measure = '{name}') AS by_{name}") for name in measures]
    )
    row_specs = [
        {
            "measure_a": f"'{a}'",
            "measure_b": f"'{b}'",
            "links_a": f"count_if(by_{a})",
            "links_b": f"count_if(by_{b})",
            "common": f"count_if(by_{a} AND by_{b})",
        }
        for a, b in combinations(sorted(measures), 2)
    ]
    return build_report(link_flags, row_specs)
