"""Estimate the distribution of pairwise similarities without materializing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.operators.joins import expand, compute_join_stats
from tastekin.operators.measures import SimilarityMeasure
from tastekin.operators.pairs import SearchCriteria, sum_given_pairs, to_vector_entries
from tastekin.sources.scratch import discard, stage_measured

_WEIGHT_UNITS = 1e12


def similarity_quantiles(
    ratings: DataFrame,
    axis: str,
    measure: SimilarityMeasure,
    percentiles: Sequence[int],
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate quantiles (``percent, sim``) over pairs that share a key, to within ``rank_error``.

    Pairs are sampled uniformly, with a sample large enough that ``rank_error`` spans four standard
    deviations. The sample size depends only on ``rank_error``; if fewer pairs exist, all are used.
    """
    entries = to_vector_entries(ratings, axis)
    fractions = f"array({', '.join(f'{percent} / 100' for percent in percentiles)})"
    min_sample_size = (2 / rank_error) ** 2
    num_cooccurrences = compute_join_stats(entries, entries, ["key"]).output_rows / 2
    thinning = num_cooccurrences / (2 * min_sample_size)
    while True:
        sample, metrics = stage_measured(
            _draw_pairs(entries, measure, max(int(thinning), 1)),
            effective="coalesce(pow(sum(weight), 2) / sum(weight * weight), 0D)",
        )
        if metrics["effective"] >= min_sample_size or thinning < 2:
            quantiles_expr = (
                f"percentile(sim, {fractions}, ceil(weight * {_WEIGHT_UNITS}D))"
            )
            return _explode_quantiles(sample, quantiles_expr, percentiles)
        discard(sample)
        thinning *= max(0.75 * metrics["effective"] / min_sample_size, 0.1)


def _draw_pairs(
    entries: DataFrame, measure: SimilarityMeasure, thinning: int
) -> DataFrame:
    """Sample pairs as ``sim, weight``, giving every pair the same expected weight.

    Each key's ids are hashed into ``thinning`` buckets and paired only within a bucket. A pair
    can therefore be sampled once per shared key, and its weight corrects for that bias.
    """
    bucketed = entries.selectExpr(
        "id", "key", f"pmod(xxhash64(id, key), {thinning}) AS lot"
    )
    joined = expand(
        bucketed, bucketed.withColumnRenamed("id", "other_id"), ["id"], ["key", "lot"]
    )
    pair_counts = joined.filter("id < other_id").groupBy("id", "other_id").count()
    criteria = SearchCriteria(measure.counting_shared())
    sims = criteria.select(
        sum_given_pairs(pair_counts.drop("count"), entries, criteria.measure)
    )
    return sims.join(pair_counts, ["id", "other_id"]).selectExpr(
        "sim", "count / shared AS weight"
    )


def _explode_quantiles(
    pairs: DataFrame, quantiles_expr: str, percentiles: Sequence[int]
) -> DataFrame:
    arrays = pairs.select(
        F.lit(list(percentiles)).alias("percent"), F.expr(quantiles_expr).alias("sim")
    )
    return arrays.select(F.inline(F.arrays_zip("percent", "sim")))
