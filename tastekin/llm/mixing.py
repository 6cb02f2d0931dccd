"""Mixes sources to target weights, fitting each source's word budget by subset sum.

Each source is repeated for as many full epochs as its target allows. The remainder depends only on
the histogram of document lengths: a bounded knapsack determines how many documents of each length
to sample, and a seeded ordering determines which ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastekin.llm.staging import stage
from tastekin.llm.words import word_count
from tastekin.operators.ranking import with_row_number
from tastekin.session import shuffle_tasks

#: Weights by source, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    knapsack_words: int = 65_536,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target`` and the ``copies`` to emit.

    A ``share`` of the total word count is allocated to the sources by weight. Each target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed by weight. Document
    lengths are sampled proportionally until about ``knapsack_words`` remain, and that remainder is
    filled as closely as the unselected documents allow.

    Null is treated as a regular source, and sources missing from a mapping get zero weight. Texts
    without words are never selected. Duplicate rows count as separate documents. The selection
    depends only on the rows and the ``seed``, not on row order or partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "give weights and a share that are not negative, and at least one epoch"
        )
    rows = docs.select(
        F.struct(
            *(docs[f"`{name}`"] for name in docs.drop(*_PLAN_COLUMNS).columns)
        ).alias("row"),
        _source_key(F.col("source")).alias("source"),
        word_count("text").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    # One length may account for most rows, so rank within hash ranges of ``draw`` to avoid skew.
    slice_bits = shuffle_tasks(docs.sparkSession).bit_length()
    rows = rows.withColumn("slice", F.shiftright("draw", 64 - slice_bits))
    length_keys = ["source", "size"]
    slice_keys = ["source", "size", "slice"]
    slice_counts = stage(rows.groupBy(*slice_keys).agg(F.count("*").alias("documents")))

    def compute_quotas(length_counts: pa.Table, source_target: pa.Table) -> pa.Table:
        source, source_size, target = source_target.to_pylist()[0].values()
        epochs, budget = divmod(round(target), max(source_size, 1))
        length_counts = length_counts.sort_by("size")
        rng = np.random.default_rng(xxhash.xxh64_intdigest(f"{seed} {source}".encode()))
        sizes = length_counts["size"].to_numpy()
        doc_counts = length_counts["documents"].to_numpy()
        extra_counts = fit_budget(sizes, doc_counts, budget, knapsack_words, rng)
        source_values = {
            "source": source,
            "source_size": source_size,
            "target": target,
            "epochs": epochs,
        }
        source_columns = {
            column: [value] * len(sizes) for column, value in source_values.items()
        }
        return pa.table(source_columns | {"size": sizes, "extra": extra_counts})

    histogram = slice_counts.groupBy(*length_keys).agg(
        F.sum("documents").alias("documents")
    )
    targets = _compute_source_targets(slice_counts, weights, share, max_epochs).groupBy(
        "source"
    )
    schema = "source string, source_size long, target double, epochs long, size long, extra long"
    quotas = (
        histogram.groupBy("source")
        .cogroup(targets)
        .applyInArrow(compute_quotas, schema)
    )

    running_count = F.sum("documents").over(
        Window.partitionBy(*length_keys).orderBy("slice")
    )
    remaining_quota = (F.col("extra") - running_count + F.col("documents")).alias(
        "room"
    )
    slice_quotas = slice_counts.join(quotas, length_keys).select(
        *slice_keys, "source_size", "target", "epochs", remaining_quota
    )
    is_selected = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy("draw")
    ) <= F.col("room")
    copies = F.when(
        F.col("size") > 0, F.col("epochs") + is_selected.cast("long")
    ).otherwise(0)
    return (
        rows.join(slice_quotas, slice_keys)
        .withColumn("copies", copies)
        .select("row.*", *_PLAN_COLUMNS)
    )


def mix_sources(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Repeat each row, unchanged, as many times as :func:`plan_mix` specifies."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    plan = plan_mix(rows, weights, **options)
    return plan.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def _source_key(source: Column) -> Column:
    """Return a non-null key that sorts in source order, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("null"))


def _compute_source_targets(
    slice_counts: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Return ``source, source_size, target``, allocating the word budget by water-filling."""
    sources = slice_counts.groupBy("source").agg(
        F.expr("sum(size * documents) AS source_size")
    )
    sources = stage(_add_source_weights(sources, weights))
    max_words = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words < weight * words_per_weight
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(max_words, weight * words_per_weight).alias("target")
            return sources.select("source", "source_size", target)
        words_per_weight = next_words_per_weight


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = (
            (_source_key(F.lit(name)), F.lit(float(w))) for name, w in weights.items()
        )
        weight = F.try_element_at(
            F.create_map(*(c for pair in pairs for c in pair)), "source"
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    index = ((F.col("number") - 1) % len(weights)).cast("int")
    return with_row_number(sources, [], ["source"], "number").withColumn(
        "weight", F.get(weight_array, index)
    )


def fit_budget(
    sizes: np.ndarray,
    doc_counts: np.ndarray,
    budget: int,
    knapsack_words: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return how many documents of each of the ascending ``sizes`` to select to fill ``budget``."""
    selected = np.zeros_like(doc_counts)
    bulk_budget = max(budget - knapsack_words, 0)
    sampling_rate = bulk_budget / max(int(sizes @ doc_counts), 1)
    deficit = 0.0
    for index in np.flatnonzero(sizes)[::-1]:
        size = int(sizes[index])
        available = int(doc_counts[index])
        deficit += sampling_rate * size * available
        count = max(
            0, min(int(deficit / size + rng.random()), available, bulk_budget // size)
        )
        selected[index], deficit, bulk_budget = (
            count,
            deficit - count * size,
            bulk_budget - count * size,
        )
    return selected + nearest_subset_sum(
        sizes, doc_counts - selected, budget - int(sizes @ selected), rng
    )


def nearest_subset_sum(
    sizes: np.ndarray, available: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack for counts up to ``available`` whose total is nearest ``budget``.

    Each size's count is split into bundles of 1, 2, 4 and so on, which are shuffled to avoid length
    bias. Ties are broken in favour of the smaller total.
    """
    bundles = []
    for index in np.flatnonzero(sizes):
        remaining = min(int(available[index]), 2 * budget // int(sizes[index]))
        count = 1
        while remaining > 0:
            bundles.append((index, min(count, remaining)))
            remaining, count = remaining - count, 2 * count
    rng.shuffle(bundles)

    reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros(len(reachable), np.int32)
    for bundle_index, (index, count) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_words = sizes[index] * count
        new_totals = (
            np.flatnonzero(reachable[:-bundle_words] & ~reachable[bundle_words:])
            + bundle_words
        )
        reachable[new_totals], backpointers[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(available)
    while total:
        index, count = bundles[backpointers[total]]
        selected[index] += count
        total -= sizes[index] * count
    return selected
