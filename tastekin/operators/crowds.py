"""Exact similarity search that avoids a full self-join on hot keys.

A key is *hot* when it occurs in more vectors than the group limit, such as a product on a tenth of
all devices. A self-join on it is quadratic, yet few of the resulting pairs reach a threshold or a
top-k list. The search therefore runs in two passes:

1. Score the pairs that share a non-hot key, and pair each vector containing a hot key with a few
   *seeds*, that key's highest-priority vectors. An id's k-th best score so far is its top-k
   threshold (``bar``).
2. All remaining pairs share only hot keys. Use upper bounds (see ``bounds``) to prune those that
   cannot reach the similarity threshold or beat the top-k threshold, then score the rest.

Vectors with identical hot-key entries and totals are effectively *duplicates* for any vector that
shares no other key with them, so the second pass needs only the first few of each duplicate group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import round_half_up
from tastekin.operators import bounds
from tastekin.operators.joins import JoinStats, join_lookup, fits_broadcast, sized_join
from tastekin.operators.measures import PAIR_SUMS, TOTALS
from tastekin.operators.pairs import (
    SearchCriteria,
    pair_column_names,
    swap_by_length,
    fingerprint,
    filter_by_ids,
    join_shared_entries,
    sum_given_pairs,
    sum_pairs,
)
from tastekin.operators.ranking import with_row_number, top_k
from tastekin.sources.scratch import stage, stage_counted, stage_measured

# A query's best matches depend on the sign of its value, so each sign (camp) has its own seeds.
_POSITIVE, _NEGATIVE, _ZERO = 0b001, 0b010, 0b100


@dataclass(frozen=True)
class _HotKeySplit:
    """Staged search entries, split into hot (``crowded``) and non-hot (``ordinary``) keys."""

    goal: SearchCriteria
    ordinary: DataFrame
    crowded: DataFrame
    crowded_rows: int
    #: True if the measure uses entry values and at least one is zero or negative.
    signed: bool

    @property
    def carried(self) -> list[str]:
        return [*self.goal.measure.totals, "crowd_size", "crowd_norm"]

    @property
    def alike(self) -> list[str]:
        """The columns that identify a group of duplicate vectors."""
        return ["fingerprint", *self.goal.measure.totals]

    @property
    def sharing_only_helps(self) -> bool:
        return self.goal.measure.ceiling is None and not self.signed


def search_crowds(
    entries: DataFrame,
    stats: JoinStats,
    criteria: SearchCriteria,
    query_ids: DataFrame | None,
    corpus_ids: DataFrame | None,
) -> DataFrame:
    """Return the pairs from ``query_ids`` to ``corpus_ids`` that satisfy ``criteria``."""
    split = _split(entries, stats, criteria)
    entry_columns = ["id", "key", "camp", *split.carried]
    non_hot = split.ordinary.withColumn("camp", F.lit(0)).select(
        *entry_columns, "value"
    )
    left = filter_by_ids(non_hot, query_ids)
    right = filter_by_ids(non_hot, corpus_ids)
    queries = filter_by_ids(split.crowded, query_ids)
    corpus = filter_by_ids(split.crowded, corpus_ids)
    if criteria.k is not None:
        # Join queries to seeds without values, because hot-key entries are summed afterwards.
        seeds, corpus = _choose_seeds(corpus, split)
        left = left.unionByName(queries.select(entry_columns), allowMissingColumns=True)
        right = right.unionByName(seeds.select(entry_columns), allowMissingColumns=True)

    def score_pairs(matches: DataFrame) -> DataFrame:
        return criteria.select(
            _sum_candidate_pairs(matches.filter("camp = other_camp"), split)
        )

    first_pass = stage(join_shared_entries(left, right, score_pairs))
    if criteria.k is not None:
        queries = _add_top_k_thresholds(queries, first_pass, split)
    candidates = bounds.generate_candidate_pairs(
        queries, corpus, criteria, split.carried
    )
    if candidates is None:
        return first_pass
    missing = candidates.filter(criteria.pairing).join(
        first_pass, ["id", "other_id"], "left_anti"
    )
    if split.sharing_only_helps:
        # Pairs rejected in the first pass may be underestimated here, so they stay rejected.
        sums = _add_hot_key_sums(missing, split)
    else:
        sums = sum_given_pairs(
            missing.select("id", "other_id"), entries, criteria.measure
        )
    return criteria.select(sums.unionByName(first_pass, allowMissingColumns=True))


def count_links_with_hot_keys(
    entries: DataFrame, stats: JoinStats, criteria: SearchCriteria
) -> DataFrame:
    """Return signed ``id, other_id, sim, partners`` rows for ``similarity.cosine_links_with_counts``.

    Each id is linked to whole duplicate groups using its similarity over hot keys only. A match
    that also shares a non-hot key is subtracted from that count and re-added at its true similarity.
    """
    split = _split(entries, stats, criteria)
    measure = criteria.measure
    hot_key_sums = {name: F.col(f"crowd_{name}") for name in measure.sums}

    def compute_corrections(matches: DataFrame) -> DataFrame:
        sums = _sum_candidate_pairs(matches, split).withColumn(
            "whole", F.expr(measure.formula)
        )
        stack_expr = f"stack(2, whole, 1L, {measure.formula}, -1L) AS (sim, partners)"
        return sums.withColumns(hot_key_sums).selectExpr("id", "other_id", stack_expr)

    non_hot = split.ordinary.select("id", "key", "value", *split.carried)
    links = join_shared_entries(non_hot, non_hot, compute_corrections)
    by_group = split.crowded.filter("tail = 1").groupBy(split.alike)
    groups = by_group.agg(F.min("id").alias("leader"), F.count("*").alias("group_size"))
    queries = join_lookup(split.crowded, groups, split.alike)
    passthrough_columns = [*split.carried, "leader", "group_size"]
    group_pairs = bounds.generate_candidate_pairs(
        queries, queries.filter("id = leader"), criteria, passthrough_columns
    )
    if group_pairs is not None:
        partner_count = "other_group_size - IF(leader = other_id, 1, 0)"
        sums = _add_hot_key_sums(group_pairs, split)
        links = links.union(
            sums.selectExpr("id", "other_id", measure.formula, partner_count)
        )
    return links.filter(criteria.admits("sim"))


def _split(
    entries: DataFrame, stats: JoinStats, criteria: SearchCriteria
) -> _HotKeySplit:
    """Split entries by hot key, adding key frequencies and each vector's overall and hot totals."""
    keys = stats.per_key.selectExpr(
        "key",
        "right_rows AS holders",
        f"least(left_rows, right_rows) > {stats.limit} AS crowded",
    )
    flagged = join_lookup(entries, keys, "key")
    vector_stats = flagged.groupBy("id").agg(
        *[
            F.expr(f"{TOTALS[name]} AS {name}")
            for name in TOTALS
            if name not in entries.columns
        ],
        F.expr("count_if(crowded) AS crowd_size"),
        F.expr("sqrt(sum(IF(crowded, value * value, 0D))) AS crowd_norm"),
        F.expr("sum(IF(crowded, 0L, holders)) AS ordinary_partners"),
        fingerprint("crowded"),
    )
    enriched, metrics = stage_measured(
        join_lookup(flagged, vector_stats, "id"), lowest="min(value)"
    )
    signed = metrics["lowest"] <= 0 and "norm" in criteria.measure.totals
    sign_flag = f"CASE WHEN value < 0 THEN {_NEGATIVE} WHEN value = 0 THEN {_ZERO} ELSE {_POSITIVE} END"
    hot = bounds.add_suffix_stats(enriched.filter("crowded"))
    hot, hot_count = stage_counted(
        hot.selectExpr("*", f"{sign_flag if signed else _POSITIVE} camp")
    )
    return _HotKeySplit(
        criteria, enriched.filter("NOT crowded"), hot, hot_count, signed
    )


def _choose_seeds(
    corpus: DataFrame, split: _HotKeySplit
) -> tuple[DataFrame, DataFrame]:
    """Return the seeds per key and sign, and ``corpus`` with ``camps_met, copy_no, tier`` added.

    ``copy_no`` numbers duplicates by id. ``tier`` assigns separate cells to seeds, later duplicates
    and vectors tied with the lowest-priority seed, none of which a bound alone could prune.
    """
    k = split.goal.k
    rankings = [(_POSITIVE, priority) for priority in split.goal.measure.appeals]
    rankings += [(_NEGATIVE, "-unit"), (_ZERO, "0")] if split.signed else []
    priorities = (
        f"array({', '.join(f'double({priority})' for _, priority in rankings)})"
    )
    candidates = corpus.selectExpr("*", f"posexplode({priorities}) AS (way, appeal)")
    candidates = candidates.withColumn(
        "camp", F.get(F.lit([sign for sign, _ in rankings]), "way")
    )
    seed_count = (k + 1) * (1 if split.sharing_only_helps else 2)
    seeds = stage(
        top_k(candidates, ["key", "way"], [F.desc("appeal"), "id"], seed_count)
    )

    min_priorities = ", ".join(
        f"min(IF(way = {i}, appeal, NULL))" for i in range(len(rankings))
    )
    cutoffs = seeds.groupBy("key").agg(F.expr(f"array({min_priorities}) AS cutoffs"))
    sign_masks = seeds.groupBy("id", "key").agg(F.expr("bit_or(camp) AS camps_met"))
    vectors = corpus.filter("tail = 1").select("id", *split.alike)
    duplicates = with_row_number(vectors, split.alike, ["id"], "copy_no")
    ties = f"zip_with({priorities}, cutoffs, (appeal, cutoff) -> appeal = cutoff)"
    duplicate_bucket = f"floor(log2(ceil(copy_no / {k + 1})))"
    return seeds, (
        join_lookup(corpus, cutoffs, "key")
        .join(duplicates.select("id", "copy_no"), "id")
        .join(sign_masks, ["id", "key"], "left")
        .fillna(0, "camps_met")
        .withColumn("tier", F.expr(f"hash(camps_met, {ties}, {duplicate_bucket})"))
    )


def _sum_candidate_pairs(matches: DataFrame, split: _HotKeySplit) -> DataFrame:
    """Compute full sums for matched pairs, pruning some that cannot reach the threshold."""
    criteria = split.goal
    pairs = sum_pairs(
        matches.filter(criteria.pairing), criteria.measure.sums, split.carried
    )
    non_hot_pairs = pairs.filter("least(crowd_size, other_crowd_size) = 0")
    partial = bounds.add_upper_bound(
        pairs.filter("least(crowd_size, other_crowd_size) > 0"),
        criteria.measure,
        shared="shared + least(crowd_size, other_crowd_size)",
        dot="coalesce(dot, 0D) + crowd_norm * other_crowd_norm",
        uphill="coalesce(uphill, 0D) + crowd_norm * other_crowd_norm",
    )
    completed = _add_hot_key_sums(
        partial.filter(criteria.admits("ceiling")).drop("ceiling"), split
    )
    return completed.unionByName(non_hot_pairs, allowMissingColumns=True)


def _add_hot_key_sums(pairs: DataFrame, split: _HotKeySplit) -> DataFrame:
    """Aggregate each pair's shared hot-key entries as ``crowd_<sum>`` and add them to its sums.

    Entries of the shorter vector are looked up in the longer one. A seed is paired with every
    vector containing its key, so the joins may be skewed on either id.
    """
    sum_names = split.goal.measure.sums
    hot_count = split.crowded_rows
    shorter, longer = (
        split.crowded.selectExpr(f"id AS {side}_id", "key", f"value AS {side}_value")
        for side in ("short", "long")
    )
    oriented = pairs.selectExpr(
        "*", *swap_by_length("crowd_size", "id", "other_id", "short_id", "long_id")
    )
    if not fits_broadcast(shorter, hot_count):
        oriented = stage(oriented)
    expanded = sized_join(oriented, shorter, hot_count, ["short_id"], ["long_id"])
    long_ids = oriented.select("long_id")
    matched_value = "nvl2(long_value, short_value, NULL)"
    aggregates = []
    for name in sum_names:
        old = f"first({name})" if name in pairs.columns else "NULL"
        new = PAIR_SUMS[name]
        aggregates += [
            f"{new} AS crowd_{name}",
            f"coalesce({old} + {new}, {old}, {new}) AS {name}",
        ]
    return (
        sized_join(
            expanded,
            longer,
            hot_count,
            ["long_id", "key"],
            ["short_id"],
            "left",
            keys=long_ids,
        )
        .selectExpr(
            "*",
            *swap_by_length(
                "crowd_size", matched_value, "long_value", "value", "other_value"
            ),
        )
        .groupBy(
            pairs.drop(
                *sum_names, *pair_column_names("crowd_size", "crowd_norm")
            ).columns
        )
        .agg(*map(F.expr, aggregates))
    )


def _add_top_k_thresholds(
    queries: DataFrame, first_pass: DataFrame, split: _HotKeySplit
) -> DataFrame:
    """Add each query's top-k threshold and the number of duplicates to consider (``copies``).

    Among duplicates, only the first ``k`` other than the query itself can rank. If a shared non-hot
    key can lower similarity, one more is needed for each match on such a key.
    """
    criteria = split.goal
    margin = "0" if split.sharing_only_helps else "ordinary_partners"
    thresholds = first_pass.filter(f"rank = {criteria.k}").select(
        "id",
        round_half_up("sim", criteria.places).alias("bar"),
        F.col("other_id").alias("bar_id"),
    )
    return queries.withColumn("copies", F.expr(f"{criteria.k + 1} + {margin}")).join(
        thresholds, "id", "left"
    )
