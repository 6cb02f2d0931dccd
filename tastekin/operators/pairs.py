"""Represent ratings as sparse vectors and compute pairwise sums over their shared entries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import DECIMAL_PLACES, round_half_up
from tastekin.operators.joins import (
    JoinStats,
    Transform,
    join_lookup,
    expand,
    compute_join_stats,
)
from tastekin.operators.measures import PAIR_SUMS, PAIR_TERMS, TOTALS, SimilarityMeasure
from tastekin.operators.parcels import ProductSpec
from tastekin.operators.ranking import top_k
from tastekin.operators.tiles import (
    can_tile,
    assign_anchors,
    multiply_tiled,
    rank_both_directions,
)
from tastekin.session import broadcast_limit, shuffle_tasks
from tastekin.sources.scratch import stage

# For each axis, the vector id column and the entry key column.
AXES = {"user": ("user_id", "item_id"), "item": ("item_id", "user_id")}

# Entries per map when comparing given pairs. Map lookups in Spark are linear scans.
_CHUNK_SIZE = 128

# Above this multiple of the broadcast limit, joined rows are summed and ranked faster in tiles.
_PAIRS_PER_BROADCAST_ROW = 64


@dataclass(frozen=True)
class SearchCriteria:
    """Filters for a similarity search. Pairs with an undefined similarity are always excluded."""

    measure: SimilarityMeasure
    #: Minimum similarity, inclusive and compared at nine decimal places.
    min_sim: float | None = None
    #: Keep each id's top ``k``, by similarity rounded to ``places``; ties go to the smaller id.
    k: int | None = None
    places: int = DECIMAL_PLACES
    #: Return each pair once, smaller id first, rather than in both directions.
    once: bool = False

    @property
    def pairing(self) -> str:
        return "id < other_id" if self.once else "id != other_id"

    def admits(self, sim: str) -> Column:
        if self.min_sim is None:
            return F.expr(f"({sim}) IS NOT NULL")
        return round_half_up(sim) >= self.min_sim

    def select(self, sums: DataFrame) -> DataFrame:
        """Compute ``sim`` from pairwise sums and keep the pairs that meet these criteria."""
        columns = [*pair_column_names("id", *self.measure.totals), *self.measure.sums]
        pairs = sums.selectExpr(*columns, f"{self.measure.formula} AS sim")
        pairs = pairs.filter(self.admits("sim"))
        return (
            pairs
            if self.k is None
            else get_top_k_neighbours(pairs, self.k, self.places)
        )


def get_top_k_neighbours(
    pairs: DataFrame, k: int, places: int = DECIMAL_PLACES
) -> DataFrame:
    """Return each id's top ``k`` pairs by rounded ``sim``; ties go to the smaller ``other_id``."""
    return top_k(pairs, ["id"], [round_half_up("sim", places).desc(), "other_id"], k)


def get_top_k_from_stored_pairs(
    pairs: DataFrame, k: int, row_count: int | None = None
) -> DataFrame:
    """Return :func:`get_top_k_neighbours` for both ids of stored ``id, other_id, sim`` rows.

    ``sim`` must be defined. ``row_count`` selects the plan; omitting it costs an extra scan.
    """
    row_count = pairs.count() if row_count is None else row_count
    if row_count > broadcast_limit(pairs.sparkSession) and can_tile(
        pairs, "id", "other_id"
    ):
        return rank_both_directions(pairs, row_count, k)
    return get_top_k_neighbours(symmetrise_pairs(pairs, "sim"), k)


def check_axis(axis: str) -> None:
    if axis not in AXES:
        raise ValueError(f"axis must be one of {', '.join(AXES)}, got {axis!r}")


def to_vector_entries(ratings: DataFrame, axis: str) -> DataFrame:
    """Convert ratings to ``id, key, value`` entries, with one vector per user or per item."""
    check_axis(axis)
    id_column, key_column = AXES[axis]
    return ratings.selectExpr(
        f"{id_column} AS id", f"{key_column} AS key", "double(rating) AS value"
    )


def compute_vector_totals(entries: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each vector's ``size``, ``norm`` or both, over all of its entries."""
    return entries.groupBy("id").agg(
        *[F.expr(f"{TOTALS[name]} AS {name}") for name in names]
    )


def add_vector_totals(entries: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add vector totals to the entries, to avoid joining them to the far larger pairs table."""
    missing_totals = [name for name in names if name not in entries.columns]
    return (
        join_lookup(entries, compute_vector_totals(entries, missing_totals), "id")
        if missing_totals
        else entries
    )


def fingerprint(condition: str = "true") -> Column:
    """Aggregate entries into an order-independent 128-bit hash of their keys and values."""
    hash_exprs = (
        f"bit_xor(IF({condition}, xxhash64({seed}, key, value), 0L))" for seed in (1, 2)
    )
    return F.expr(f"array({', '.join(hash_exprs)}) AS fingerprint")


def filter_by_ids(df: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Keep rows whose ``id`` is in the single column of ``ids``, or all rows if it is None."""
    return df if ids is None else df.join(ids.toDF("id"), "id", "left_semi")


def pair_column_names(*columns: str) -> list[str]:
    return [name for column in columns for name in (column, f"other_{column}")]


def add_other_prefix(df: DataFrame) -> DataFrame:
    """Prefix every column except ``key`` with ``other_``, for the second vector of a pair."""
    return df.toDF(*[name if name == "key" else f"other_{name}" for name in df.columns])


def symmetrise_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Expand pairs that are stored once into both directions, in a single scan."""
    directions = "array(struct(id, other_id), struct(other_id AS id, id AS other_id))"
    return pairs.selectExpr(f"inline({directions})", *columns)


def join_shared_entries(
    left: DataFrame, right: DataFrame, then: Transform, stats: JoinStats | None = None
) -> DataFrame:
    """Join the entries of ``left`` and ``right`` on ``key`` and aggregate them with ``then``."""
    stats = stats or compute_join_stats(left, right, ["key"])
    return expand(left, add_other_prefix(right), ["id"], ["key"], then, stats)


def sum_pairs(
    shared: DataFrame, sums: Sequence[str], vector_columns: Sequence[str]
) -> DataFrame:
    """Aggregate shared entries to one row per pair, keeping ``vector_columns`` from both sides."""
    return shared.groupBy(*pair_column_names("id", *vector_columns)).agg(
        *[F.expr(f"{PAIR_SUMS[name]} AS {name}") for name in sums]
    )


def needs_tiling(
    entries: DataFrame, stats: JoinStats, *measures: SimilarityMeasure
) -> bool:
    """Return whether tiling is supported and entries or pairs exceed the broadcast join limits."""
    is_supported = can_tile(entries, "id", "key") and all(
        measure.over_arrays for measure in measures
    )
    max_output_rows = _PAIRS_PER_BROADCAST_ROW * broadcast_limit(entries.sparkSession)
    return is_supported and (
        not stats.fits_broadcast or stats.output_rows > max_output_rows
    )


def find_tiled_pairs(
    left: DataFrame,
    right: DataFrame,
    stats: JoinStats,
    criteria: SearchCriteria,
    *extra_measures: SimilarityMeasure,
    levels: Sequence[float] = (),
) -> DataFrame:
    """Compute the rows of :meth:`SearchCriteria.select` for all measures in one tiled pass.

    ``ranking`` is the measure index: 0 for ``criteria.measure``, then 1 onwards for
    ``extra_measures``. With ``levels``, one pair represents all neighbours of its id that meet the
    same thresholds, counted in ``partners``. Totals already on both sides are not recomputed.
    """
    measures = [criteria.measure, *extra_measures]
    sums = list(dict.fromkeys(name for measure in measures for name in measure.sums))
    totals = list(
        dict.fromkeys(name for measure in measures for name in measure.totals)
    )
    missing_totals = [name for name in totals if name not in left.columns]
    spec = ProductSpec(
        {name: PAIR_TERMS[name] for name in sums + ["rises"] * ("uphill" in sums)},
        [measure.over_arrays for measure in measures],
        totals,
        min_score=criteria.min_sim,
        k=criteria.k,
        places=criteria.places,
        pairing=np.less if criteria.once else np.not_equal,
        rivals=_get_pruning_limit(criteria, measures),
        levels=sorted(levels),
        rising="value" if sums == ["uphill"] else "id" if criteria.once else None,
        squared=["norm"] * ("norm" in missing_totals),
    )

    def select_valid_entries(entries: DataFrame) -> DataFrame:
        valid_entries = entries.filter("id IS NOT NULL AND value IS NOT NULL")
        return valid_entries.drop("value") if sums == ["shared"] else valid_entries

    totals_sql = {**TOTALS, "norm": PAIR_SUMS["squares"]}
    agg_exprs = [F.expr(f"{totals_sql[name]} AS {name}") for name in missing_totals]
    left_entries = select_valid_entries(left)
    right_entries = left_entries if right is left else select_valid_entries(right)
    if agg_exprs and right is not left:
        right_entries = join_lookup(
            right_entries, right.groupBy("id").agg(*agg_exprs), "id", "left"
        )
    pairs = multiply_tiled(
        left_entries,
        right_entries,
        stats,
        spec,
        assign_anchors(left.filter("id IS NOT NULL"), *agg_exprs),
    )
    columns = [*pair_column_names("id", *totals), *sums]
    count_columns = (
        name for name in ("shared", *pair_column_names("size")) if name in columns
    )
    cases = " ".join(
        f"WHEN {n} THEN {measure.formula}" for n, measure in enumerate(measures)
    )
    optional_columns = ["rank"] * (criteria.k is not None) + ["partners"] * bool(levels)
    return pairs.withColumns(
        {name: F.col(name).cast("long") for name in count_columns}
    ).selectExpr(
        *columns, f"CASE ranking {cases} END AS sim", *optional_columns, "ranking"
    )


def _get_pruning_limit(
    criteria: SearchCriteria, measures: Sequence[SimilarityMeasure]
) -> int | None:
    """Return how many higher-ranked vectors on a key prune a candidate that shares only that key.

    The limit allows for one of them being the query vector itself.
    """
    if all(measure.needs_two for measure in measures):
        return 0
    is_top_k = criteria.k is not None and not criteria.once
    return (
        criteria.k + 1
        if is_top_k and all(m.monotone or m.needs_two for m in measures)
        else None
    )


def sum_given_pairs(
    pairs: DataFrame, entries: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Compute exact sums and totals for distinct ``id, other_id`` pairs that share an entry.

    Vectors are hashed by key into chunks of bounded size; most fit in one. Each chunk of a pair's
    shorter vector is joined only to the chunks of the longer one that can contain its keys.
    """

    def chunk_index_sql(key: str, size: str) -> str:
        return f"pmod(xxhash64({key}), ceil({size} / {_CHUNK_SIZE}))"

    chunked = stage(
        add_vector_totals(entries, list(TOTALS))
        .groupBy("id", *TOTALS, F.expr(chunk_index_sql("key", "size")).alias("chunk"))
        .agg(F.expr("map_from_entries(collect_list(struct(key, value))) AS entries"))
    )
    totals = chunked.select("id", *TOTALS).distinct()
    chunks = chunked.select("id", "chunk", "entries")
    long_size = "greatest(size, other_size)"
    target_chunks = f"array_distinct(transform(map_keys(short), key -> {chunk_index_sql('key', long_size)}))"
    oriented_pairs = (
        join_lookup(
            join_lookup(pairs, totals, "id"), add_other_prefix(totals), "other_id"
        )
        .selectExpr(
            "*", *swap_by_length("size", "id", "other_id", "short_id", "long_id")
        )
        .repartition(shuffle_tasks(pairs.sparkSession), "id", "other_id")
    )
    probes = join_lookup(
        oriented_pairs, chunks.toDF("short_id", "short_chunk", "short"), "short_id"
    )
    probes = probes.withColumn(
        "chunk",
        F.expr(f"explode(IF({long_size} > {_CHUNK_SIZE}, {target_chunks}, array(0L)))"),
    )
    shared = (
        join_lookup(
            probes, chunks.toDF("long_id", "chunk", "long"), ["long_id", "chunk"]
        )
        .withColumn(
            "key", F.expr("explode(array_intersect(map_keys(short), map_keys(long)))")
        )
        .selectExpr(
            "*",
            *swap_by_length("size", "short[key]", "long[key]", "value", "other_value"),
        )
    )
    return sum_pairs(shared, measure.sums, measure.totals)


def swap_by_length(length: str, first: str, second: str, *aliases: str) -> list[str]:
    """Return two aliased SQL expressions, swapped for pairs whose first vector is longer."""
    should_swap = f"{length} > other_{length}"
    exprs = (
        f"IF({should_swap}, {second}, {first})",
        f"IF({should_swap}, {first}, {second})",
    )
    return [f"{expr} AS {alias}" for expr, alias in zip(exprs, aliases, strict=True)]
