"""All-pairs similarity and nearest-neighbour search for users or items.

Results are exact and contain ``id, other_id, sim`` plus the measure's sums and totals. Pairs of
vectors with no common entry, or with an undefined similarity, are never returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import DECIMAL_PLACES, SMALLEST_POSITIVE, round_half_up
from tastekin.operators.crowds import count_links_with_hot_keys, search_crowds
from tastekin.operators.joins import (
    JoinStats,
    join_lookup,
    broadcast_if_small,
    compute_join_stats,
    compute_multi_join_stats,
)
from tastekin.operators.measures import COSINE, TOTALS, SimilarityMeasure
from tastekin.operators.pairs import (
    SearchCriteria,
    get_top_k_neighbours,
    symmetrise_pairs,
    needs_tiling,
    filter_by_ids,
    join_shared_entries,
    sum_pairs,
    find_tiled_pairs,
    to_vector_entries,
    add_vector_totals,
)
from tastekin.operators.ranking import top_k
from tastekin.session import lookup_cost
from tastekin.sources.scratch import stage, stage_measured

# If hot keys fill at most this many tiles, a direct join is cheaper than a pruned search.
_CHEAP_TILES = 8

# Recompute in full when the fraction of stale lists, or of entries in their vectors, exceeds this.
_MOSTLY_STALE = 0.75


def similar_pairs(
    ratings: DataFrame,
    axis: str,
    measure: SimilarityMeasure,
    min_sim: float | None = None,
) -> DataFrame:
    """Return each similar pair once, with the smaller id first."""
    return search(ratings, axis, SearchCriteria(measure, min_sim, once=True))


def similar_to_targets(
    ratings: DataFrame,
    axis: str,
    measure: SimilarityMeasure,
    min_sim: float | None = SMALLEST_POSITIVE,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return all neighbours of each target, by default only those with a positive similarity.

    ``targets`` is a table with a single id column.
    """
    return search(ratings, axis, SearchCriteria(measure, min_sim), targets)


def nearest(
    ratings: DataFrame,
    axis: str,
    measure: SimilarityMeasure,
    k: int,
    *,
    min_sim: float | None = None,
    places: int = DECIMAL_PLACES,
    targets: DataFrame | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return each target's ``k`` nearest neighbours, with their ``rank``.

    Similarities are ranked at ``places`` decimal places, and ties go to the smaller id.
    ``targets`` and ``among`` are single-column tables that restrict the query ids and candidate
    ids respectively; both filters are applied before pairs are generated.
    """
    return search(
        ratings, axis, SearchCriteria(measure, min_sim, k, places), targets, among
    )


def nearest_per_measure(
    ratings: DataFrame, axis: str, measures: Sequence[SimilarityMeasure], k: int
) -> DataFrame:
    """Return the top ``k`` neighbours per measure as ``id, other_id, measure, sim, rank``.

    The measures share a single join where possible.
    """
    entries = to_vector_entries(ratings, axis)
    load = compute_join_stats(entries, entries, ["key"])
    if _is_search_cheaper(entries, load, k):
        neighbour_dfs = (
            search_crowds(
                entries, load, SearchCriteria(measure, k=k), None, None
            ).selectExpr(
                "id", "other_id", f"'{measure.name}' AS measure", "sim", "rank"
            )
            for measure in measures
        )
        return reduce(DataFrame.union, neighbour_dfs)
    if needs_tiling(entries, load, *measures):
        pairs = find_tiled_pairs(
            entries, entries, load, SearchCriteria(measures[0], k=k), *measures[1:]
        )
        measure_name = F.get(F.lit([measure.name for measure in measures]), "ranking")
        return pairs.select(
            "id", "other_id", measure_name.alias("measure"), "sim", "rank"
        )
    sums = sorted({name for measure in measures for name in measure.sums})
    totals = sorted({name for measure in measures for name in measure.totals})
    formulas = ", ".join(f"'{measure.name}', {measure.formula}" for measure in measures)

    def rank_per_measure(shared_entries: DataFrame) -> DataFrame:
        sims = sum_pairs(
            shared_entries.filter("id != other_id"), sums, totals
        ).selectExpr(
            "id", "other_id", f"stack({len(measures)}, {formulas}) AS (measure, sim)"
        )
        order_by = [round_half_up("sim").desc(), "other_id"]
        return top_k(sims.filter("sim IS NOT NULL"), ["id", "measure"], order_by, k)

    vectors = add_vector_totals(entries, totals)
    return join_shared_entries(vectors, vectors, rank_per_measure, load)


def cosine_links_with_counts(
    ratings: DataFrame, axis: str, min_sim: float, levels: Sequence[float] = ()
) -> DataFrame:
    """Return links with cosine >= ``min_sim`` over positive ratings, for degree or connectivity.

    Rows are ``id, other_id, sim, partners``. Summing ``partners`` over an id's rows at or above any
    threshold gives its exact neighbour count at that threshold, and the rows with positive
    ``partners`` connect the same ids as the full set of pairs. One row may represent a whole
    group, which keeps the output linear when near-identical vectors form quadratically many pairs.
    With ``levels``, rows are only valid for counting at those thresholds, and an id may have as
    few as one row per level.
    """
    if not 0 < min_sim <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1, got {min_sim}")
    entries = to_vector_entries(ratings, axis)
    load = compute_join_stats(entries, entries, ["key"])
    use_tiling = needs_tiling(entries, load, COSINE)
    if levels and use_tiling and not _is_search_cheaper(entries, load, 0):
        level_counts = find_tiled_pairs(
            entries, entries, load, SearchCriteria(COSINE, min_sim), levels=levels
        )
        return level_counts.select("id", "other_id", "sim", "partners")
    if is_skewed(load) and (
        not use_tiling or _hot_keys_may_inflate_links(entries, load, min_sim)
    ):
        return count_links_with_hot_keys(entries, load, SearchCriteria(COSINE, min_sim))
    pairs = _pair_up(entries, entries, load, SearchCriteria(COSINE, min_sim, once=True))
    return symmetrise_pairs(pairs, "sim", "1L AS partners")


def refresh_nearest(
    ratings: DataFrame,
    axis: str,
    measure: SimilarityMeasure,
    k: int,
    *,
    previous: DataFrame,
    changed: DataFrame,
    min_sim: float | None = None,
    whole: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Incrementally update the ``previous`` neighbours, given the ids of the ``changed`` vectors.

    Returns the ids whose neighbour list may have changed, and their complete new lists as ``id,
    other_id, sim, rank``. A list is stale, and recomputed, only if its own vector or one of its
    neighbours changed. Other lists keep their similarities and are merged with candidates from the
    changed vectors. If most lists are stale, or their vectors hold most entries, a full recompute
    is cheaper and is used instead. That requires the complete ratings (``whole``); the incremental
    path only needs the vectors that share an entry with a recomputed one.

    The recompute and the candidate search reuse one staged copy of the entries, joined to their
    vector totals, and one pass of key counts.
    """
    columns = ["id", "other_id", "sim"]
    criteria = SearchCriteria(measure, min_sim, k)
    entries = to_vector_entries(ratings, axis)
    vectors, metrics = stage_measured(
        _flag_stale_vectors(entries, previous, changed.toDF("id")),
        share="coalesce(avg(int(stale)), 1D)",
        entry_share="coalesce(try_divide(sum(IF(stale, size, 0L)), sum(size)), 0D)",
        stale="count_if(stale)",
        settled="count_if(NOT stale)",
    )
    if whole and max(metrics["share"], metrics["entry_share"]) > _MOSTLY_STALE:
        neighbours = nearest(ratings, axis, measure, k, min_sim=min_sim)
        return vectors.select("id"), neighbours.select(*columns, "rank")

    stale, fresh = vectors.filter("stale"), vectors.filter("NOT stale")
    stale_entries = stage(
        entries.join(broadcast_if_small(stale, metrics["stale"]), "id")
    )
    fresh_entries = stage(
        entries.join(broadcast_if_small(fresh, metrics["settled"]), "id")
    )
    changed_entries = stale_entries.filter("changed")
    all_entries = stale_entries.union(fresh_entries)
    recompute_stats, candidate_stats = compute_multi_join_stats(
        all_entries, ["key"], ("stale", "true"), ("NOT stale", "changed")
    )

    def find_neighbours(
        left: DataFrame, right: DataFrame, load: JoinStats, **id_filters: DataFrame
    ) -> DataFrame:
        sides = (
            side.select(*entries.columns, *measure.totals) for side in (left, right)
        )
        unflagged_entries = all_entries.drop("stale", "changed")
        neighbours = _search_sides(
            unflagged_entries, *sides, load, criteria, staged=True, **id_filters
        )
        return neighbours.select(*columns, "rank")

    changed, stale, fresh = (
        df.select("id") for df in (stale.filter("changed"), stale, fresh)
    )
    candidates = find_neighbours(
        fresh_entries, changed_entries, candidate_stats, targets=fresh, among=changed
    )
    candidates = stage(candidates.select(columns))
    affected_ids = candidates.select("id").distinct()
    merged = get_top_k_neighbours(
        candidates.union(filter_by_ids(previous, affected_ids).select(columns)), k
    )
    return stale.union(affected_ids), find_neighbours(
        stale_entries, all_entries, recompute_stats, targets=stale
    ).union(merged)


def _flag_stale_vectors(
    entries: DataFrame, previous: DataFrame, changed: DataFrame
) -> DataFrame:
    """Return each id's totals, with flags for a ``stale`` list and a ``changed`` vector."""
    links_to_changed = previous.join(changed.toDF("other_id"), "other_id", "left_semi")
    markers = changed.selectExpr("id", "true AS changed")
    markers = markers.union(links_to_changed.selectExpr("id", "false"))
    grouped = entries.unionByName(markers, allowMissingColumns=True).groupBy("id")
    return grouped.agg(
        F.expr("count_if(changed IS NULL) AS size"),
        F.expr(f"{TOTALS['norm']} AS norm"),
        F.expr("bool_or(changed IS NOT NULL) AS stale"),
        F.expr("bool_or(changed) AS changed"),
    )


def search(
    ratings: DataFrame,
    axis: str,
    goal: SearchCriteria,
    targets: DataFrame | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Find the pairs matching ``goal``, with a direct join unless hot keys would dominate it."""
    entries = to_vector_entries(ratings, axis)
    left = filter_by_ids(entries, targets)
    right = filter_by_ids(entries, among)
    load = compute_join_stats(left, right, ["key"])
    return _search_sides(entries, left, right, load, goal, targets, among)


def _search_sides(
    entries: DataFrame,
    left: DataFrame,
    right: DataFrame,
    load: JoinStats,
    goal: SearchCriteria,
    targets: DataFrame | None = None,
    among: DataFrame | None = None,
    staged: bool = False,
) -> DataFrame:
    """Run :func:`search` on the entries of ``targets`` and ``among``, which may be ``staged``."""
    if _can_prune(goal) and _is_search_cheaper(left, load, goal.k or 0):
        return search_crowds(entries, load, goal, targets, among)
    return _pair_up(left, right, load, goal, staged)


def _pair_up(
    left: DataFrame,
    right: DataFrame,
    load: JoinStats,
    goal: SearchCriteria,
    staged: bool = False,
) -> DataFrame:
    if needs_tiling(left, load, goal.measure):
        # Tile planning scans the left side several times; stage it to filter the targets only once.
        query_entries = left if staged or left is right else stage(left)
        return find_tiled_pairs(query_entries, right, load, goal).drop("ranking")
    sums = goal.measure.sums
    totals = goal.measure.totals
    return join_shared_entries(
        add_vector_totals(left, totals),
        add_vector_totals(right, totals),
        lambda shared_entries: goal.select(
            sum_pairs(shared_entries.filter(goal.pairing), sums, totals)
        ),
        load,
    )


def is_skewed(load: JoinStats) -> bool:
    """Return whether hot keys dominate the join. Other keys' cost is linear in the rating count."""
    non_hot_rows = load.output_rows - load.crowded_rows
    return load.crowded_rows > max(non_hot_rows, _CHEAP_TILES * load.limit**2)


def _is_search_cheaper(query_entries: DataFrame, load: JoinStats, k: int) -> bool:
    """Estimate whether a pruned search over the hot keys is cheaper than joining on them.

    The search looks up a vector's hot-key entries for each pair that shares a non-hot key, and for
    each seed. When vectors have many such entries, this only pays off for very frequent keys. Each
    of these entries also loosens the pruning bounds, and without a broadcast every unpruned
    candidate is shuffled, whereas the output rows of a direct join never are.
    """
    if not is_skewed(load):
        return False
    hot_keys = load.per_key.filter(f"least(left_rows, right_rows) > {load.limit}")
    hot_counts = (
        join_lookup(query_entries, hot_keys, "key", "left_semi").groupBy("id").count()
    )
    num_hot_entries, avg_hot_entries = hot_counts.agg(
        F.sum("count"), F.avg("count")
    ).first()
    num_candidates = load.output_rows - load.crowded_rows + num_hot_entries * (k + 1)
    num_lookups = num_candidates * avg_hot_entries ** (1 if load.fits_broadcast else 3)
    return lookup_cost(query_entries.sparkSession) * num_lookups < load.crowded_rows


def _hot_keys_may_inflate_links(
    entries: DataFrame, load: JoinStats, min_sim: float
) -> bool:
    """Return whether hot keys alone may yield far more links at ``min_sim`` than there are entries.

    A cosine from hot keys alone is bounded by the product of their fractions of the two norms.
    """
    hot_keys = load.per_key.filter(f"right_rows > {load.limit}").selectExpr(
        "key", "true AS crowded"
    )
    norm_fraction = (
        "sqrt(try_divide(sum(IF(crowded, value * value, 0D)), sum(value * value)))"
    )
    vectors = join_lookup(entries, hot_keys, "key", "left").groupBy("id")
    percentages = vectors.agg(F.expr(f"ceil(100 * {norm_fraction}) AS percent")).filter(
        "percent > 0"
    )
    histogram = percentages.groupBy("percent").count().collect()
    max_pairs = sum(
        count_a * count_b
        for pct_a, count_a in histogram
        for pct_b, count_b in histogram
        if pct_a * pct_b >= 100**2 * min_sim
    )
    return max_pairs > _CHEAP_TILES * load.right_rows


def _can_prune(goal: SearchCriteria) -> bool:
    """Return False if every pair sharing a single key belongs in the result anyway."""
    return (
        goal.k is not None or goal.min_sim is not None or "squares" in goal.measure.sums
    )
