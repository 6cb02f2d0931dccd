"""Upper bounds that prune pairs within a hot key without materialising them (see ``crowds``).

The bound comes from prefix filtering (Bayardo, Ma and Srikant, 2007; Anastasiu and Karypis, 2014).
With keys ordered from rare to frequent, the dot product after a pair's first common key is at most
the product of their suffix norms. A key's entries are bucketed into *cells* of similar weight, and
a query probes a cell only if a candidate with the cell's best-case statistics could meet the
search criteria. Bucketing affects performance but not results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastekin.functions.numbers import round_half_up
from tastekin.operators.joins import expand
from tastekin.operators.measures import SimilarityMeasure
from tastekin.operators.pairs import SearchCriteria, add_other_prefix, pair_column_names
from tastekin.sources.scratch import stage, stage_counted

# Best-case statistics over a cell's members, as output name -> (aggregate, input column).
_BEST_TRAITS = {
    "low_id": ("min", "other_id"),
    "low_size": ("min", "other_size"),
    "low_unit": ("min", "other_unit"),
    "high_unit": ("max", "other_unit"),
    "high_value": ("max", "other_value"),
    "high_rest": ("max", "other_rest"),
    "high_tail": ("max", "other_tail"),
    "first_copy": ("min", "other_copy_no"),
    "camps_met": ("bit_and", "other_camps_met"),
}

# Bucketing expressions that define the cells, for each sum or total a measure may use.
_CELL_STEPS = {
    "shared": ["floor(2 * log2(other_tail))"],
    "size": ["floor(4 * log2(other_size))"],
    "norm": ["ceil(16 * other_unit)", "ceil(16 * other_rest)"],
    "uphill": ["ceil(2 * other_value)"],
}


def add_suffix_stats(hot_entries: DataFrame) -> DataFrame:
    """Add the vector suffix statistics needed by the upper bound to hot-key entries.

    ``unit`` is the value and ``rest`` is the norm over the more frequent keys, both divided by the
    vector's norm; ``tail`` counts this key and the more frequent ones. A window partition holds one
    row per hot key, so it is smaller than the entry count divided by the group limit.
    """
    by_frequency = Window.partitionBy("id").orderBy(F.desc("holders"), "key")
    more_frequent = by_frequency.rowsBetween(Window.unboundedPreceding, -1)
    return (
        hot_entries.withColumn("unit", F.expr("coalesce(try_divide(value, norm), 0D)"))
        .withColumn("tail", F.row_number().over(by_frequency))
        .withColumn("rest", F.expr("sum(unit * unit)").over(more_frequent))
        .withColumn("rest", F.expr("sqrt(coalesce(rest, 0D))"))
    )


def add_upper_bound(
    df: DataFrame, measure: SimilarityMeasure, **best_case: str
) -> DataFrame:
    """Add ``ceiling``: the measure over best-case sums and totals, padded for rounding error."""
    required_cols = [
        name
        for name in best_case
        if name in (*measure.sums, *pair_column_names(*measure.totals))
    ]
    best_case_df = df.selectExpr("*", "struct(*) AS actual").withColumns(
        {name: F.expr(best_case[name]) for name in required_cols}
    )
    formula = measure.ceiling or measure.formula
    return best_case_df.selectExpr("actual.*", f"{formula} + 1e-12 AS ceiling")


def generate_candidate_pairs(
    queries: DataFrame,
    members: DataFrame,
    criteria: SearchCriteria,
    passthrough_cols: Sequence[str],
) -> DataFrame | None:
    """Return the distinct pairs left after upper-bound pruning, or None if every cell is pruned.

    Both inputs are hot-key entries with suffix statistics. For a top-k search, queries also have
    ``camp, copies, bar, bar_id`` and members have ``camps_met, copy_no, tier``. The result contains
    both sides' ids and ``passthrough_cols``, and may include self-pairs.
    """
    measure = criteria.measure
    bucket_exprs = [
        expr
        for name in measure.sums + measure.totals
        for expr in _CELL_STEPS.get(name, [])
    ]
    cell = F.hash(*map(F.expr, bucket_exprs), *(["other_tier"] if criteria.k else []))
    members = stage(add_other_prefix(members).withColumn("cell", cell))
    stat_specs = {
        name: spec for name, spec in _BEST_TRAITS.items() if spec[1] in members.columns
    }

    cells = members.groupBy("key", "cell").agg(
        *[
            F.expr(f"{agg_func}({column}) AS {name}")
            for name, (agg_func, column) in stat_specs.items()
        ]
    )
    candidate_cells = _prune_by_upper_bound(
        expand(queries, cells, row=["id"], via=["key"]), criteria
    )
    probes, num_probes = stage_counted(candidate_cells.select(*queries.columns, "cell"))
    if not num_probes:
        return None

    pair_cols = pair_column_names("id", *passthrough_cols)
    member_stats = [f"{column} AS {name}" for name, (_, column) in stat_specs.items()]
    return expand(
        probes,
        members.selectExpr("key", "cell", *pair_cols[1::2], *member_stats),
        row=["id"],
        via=["key", "cell"],
        then=lambda offers: _prune_by_upper_bound(offers, criteria)
        .select(pair_cols)
        .distinct(),
    )


def _prune_by_upper_bound(offers: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """Keep the query-cell or query-member pairs whose upper bound meets the search criteria.

    The bound assumes that the row's key is the pair's rarest shared key. Every pair is evaluated
    at that key, so underestimating the bound at other keys does not lose results.
    """
    key_bound = "greatest(unit * low_unit, unit * high_unit)"
    suffix_bound = "rest * high_rest"
    offers = add_upper_bound(
        offers,
        criteria.measure,
        norm="1D",
        other_norm="1D",
        other_size="low_size",
        shared="least(tail, high_tail)",
        dot=f"{key_bound} + {suffix_bound}",
        uphill=f"""CASE WHEN high_value > value THEN greatest({key_bound}, 0D) + {suffix_bound}
                        WHEN least(tail, high_tail) > 1 THEN {suffix_bound} END""",
    ).filter(criteria.admits("ceiling"))
    if criteria.k is None:
        return offers
    return offers.withColumn(
        "ceiling", round_half_up("ceiling", criteria.places)
    ).filter(
        "camp & camps_met = 0 AND first_copy <= copies"
        " AND (bar IS NULL OR ceiling > bar OR (ceiling = bar AND low_id < bar_id))"
    )
