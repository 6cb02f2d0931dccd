"""Tiled sparse matrix multiplication for a right side that is too large to broadcast.

The result is partitioned into tiles: a *block* of left ids by a *slab* of right ids. Entries are
shuffled twice, first by key and then, compressed, to the tiles that need them. A key's right
entries are sent to a tile once, however many of the tile's ids have that key, so shuffle size is
not quadratic in key frequency. Joined rows are aggregated and pruned in the task that produces
them and are never written to disk.

Ids with the same min-hash of their keys, their *anchor* (column ``home``), are co-located in one
block, as are anchors that share many keys, a *cluster* (column ``region``). The more similar the
ids that share a key, the fewer tiles it is replicated to, regardless of the tile count. This
placement only affects performance, never results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.operators import parcels
from tastekin.operators.joins import JoinStats, join_lookup, broadcast_if_small
from tastekin.operators.parcels import ProductSpec
from tastekin.operators.ranking import top_k
from tastekin.session import default_parallelism, group_limit
from tastekin.sources.scratch import discard, stage, stage_measured

# Per-task capacity, in units of the squared group limit: the entries per key bucket, and the left
# entries, right entries and joined rows per tile.
_BUCKET_ENTRIES = 0.25
_TILE_LEFT_ENTRIES = 0.5
_TILE_RIGHT_ENTRIES = 3
_TILE_ROWS = 256

# Approximate shuffle size of an uncompressed row, relative to a compressed entry.
_PLAIN_ROW_COST = 5

# Split an anchor or cluster that would hold more than 1/N of a block's entries.
_ANCHORS_PER_BLOCK = 32
# Clustering settings: the minimum joined rows per right entry that enables it, the key sampling
# rate (1 in N), and the number of merge rounds.
_CLUSTERING_THRESHOLD = 12
_CLUSTERING_STEP = 4
_MERGE_ROUNDS = 2
# Sample 1 in N keys when choosing the tile grid.
_PLANNING_STEP = 64

_ARROW_COMPATIBLE_TYPES = {"tinyint", "smallint", "int", "bigint", "string"}


def can_tile(df: DataFrame, *id_cols: str) -> bool:
    """Return whether Arrow compares and sorts these columns the same way as Spark."""
    return all(dict(df.dtypes)[name] in _ARROW_COMPATIBLE_TYPES for name in id_cols)


def assign_anchors(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each id's anchor (``home``), ``entries`` count and extra aggregates in one pass."""
    anchor = F.expr("min(xxhash64(key, 2)) AS home")
    return entries.groupBy("id").agg(anchor, F.expr("count(*) AS entries"), *extra_aggs)


def multiply_tiled(
    left: DataFrame,
    right: DataFrame,
    stats: JoinStats,
    product: ProductSpec,
    anchors: DataFrame | None = None,
) -> DataFrame:
    """Join two ``id, key`` tables of numeric values on ``key`` and select pairs using ``product``.

    Returns ``id, other_id, ranking, score`` and the sums and totals as doubles, plus ``rank`` for a
    top-k product or ``partners`` if it has levels. Null values are passed to the formulas as NaN.
    Detail columns from the left side keep their type, and may be null only if they are doubles.

    ``anchors``, from :func:`assign_anchors`, may include extra left columns per ``id``. These are
    added to the entries in the same join as the block, and apply to both sides of a self-join.
    """
    _validate_k(product.k)
    anchors, metrics = stage_measured(
        assign_anchors(left) if anchors is None else anchors,
        ids="count(*)",
        longest="nvl(max(entries), 0)",
    )
    anchors = _with_clusters(left, anchors, stats, metrics["ids"])
    top_k_rows = metrics["ids"] * (product.k or 0) * len(product.scores)
    num_blocks, num_slabs = _choose_tile_grid(
        left, anchors, stats, metrics["longest"], top_k_rows
    )
    assignments = _assign_blocks(anchors, stats, num_blocks)
    left_with_blocks = left.join(
        broadcast_if_small(assignments, metrics["ids"]), "id", "left"
    )
    sides = left_with_blocks, left_with_blocks if left is right else right
    left_cols, right_cols = (
        ["id", *side.drop("id", "key", "block").columns] for side in sides
    )
    entries = _partition_by_bucket(
        *sides, stats, num_blocks, num_slabs, product.details
    )
    if "other_id" in entries.columns:
        right_cols[0] = "other_id"
    numeric_cols = [
        *product.sums,
        *product.totals,
        *(f"other_{name}" for name in product.totals),
    ]
    id_fields = f"id {dict(left.dtypes)['id']}, other_id {dict(right.dtypes)['id']}"
    double_fields = ", ".join(f"{name} double" for name in ("score", *numeric_cols))
    schema = (
        f"{id_fields}, ranking int, rank int, {double_fields}"
        + ", partners long" * bool(product.levels)
    )
    schema += "".join(
        f", {name} {dict(left.dtypes).get(name, 'double')}" for name in product.details
    )
    pack = partial(parcels.pack, left_cols, right_cols, product.rising)
    pairs = (
        entries.mapInArrow(pack, "tile int, asks binary, offers binary")
        .repartitionById(num_blocks * num_slabs, "tile")
        .mapInArrow(partial(parcels.multiply, product, stats.limit), schema)
    )
    if product.k is None:
        return pairs.drop("rank")
    if num_slabs == 1:
        return pairs
    return top_k(pairs, ["id", "ranking"], [F.desc("score"), "other_id"], product.k)


def rank_both_directions(pairs: DataFrame, num_pairs: int, k: int) -> DataFrame:
    """Return each id's top ``k`` neighbours and their ``rank`` from ``id, other_id, sim`` pairs.

    Pairs are pruned map-side, and the remainder is compressed and shuffled by id block.
    """
    _validate_k(k)
    capacity_unit = group_limit(pairs.sparkSession) ** 2
    num_blocks = max(
        default_parallelism(pairs.sparkSession),
        math.ceil(2 * num_pairs / capacity_unit),
    )
    tile_exprs = (
        f"int(pmod(xxhash64({prefix}id), {num_blocks})) AS {prefix}tile"
        for prefix in ("", "other_")
    )
    id_type = dict(pairs.dtypes)["id"]
    bucket_size = math.ceil(_BUCKET_ENTRIES * capacity_unit)
    schema = f"id {id_type}, other_id {id_type}, sim double, rank int"
    return (
        pairs.selectExpr("id", "other_id", "sim", *tile_exprs)
        .mapInArrow(
            partial(parcels.pack_best, k, bucket_size), "tile int, pairs binary"
        )
        .repartitionById(num_blocks, "tile")
        .mapInArrow(partial(parcels.merge_best, k), schema)
    )


def _validate_k(k: int | None) -> None:
    if k is not None and k < 1:
        raise ValueError(f"the number of rows to keep must be at least 1, got {k}")


def _with_clusters(
    left: DataFrame, anchors: DataFrame, stats: JoinStats, num_ids: int
) -> DataFrame:
    """Add each anchor's cluster (``region``) using label propagation with graph contraction.

    Each key is labelled with the cluster in which it is most frequent, and each cluster takes the
    most common label among its entries. Only the keys with the lowest hashes are sampled, as they
    include nearly all min-hashes.
    """
    anchors = anchors.withColumn("region", F.col("home"))
    non_hot_rows = stats.output_rows - stats.crowded_rows
    input_rows = max(stats.left_rows, stats.right_rows)
    if non_hot_rows < max(
        _CLUSTERING_THRESHOLD * input_rows, _TILE_RIGHT_ENTRIES * stats.limit**2
    ):
        return anchors
    sample = left.filter(f"xxhash64(key, 2) < {2**64 // _CLUSTERING_STEP - 2**63}L")
    edges = sample.join(broadcast_if_small(anchors, num_ids), "id").selectExpr(
        "key", "region", "1L AS n"
    )
    new_cluster = F.coalesce("target", "region")
    staged_dfs = []
    for _ in range(_MERGE_ROUNDS):
        edges = stage(edges.groupBy("key", "region").agg(F.sum("n").alias("n")))
        key_labels = edges.groupBy("key").agg(
            F.expr("max(struct(n, region)).region AS target")
        )
        votes = (
            join_lookup(edges, key_labels, "key")
            .groupBy("region", "target")
            .agg(F.sum("n").alias("n"))
        )
        cluster_mapping = stage(
            votes.groupBy("region").agg(F.expr("max(struct(n, target)).target target"))
        )
        staged_dfs += [edges, cluster_mapping]
        edges, anchors = (
            join_lookup(df, cluster_mapping, "region", "left")
            .withColumn("region", new_cluster)
            .drop("target")
            for df in (edges, anchors)
        )
    anchors = stage(anchors)
    discard(*staged_dfs)
    return anchors


def _choose_tile_grid(
    left: DataFrame,
    anchors: DataFrame,
    stats: JoinStats,
    max_vector_size: int,
    top_k_rows: int,
) -> tuple[int, int]:
    """Choose the block and slab counts that minimise the shuffle while each tile fits in a task."""
    parallelism = default_parallelism(left.sparkSession)
    capacity_unit = stats.limit**2
    right_capacity = _TILE_RIGHT_ENTRIES * capacity_unit
    non_hot_rows = stats.output_rows - stats.crowded_rows
    # Every block needs the hot-key entries, and one needs all matches of the longest vector.
    required_entries = stats.crowded_entries + max_vector_size * non_hot_rows / max(
        stats.left_rows, 1
    )
    min_slabs = max(
        1, math.ceil(min(2 * required_entries, stats.right_rows) / right_capacity)
    )
    max_slabs = max(min_slabs, math.ceil(stats.right_rows / right_capacity))
    non_hot_shuffled = non_hot_rows * (
        _estimate_dispersion(left, anchors, stats) if max_slabs > min_slabs else 1
    )

    def plan_grid(num_slabs: int) -> tuple[float, int, int]:
        num_tiles = max(parallelism, stats.output_rows / _TILE_ROWS / capacity_unit)
        num_tiles = max(
            num_tiles, num_slabs * stats.left_rows / _TILE_LEFT_ENTRIES / capacity_unit
        )
        if stats.right_rows > num_slabs * right_capacity:
            num_tiles = max(num_tiles, non_hot_rows / right_capacity)
        num_blocks = math.ceil(
            math.ceil(num_tiles / parallelism) * parallelism / num_slabs
        )
        right_shuffled = min(
            non_hot_shuffled + num_blocks * stats.crowded_entries,
            num_blocks * stats.right_rows,
        )
        merge_rows = num_slabs * top_k_rows if num_slabs > 1 else 0
        return (
            right_shuffled
            + _PLAIN_ROW_COST * (num_slabs * stats.left_rows + merge_rows),
            num_blocks,
            num_slabs,
        )

    return min(map(plan_grid, range(min_slabs, max_slabs + 1)))[1:]


def _estimate_dispersion(
    left: DataFrame, anchors: DataFrame, stats: JoinStats
) -> float:
    """Estimate the ratio of clusters to ids per non-hot key; 1 if no two ids share a cluster."""
    sample = join_lookup(
        left.filter(f"pmod(xxhash64(key, 3), {_PLANNING_STEP}) = 0"), anchors, "id"
    )
    key_counts = sample.groupBy("key").agg(
        F.expr("count(*) n"), F.expr("count(DISTINCT region) regions")
    )
    dispersion_expr = "nvl(sum(n * regions) / sum(n * n), 1D)"
    return (
        key_counts.filter(f"n <= {stats.limit}").selectExpr(dispersion_expr).first()[0]
    )


def _assign_blocks(anchors: DataFrame, stats: JoinStats, num_blocks: int) -> DataFrame:
    """Assign each ``id`` to a ``block``, passing through any extra columns of ``anchors``.

    Oversized anchors are split by id, and oversized clusters by anchor. Each block has few of them.
    """
    max_entries = max(1, stats.left_rows // (num_blocks * _ANCHORS_PER_BLOCK))
    assignments = anchors
    for group_col, member_col in (("home", "id"), ("region", "home")):
        split_counts = anchors.groupBy(group_col).agg(
            F.expr(f"ceil(sum(entries) / {max_entries}) AS parts")
        )
        salted_group = F.expr(
            f"xxhash64({group_col}, pmod(xxhash64({member_col}), nvl(parts, 1)))"
        )
        assignments = assignments.join(
            F.broadcast(split_counts.filter("parts > 1")), group_col, "left"
        )
        assignments = assignments.withColumn(group_col, salted_group).drop("parts")
    block = F.expr(f"int(pmod(region, {num_blocks}))")
    return assignments.withColumn("block", block).drop("home", "entries", "region")


def _partition_by_bucket(
    left: DataFrame,
    right: DataFrame,
    stats: JoinStats,
    num_blocks: int,
    num_slabs: int,
    detail_cols: Sequence[str],
) -> DataFrame:
    """Partition the entries of both sides by key. Left entries must already have a ``block``.

    Each partition covers one slab. If a key has too many left entries for a bucket, it also covers
    only one *band* (subset) of the blocks, so neither side of a hot key ends up in a single task.
    """

    def select_entries(side: DataFrame, *extra_exprs: str) -> DataFrame:
        value_cols = side.drop("id", "key", "block").columns
        value_exprs = (
            name if name in detail_cols else f"double({name}) AS {name}"
            for name in value_cols
        )
        return side.filter("key IS NOT NULL").selectExpr(
            "key", *value_exprs, *extra_exprs
        )

    bucket_size = _BUCKET_ENTRIES * stats.limit**2
    parallelism = default_parallelism(left.sparkSession)
    num_bands = max(1, min(num_blocks, math.ceil(stats.widest_left / bucket_size)))
    num_rows = stats.right_rows
    if left is right and num_slabs * num_bands == 1:
        combined = select_entries(
            left, "id", "block AS tile", "true AS offers", "0 AS part"
        )
    else:
        replicated_left = left.selectExpr(
            "*", f"explode(sequence(0, {num_slabs - 1})) AS slab"
        )
        left_entries = select_entries(
            replicated_left,
            "id",
            f"int(block * {num_slabs} + slab) AS tile",
            "false AS offers",
            f"slab * {num_bands} + block % {num_bands} AS part",
        )
        first_part = f"pmod(xxhash64(id, 1), {num_slabs}) * {num_bands}"
        parts_expr = (
            f"explode(sequence({first_part}, {first_part} + {num_bands - 1})) AS part"
        )
        right_entries = select_entries(
            right, "id AS other_id", "true AS offers", parts_expr
        )
        combined = left_entries.drop("slab").unionByName(
            right_entries, allowMissingColumns=True
        )
        num_rows = num_slabs * stats.left_rows + num_bands * stats.right_rows
    buckets_per_part = math.ceil(
        max(parallelism, num_rows / bucket_size) / num_slabs / num_bands
    )
    bucket = F.expr(
        f"int(part * {buckets_per_part} + pmod(xxhash64(key), {buckets_per_part}))"
    )
    return combined.repartitionById(
        num_slabs * num_bands * buckets_per_part, bucket
    ).drop("part")
