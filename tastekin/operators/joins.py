"""Skew-resistant joins for data in which a few hot keys hold most of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.session import (
    broadcast_limit,
    default_parallelism,
    group_limit,
    shuffle_tasks,
)
from tastekin.sources.scratch import stage, stage_measured

# Output rows per task of a many-to-many join. Small tasks keep their aggregation in the CPU cache,
# but are only worth their overhead for a few waves; beyond that, tasks grow to the larger size.
_SMALL_TASK_ROWS = 600_000
_LARGE_TASK_ROWS = 8_000_000
_SMALL_TASK_WAVES = 24
_MAX_TASKS = 200_000

# Long ids can make a table with few rows large, so broadcasts are also capped by string bytes.
_MAX_BROADCAST_TEXT = 128 << 20

_ROWS_PER_SALT = 256
# Caps the hot-key broadcast. Any key outside the top N holds less than 1/N of the rows.
_HOT_KEYS = 20_000

Transform = Callable[[DataFrame], DataFrame]


def fits_broadcast(df: DataFrame, rows: int) -> bool:
    """Return whether a narrow table of at most ``rows`` rows is small enough to broadcast."""
    if rows > broadcast_limit(df.sparkSession):
        return False
    return (
        "string" not in dict(df.dtypes).values()
        or _measure_table_size(df)[1] <= _MAX_BROADCAST_TEXT
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a narrow table for broadcast if it fits, otherwise for a skew-aware shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, rows) else df.hint("rebalance")


def sized_join(
    rows: DataFrame,
    lookup: DataFrame,
    size: int,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Broadcast-join a ``lookup`` of at most ``size`` rows, or fall back to :func:`salted_join`."""
    if fits_broadcast(lookup, size):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, spread, how, keys)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` with few rows per key, salting the hot keys.

    Hot-key rows are salted by a hash of the ``spread`` columns, and their lookup rows are
    replicated for each salt. Counting the keys takes a second scan of ``rows``, or a scan of
    ``keys``: a cheaper table with a subset of the ``on`` columns and the same hot values.
    """
    keys = rows.select(*on) if keys is None else keys
    key_columns = keys.columns
    max_salts = 4 * shuffle_tasks(rows.sparkSession)
    key_counts = keys.groupBy(key_columns).agg(F.count("*").alias("_rows"))
    hot_keys = F.broadcast(
        key_counts.filter(f"_rows > {_ROWS_PER_SALT}")
        .orderBy(F.desc("_rows"), *key_columns)
        .limit(_HOT_KEYS)
        .selectExpr(
            *key_columns,
            f"least(ceil(_rows / {_ROWS_PER_SALT}), {max_salts}) AS _salts",
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, key_columns, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread), num_salts)
    )
    replicated = lookup.join(hot_keys, key_columns, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _text_bytes_sql(rows: DataFrame) -> str:
    string_columns = (name for name, dtype in rows.dtypes if dtype == "string")
    return " + ".join(
        ["0L", *(f"nvl(octet_length(`{name}`), 0)" for name in string_columns)]
    )


def _measure_table_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size of the string columns in bytes."""
    return tuple(
        df.selectExpr("count(*)", f"nvl(sum({_text_bytes_sql(df)}), 0L)").first()
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with one row per key.

    Adaptive execution broadcasts ``lookup`` if it turns out small, and otherwise splits skewed
    partitions, but only when both sides come directly from a shuffle. A side that was just
    grouped by the key does not, so the rebalance hint gives it a shuffle of its own.
    """
    return rows.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def sifted(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter ``rows`` by ``keys`` without shuffling ``rows``; false positives may remain.

    The keys are broadcast as a bounded Bloom filter, whose false positive rate grows as it fills.
    """
    if rows.select(*on).dtypes != keys.select(*on).dtypes:
        return rows
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = F.expr(
        f"pmod({key_hash}, {max(broadcast_limit(rows.sparkSession), 1)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (46, 52, 58)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = (word_index == F.col("_word")) & F.expr(
        f"(({bitmask}) & ~_bits) = 0"
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


@dataclass(frozen=True)
class JoinStats:
    """Size and skew statistics for a many-to-many join."""

    via: list[str]
    limit: int
    counts: DataFrame
    right_rows: int
    right_text: int
    #: Total output rows, and output rows from keys that exceed the limit on both sides.
    output_rows: float
    crowded_rows: float
    #: Number of keys that exceed the limit on either side.
    wide_keys: int
    left_rows: int
    #: Maximum left rows per key, and total right rows of keys that exceed the limit on both sides.
    widest_left: int
    crowded_entries: int

    @property
    def fits_broadcast(self) -> bool:
        max_rows = broadcast_limit(self.counts.sparkSession)
        return self.right_rows <= max_rows and self.right_text <= _MAX_BROADCAST_TEXT

    @cached_property
    def per_key(self) -> DataFrame:
        """The ``via, left_rows, right_rows`` of each join key, staged on first access."""
        return stage(self.counts)


def compute_join_stats(
    left: DataFrame, right: DataFrame, via: Sequence[str]
) -> JoinStats:
    """Count rows per join key on both sides in one pre-aggregated pass."""
    right_exprs = "1L AS right_rows", f"{_text_bytes_sql(right)} AS right_text"
    combined = right.selectExpr(
        *via, f"{int(left is right)}L AS left_rows", *right_exprs
    )
    if left is not right:
        combined = combined.union(left.selectExpr(*via, "1L", "0L", "0L"))
    key_counts = combined.groupBy(*via).agg(
        *(F.sum(name).alias(name) for name in combined.columns[-3:])
    )
    return _to_join_stats(key_counts, via)


def compute_multi_join_stats(
    rows: DataFrame, via: Sequence[str], *joins: tuple[str, str]
) -> list[JoinStats]:
    """Compute stats for several self-joins in one pass, each given as (left, right) filters."""
    agg_exprs = []
    for n, (left, right) in enumerate(joins):
        agg_exprs += [
            f"count_if({left}) AS left_rows_{n}",
            f"count_if({right}) AS right_rows_{n}",
            f"sum(IF({right}, {_text_bytes_sql(rows)}, 0L)) AS right_text_{n}",
        ]
    key_counts = stage(rows.groupBy(*via).agg(*map(F.expr, agg_exprs)))
    stats = []
    for n in range(len(joins)):
        count_exprs = (
            f"{name}_{n} AS {name}"
            for name in ("left_rows", "right_rows", "right_text")
        )
        stats.append(_to_join_stats(key_counts.selectExpr(*via, *count_exprs), via))
    return stats


def _to_join_stats(key_counts: DataFrame, via: Sequence[str]) -> JoinStats:
    limit = group_limit(key_counts.sparkSession)
    output_rows = "double(left_rows) * right_rows"
    totals = key_counts.selectExpr(
        "coalesce(sum(right_rows), 0L)",
        "coalesce(sum(right_text), 0L)",
        f"coalesce(sum({output_rows}), 0D)",
        f"coalesce(sum(IF(least(left_rows, right_rows) > {limit}, {output_rows}, 0D)), 0D)",
        f"count_if(greatest(left_rows, right_rows) > {limit})",
        "coalesce(sum(left_rows), 0L)",
        "coalesce(max(left_rows), 0L)",
        f"coalesce(sum(IF(least(left_rows, right_rows) > {limit}, right_rows, 0L)), 0L)",
    ).first()
    return JoinStats(list(via), limit, key_counts.drop("right_text"), *totals)


def expand(
    left: DataFrame,
    right: DataFrame,
    row: Sequence[str],
    via: Sequence[str],
    then: Transform | None = None,
    load: JoinStats | None = None,
) -> DataFrame:
    """Run a many-to-many inner join on ``via`` and aggregate each ``row`` group with ``then``.

    This is a sparse matrix product. The output is far larger than either input, so it is produced
    in tasks partitioned by the left side's ``row`` columns, where it is summed and ranked without
    a shuffle. The right side is broadcast if its measured size is small, and packed into arrays
    otherwise. ``right`` is scanned repeatedly; so is ``left`` if ``load`` is given.
    """
    spark = left.sparkSession
    then = then or (lambda joined: joined)
    right_rows, right_bytes = (
        (load.right_rows, load.right_text) if load else _measure_table_size(right)
    )
    if right_rows <= broadcast_limit(spark) and right_bytes <= _MAX_BROADCAST_TEXT:
        # No skew handling is needed: each row's fan-out is bounded by the small right side.
        tasks = (
            _task_count(spark, load.output_rows)
            if load
            else shuffle_tasks(spark, waves=2)
        )
        return then(left.repartition(tasks, *row).join(F.broadcast(right), list(via)))
    if load is None:
        left = stage(left)
        load = compute_join_stats(left, right, via)
    parts = _join_with_packs(left, right, list(row), load)
    return reduce(DataFrame.union, map(then, parts))


def explode_range(rows: DataFrame, count: str, name: str) -> DataFrame:
    """Repeat each row for ``name`` = 1 to ``count``, splitting long ranges across tasks."""
    limit = group_limit(rows.sparkSession)
    blocks = rows.filter(f"{count} > 0").withColumn(
        "_first", F.expr(f"explode(sequence(1L, bigint({count}), {limit}L))")
    )
    block_range = F.expr(
        f"explode(sequence(_first, least(_first + {limit - 1}, {count})))"
    )
    return (
        blocks.repartition(shuffle_tasks(rows.sparkSession))
        .withColumn(name, block_range)
        .drop("_first")
    )


def _join_with_packs(
    left: DataFrame, right: DataFrame, row: list[str], load: JoinStats
) -> list[DataFrame]:
    """Return the join as one or two DataFrames with disjoint ``row`` groups.

    Right rows are shuffled as one array per key and exploded in the left row's task. The few
    groups too large for one task go into a second DataFrame, where each is salted across several
    tasks; only that DataFrame needs a shuffle of partial aggregates.
    """
    spark = left.sparkSession
    max_task_rows = load.limit**2
    fan_out = join_lookup(left, load.per_key, load.via)
    group_sizes = fan_out.groupBy(*row).agg(F.sum("right_rows").alias("_work"))
    skewed_groups, metrics = stage_measured(
        group_sizes.filter(F.col("_work") > max_task_rows),
        count="count(*)",
        work="coalesce(sum(_work), 0L)",
    )
    join_tasks = max(
        default_parallelism(spark), _task_count(spark, load.output_rows) // 4
    )
    tiled_left, packed_right, join_keys = _tile_and_pack(
        left, right, row, load, join_tasks
    )

    def join_and_explode(
        df: DataFrame, output_rows: float, *spread: Column
    ) -> DataFrame:
        return (
            df.repartition(join_tasks, *join_keys)
            .join(packed_right.hint("merge"), join_keys)
            .repartition(_task_count(spark, output_rows), *row, *spread)
            .selectExpr(*left.columns, "inline(_pack)")
        )

    if not metrics["count"]:
        return [join_and_explode(tiled_left, load.output_rows)]
    skewed_groups = broadcast_if_small(skewed_groups, metrics["count"])
    salt = F.pmod(F.xxhash64(*join_keys), F.ceil(F.col("_work") / max_task_rows))
    return [
        join_and_explode(
            tiled_left.join(skewed_groups, row, "left_anti"),
            load.output_rows - metrics["work"],
        ),
        join_and_explode(tiled_left.join(skewed_groups, row), metrics["work"], salt),
    ]


def _tile_and_pack(
    left: DataFrame, right: DataFrame, row: list[str], load: JoinStats, tasks: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the left rows, the right rows collected into arrays, and their join keys.

    Array sizes are roughly capped at the group limit: a key with more rows on either side is split
    into a grid of tiles, which are joined as separate keys.
    """
    payload = ", ".join(column for column in right.columns if column not in load.via)
    join_keys = load.via
    if load.wide_keys:
        grid = load.per_key.filter(
            f"greatest(left_rows, right_rows) > {load.limit}"
        ).selectExpr(
            *load.via,
            f"ceil(greatest(left_rows, 1) / {load.limit}) AS _left_tiles",
            f"ceil(greatest(right_rows, 1) / {load.limit}) AS _right_tiles",
        )
        grid = broadcast_if_small(grid, load.wide_keys)
        left = _replicate_to_tiles(
            left.join(grid, load.via, "left"), ", ".join(row), "_left", "_right"
        )
        right = _replicate_to_tiles(
            right.join(grid, load.via, "left"), payload, "_right", "_left"
        )
        join_keys = [*join_keys, "_left_tile", "_right_tile"]
    grouped = right.repartition(tasks, *join_keys).groupBy(*join_keys)
    return (
        left,
        grouped.agg(F.expr(f"collect_list(struct({payload})) AS _pack")),
        join_keys,
    )


def _replicate_to_tiles(
    rows: DataFrame, hash_columns: str, side: str, other: str
) -> DataFrame:
    """Hash each row to one tile on its own axis of the grid and replicate it along the other."""
    return rows.selectExpr(
        "*",
        f"pmod(xxhash64({hash_columns}), coalesce({side}_tiles, 1)) AS {side}_tile",
        f"explode(sequence(0L, coalesce({other}_tiles, 1) - 1)) AS {other}_tile",
    )


def _task_count(spark: SparkSession, rows: float) -> int:
    slots = default_parallelism(spark)
    if rows < _SMALL_TASK_ROWS:
        return max(1, math.ceil(slots * rows / _SMALL_TASK_ROWS))
    waves = min(math.ceil(rows / _SMALL_TASK_ROWS / slots), _SMALL_TASK_WAVES)
    return min(max(waves * slots, math.ceil(rows / _LARGE_TASK_ROWS)), _MAX_TASKS)
