"""Shard documents along a Hilbert curve so each shard covers a small metadata bounding box.

A reader filtering on any dimension can then skip most files using min/max statistics, whereas a
plain sort only helps filters on its leading column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tastekin.llm.staging import stage_with_count, stage_with_metrics
from tastekin.operators.joins import broadcast_if_small
from tastekin.operators.ranking import with_running_total
from tastekin.sources.scratch import discard

DIMENSIONS = ("lang", "source", "n_chars")
BALANCE_MODES = ("bytes", "rows")

_MANIFEST_STATS = ("min", "max")


def stored_size(text: Column | str) -> Column:
    """Return a text's size in a shard, in bytes: its UTF-8 length plus one separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    law: str = "bytes",
    bits: int = 8,
) -> DataFrame:
    """Add zero-based ``shard``, ``slot`` (consecutive within a shard) and ``curve_index`` columns.

    Each dimension is bucketed by exact quantiles into ``2 ** bits`` cells, with nulls in the first.
    Rows are sorted along the Hilbert curve through these cells and split into ``num_shards``
    contiguous ranges.

    ``law`` selects the balance mode. With ``rows``, shard row counts differ by at most one. With
    ``bytes``, each shard is within one document of an equal share of :func:`stored_size`.

    Ties within a cell are broken by dimension values, text hash and ID, so even a heavily skewed
    cell is split evenly. Every row is assigned a slot, including duplicates.
    """
    if (
        law not in BALANCE_MODES
        or num_shards < 1
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            f"give a law of {BALANCE_MODES}, a shard or more, and 1 to 63 bits in all"
        )
    sort_keys = [_to_sort_key(docs, name) for name in dimensions]
    data_columns = docs.drop("shard", "slot", "curve_index").columns
    indexed = docs.select(
        F.struct(*(docs[f"`{name}`"] for name in data_columns)).alias("row"),
        _curve_index(docs, sort_keys, bits).alias("curve_index"),
        F.struct(*sort_keys, F.xxhash64("text"), "doc_id").alias("tie"),
        (stored_size("text") if law == "bytes" else F.lit(1)).alias("amount"),
    )
    sorted_docs, metrics = stage_with_metrics(
        indexed.repartitionByRange("curve_index", "tie")
        .sortWithinPartitions("curve_index", "tie")
        .withColumns(
            {"part": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
        .drop("tie"),
        total="coalesce(sum(amount), 1L)",
    )
    shard_ranges, range_count = stage_with_count(
        _compute_shard_ranges(sorted_docs, num_shards, metrics["total"])
    )
    joined = sorted_docs.join(broadcast_if_small(shard_ranges, range_count), "part")
    return joined.filter("number BETWEEN first AND last").selectExpr(
        "row.*", "shard", "number - first + first_slot AS slot", "curve_index"
    )


def write_shards(
    sharded: DataFrame, path: str, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard.

    Returns a manifest for file pruning, with one row per ``file``: its ``shard``, its row count
    (``rows``), and ``min_`` and ``max_`` columns for each dimension. The write does not shuffle,
    so a large shard spans several files.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    stats = [
        F.expr(f"{stat}(`{name}`) `{stat}_{name}`")
        for name in dimensions
        for stat in _MANIFEST_STATS
    ]
    by_file = written.groupBy(F.col("_metadata.file_path").alias("file"), "shard")
    return by_file.agg(F.count("*").alias("rows"), *stats)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of coordinates (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index, parity = np.zeros_like(axes[0]), 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> bit & 1)
            index = index << 1 | parity
    return index


def _to_sort_key(docs: DataFrame, column_name: str) -> Column:
    """Convert a column to a ``number, label`` struct with one constant field, preserving nulls."""
    value = docs[column_name]
    is_numeric = isinstance(docs.schema[column_name].dataType, NumericType)
    number, label = (value, F.lit("")) if is_numeric else (F.lit(0), value)
    sort_key = F.struct(
        number.cast("double").alias("number"), label.cast("string").alias("label")
    )
    return F.when(value.isNotNull(), sort_key)


def _curve_index(docs: DataFrame, sort_keys: list[Column], bits: int) -> Column:
    cell_boundaries = _compute_cell_boundaries(docs, sort_keys, bits)

    @F.arrow_udf("long")
    def hilbert_index_udf(*columns: pa.Array) -> pa.Array:
        cells = np.zeros((len(columns), len(columns[0])), np.int64)
        for axis, (column, bounds) in enumerate(zip(columns, cell_boundaries)):
            if bounds:
                field = (
                    "label" if any(bound.value.label for bound in bounds) else "number"
                )
                values = column.drop_null().field(field).to_numpy(zero_copy_only=False)
                lower_bounds = np.array(
                    [bound.value[field] for bound in bounds], values.dtype
                )
                bound_indices = np.searchsorted(lower_bounds, values, "right") - 1
                is_valid = column.is_valid().to_numpy(zero_copy_only=False)
                cells[axis, is_valid] = np.array([bound.cell for bound in bounds])[
                    bound_indices
                ]
        return pa.array(hilbert_index(cells, bits))

    return hilbert_index_udf(*sort_keys)


def _compute_cell_boundaries(
    docs: DataFrame, sort_keys: list[Column], bits: int
) -> list[list]:
    """Collect each non-empty ``cell`` and its minimum ``value``, up to ``2 ** bits`` per axis."""
    axis_values = docs.select(F.posexplode(F.array(*sort_keys)).alias("axis", "value"))
    counts, metrics = stage_with_metrics(
        axis_values.groupBy("axis", "value").count(), cells="sum(count)"
    )
    row_count = (metrics["cells"] or 1) / len(sort_keys)
    ranked = with_running_total(counts, ["axis"], ["value"], "count", "so_far").dropna()
    cell = F.expr(f"floor((so_far - count / 2) / {row_count!r}D * {1 << bits}) AS cell")
    bounds = sorted(
        ranked.groupBy("axis", cell).agg(F.min("value").alias("value")).collect()
    )
    discard(counts)
    return [
        [bound for bound in bounds if bound.axis == axis]
        for axis in range(len(sort_keys))
    ]


def _compute_shard_ranges(
    sorted_docs: DataFrame, num_shards: int, total_size: int
) -> DataFrame:
    """Return ``part, shard, first, last, first_slot`` for each overlapping partition and shard.

    A row is assigned to the shard containing its midpoint. Only row numbers and sizes are read.
    """
    sizes = sorted_docs.select("part", "number", "amount")
    doubled_midpoint = "CAST(2 * so_far - amount AS decimal(25))"
    shard_ranges = (
        with_running_total(sizes, [], ["number"], "amount", "so_far")
        .groupBy(
            "part",
            F.expr(
                f"int({doubled_midpoint} * {num_shards} DIV {2 * total_size}) AS shard"
            ),
        )
        .agg(F.min("number").alias("first"), F.max("number").alias("last"))
    )
    length = F.col("last") - F.col("first") + 1
    cumulative_length = F.sum(length).over(Window.partitionBy("shard").orderBy("part"))
    return shard_ranges.withColumn("first_slot", cumulative_length - length)
