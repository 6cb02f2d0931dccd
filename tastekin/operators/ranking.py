"""Top-k, ordered lists and row numbering without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastekin.functions.numbers import DECIMAL_PLACES, round_half_up
from tastekin.sources.scratch import stage

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group shuffles ``k`` rows per task.
    """
    if k < 1:
        raise ValueError(f"the number of rows to keep must be at least 1, got {k}")
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, group_cols, order_by, 1).drop("rank")


def top_items(
    scores: DataFrame, n: int, score_col: str = "score", places: int = DECIMAL_PLACES
) -> DataFrame:
    """Return each user's top ``n`` items by rounded score, breaking ties by ascending item id."""
    return top_k(
        scores, ["user_id"], [round_half_up(score_col, places).desc(), "item_id"], n
    )


def collect_in_rank_order(value_expr: str) -> Column:
    """Collect ``value_expr`` into an array ordered by rank, for a group limited by :func:`top_k`."""
    return F.expr(
        f"sort_array(collect_list(struct(rank, {value_expr} AS value))).value"
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    amount_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount_expr`` within each group as ``output_col``.

    ``group_cols`` must not contain nulls, and ``order_by`` must not produce ties.

    Rows are range-partitioned. Each partition is summed independently and offset by the totals of
    the preceding partitions, so only a group's subtotals, one row per partition, go to a single task.
    """
    partitioned = stage(
        df.repartitionByRange(*group_cols, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"bigint({amount_expr}) AS _amount",
            "0 AS _table",
        )
    )
    group_keys = ["_table", *group_cols]
    range_keys = ["_table", *group_cols, "_range"]
    subtotals = partitioned.groupBy(*range_keys).agg(F.sum("_amount").alias("_total"))
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(*group_keys).orderBy("_range")
    )
    offsets = subtotals.select(
        *range_keys, (cumulative_total - F.col("_total")).alias("_offset")
    )
    window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + F.sum("_amount").over(window)
    return partitioned.join(offsets, range_keys).select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return with_running_total(df, group_cols, order_by, "1", output_col)
