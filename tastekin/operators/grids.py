"""2D edge partitioning, so iterative jobs can join node state without reshuffling the edges."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.operators.joins import Transform
from tastekin.session import broadcast_limit, default_parallelism, defaults

# State is broadcast in every iteration, so the broadcast limit is split across about this many.
_EXPECTED_ITERATIONS = 32

_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def can_broadcast_each_step(edges: DataFrame, num_nodes: int) -> bool:
    """Return whether the node state is small enough to broadcast via the driver at every step."""
    return num_nodes * _EXPECTED_ITERATIONS <= broadcast_limit(edges.sparkSession)


@contextmanager
def pinned(edges: DataFrame, sum_size: float = 1.0) -> Iterator[Transform]:
    """Cache ``id, other_id`` edges in a grid and yield a function that joins state on ``other_id``.

    An edge's ``id`` determines its grid row and ``other_id`` its column. Each step replicates a
    node's state to every row and gets a partial sum from every column, regardless of its degree,
    so a hot node's edges are spread across partitions in either direction. ``sum_size`` is the size
    of a partial sum relative to a node's state, and sets the grid's aspect ratio. Run all steps
    inside the ``with`` block.
    """
    spark = edges.sparkSession
    grid_columns = max(2, round(math.sqrt(default_parallelism(spark) / sum_size)))
    grid_rows = max(2, default_parallelism(spark) // grid_columns)
    num_cells = grid_rows * grid_columns
    column_expr = f"int(pmod(xxhash64(other_id), {grid_columns}))"
    cell_id = F.expr(
        f"int(pmod(xxhash64(id), {grid_rows})) * {grid_columns} + {column_expr}"
    )
    partitioned = edges.withColumn("_cell", cell_id).repartitionById(num_cells, "_cell")
    partitioned = partitioned.sortWithinPartitions("_cell", "other_id")
    # The planner only sees a cached DataFrame's partitioning once it has been materialised.
    partitioned.persist().count()

    def join_state(state: DataFrame) -> DataFrame:
        target_cells = F.expr(
            f"explode(sequence({column_expr}, {num_cells - 1}, {grid_columns}))"
        )
        replicated = state.withColumn("_cell", target_cells).repartitionById(
            num_cells, "_cell"
        )
        return partitioned.join(replicated.hint("merge"), ["_cell", "other_id"]).drop(
            "_cell"
        )

    try:
        with defaults(spark, _COPARTITIONED_JOIN_CONF):
            yield join_state
    finally:
        partitioned.unpersist()
