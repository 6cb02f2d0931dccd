"""Exact maximum inner product search using dual cover trees over blocks of vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tastekin.llm.arrays import (
    lengths_to_offsets,
    get_positions_in_row,
    get_row_indices,
)
from tastekin.llm.cover_tree import CoverTree, DualTreeSearch
from tastekin.operators.ranking import top_k


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` for rows with a non-null id and only finite components."""
    all_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    return vectors.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {all_finite}"
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_values: int = 1 << 19,
    leaf_size: int = 256,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding``. Each is hash-partitioned by id into blocks of about
    ``block_values`` components, so duplicate vectors do not cause skew. A task indexes one block
    from each side and prunes node pairs whose covering radii show they cannot reach the lowest
    k-th score among the node's queries. It emits up to ``k`` rows per query.

    Ties prefer the smaller id. If both inputs hold integers, scores are exact longs that saturate
    on overflow; otherwise they are doubles. Rows rejected by :func:`filter_valid_vectors` are
    ignored, shorter vectors are zero-padded, and duplicate ids keep the lexicographically
    smallest vector.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    value_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    casts = (
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{value_type}>) AS embedding",
    )
    queries, vectors = (
        filter_valid_vectors(df).selectExpr(*casts) for df in (queries, vectors)
    )
    shapes = [
        df.selectExpr("count(*)", "max(size(embedding))").first()
        for df in (queries, vectors)
    ]
    dim = max(max_length or 1 for _, max_length in shapes)
    query_blocks, data_blocks = (
        math.ceil(max(n, 1) * dim / block_values) for n, _ in shapes
    )

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        matches = [np.zeros(0, dtype) for dtype in ("long", "long", value_type)]
        if query_block.num_rows and data_block.num_rows:
            trees = (
                _build_cover_tree(block, dim, leaf_size)
                for block in (query_block, data_block)
            )
            matches = DualTreeSearch(*trees, k, exclude_self).run()
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    block_keys = ["query_block", "data_block"]
    query_groups = _replicate_to_block_pairs(
        queries, "query_block", query_blocks, "data_block", data_blocks
    ).groupBy(*block_keys)
    data_groups = _replicate_to_block_pairs(
        vectors, "data_block", data_blocks, "query_block", query_blocks
    ).groupBy(*block_keys)
    schema = f"query_id long, vec_id long, score {value_type}"
    candidates = query_groups.cogroup(data_groups).applyInArrow(
        search_block_pair, schema
    )
    top_matches = top_k(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _replicate_to_block_pairs(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row to a block and replicate it once per block of the other side."""
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}",
        f"explode(sequence(0, {num_other_blocks - 1})) AS {other_block_col}",
    )


def _build_cover_tree(block: pa.Table, dim: int, leaf_size: int) -> CoverTree:
    ids = block["vec_id"].to_numpy()
    embeddings = block["embedding"].combine_chunks()
    values = embeddings.flatten().to_numpy()
    offsets = lengths_to_offsets(embeddings.value_lengths())
    points = np.zeros((len(ids), dim), values.dtype)
    points[get_row_indices(offsets), get_positions_in_row(offsets)] = values
    if len(np.unique(ids)) < len(ids):
        sort_order = np.lexsort(points.T[::-1])
        ids, first_indices = np.unique(ids[sort_order], return_index=True)
        points = points[sort_order[first_indices]]
    return CoverTree(ids, points, leaf_size)
