"""Compare two size-bounded chunks of shingle sets within a single Jaccard join task."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from tastekin.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    get_positions_in_row,
    get_row_indices,
)

_MAX_CELLS_PER_BATCH = 1 << 21

#: Flattened shingles and the start offset of each set.
Sets = tuple[np.ndarray, np.ndarray]


class SetChunk:
    """Shingle sets loaded from rows of ``doc_id, set_id, group_id, size, prefix_size, shared``."""

    def __init__(self, table: pa.Table) -> None:
        self.doc_ids, self.set_ids, self.sizes, self._prefix_sizes, group_ids = (
            table[name].to_numpy()
            for name in ("doc_id", "set_id", "size", "prefix_size", "group_id")
        )
        self._shingles, self._offsets = from_binary(table["shared"], np.uint64)
        self.shared_sizes = np.diff(self._offsets)
        _, self.leaders, self.groups = np.unique(
            group_ids, return_index=True, return_inverse=True
        )

    def group_prefixes(self) -> Sets:
        return self._heads(self.leaders, self._prefix_sizes[self.leaders])

    def shared(self, set_indices: np.ndarray) -> Sets:
        return self._heads(set_indices, self.shared_sizes[set_indices])

    def _heads(self, set_indices: np.ndarray, lengths: np.ndarray) -> Sets:
        offsets = lengths_to_offsets(lengths)
        starts = np.repeat(self._offsets[set_indices], lengths)
        return self._shingles[starts + get_positions_in_row(offsets)], offsets


def similarities(left: SetChunk, right: SetChunk, threshold: Fraction) -> np.ndarray:
    """Return pairwise Jaccard similarities, with 0 for self-pairs and pairs below the threshold.

    Prefix and size filters select candidate group pairs, and only their members are verified.
    """

    def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )

    max_overlap = np.minimum.outer(
        left.shared_sizes[left.leaders], right.shared_sizes[right.leaders]
    )
    group_pairs = meets_threshold(
        max_overlap, left.sizes[left.leaders, None] + right.sizes[right.leaders]
    )
    group_pairs &= (
        compute_intersection_sizes(left.group_prefixes(), right.group_prefixes()) > 0
    )
    candidates = group_pairs[np.ix_(left.groups, right.groups)]
    candidates &= left.set_ids[:, None] != right.set_ids

    rows, columns = (np.flatnonzero(candidates.any(axis)) for axis in (1, 0))
    overlap = np.zeros(candidates.shape, np.int64)
    overlap[np.ix_(rows, columns)] = compute_intersection_sizes(
        left.shared(rows), right.shared(columns)
    )
    size_sums = left.sizes[:, None] + right.sizes
    return (
        (candidates & meets_threshold(overlap, size_sums))
        * overlap
        / (size_sums - overlap)
    )


def compute_intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in bounded batches."""
    codes, uniques = pd.factorize(np.concatenate([left[0], right[0]]))
    sides = list(zip(np.split(codes, [len(left[0])]), (left[1], right[1])))
    is_shared = np.logical_and(
        *(np.bincount(side_codes, minlength=len(uniques)) for side_codes, _ in sides)
    )
    code_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    num_columns = is_shared.sum()
    entries = [
        (len(offsets) - 1, get_row_indices(offsets), code_to_column[side_codes])
        for side_codes, offsets in sides
    ]
    intersection_sizes = np.zeros([num_rows for num_rows, _, _ in entries], np.int64)
    batch_size = _MAX_CELLS_PER_BATCH // max(1, *intersection_sizes.shape)
    for start in range(0, num_columns, batch_size):
        matrices = []
        for num_rows, row, column in entries:
            in_batch = (column >= start) & (column < start + batch_size)
            matrices.append(
                np.zeros((num_rows, min(batch_size, num_columns - start)), np.float32)
            )
            matrices[-1][row[in_batch], column[in_batch] - start] = 1
        intersection_sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersection_sizes


def find_spanning_edges(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set linking each ID to the smallest ID in its connected component."""
    edges, nodes = pd.factorize(np.concatenate([src_ids, dst_ids]), sort=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots][is_non_root]
