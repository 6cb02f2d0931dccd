"""Executor-side pack and multiply steps of a tiled sparse matrix product (see ``tiles``).

A *parcel* is the serialized block that one key bucket sends to one tile. Its ``asks`` column holds
the left entries for the tile's ids, and ``offers`` holds only the right entries with matching keys.
"""

from __future__ import annotations

import sys
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from tastekin.functions.numbers import DECIMAL_PLACES

# Joined rows per batch, sized to stay in the CPU cache during aggregation.
_ROWS_AT_ONCE = 1 << 16
# Maximum ratio of distinct values at which dictionary encoding still shrinks a double column.
_MOSTLY_DISTINCT = 2 / 3


class LazyColumns(dict):
    """Mapping of column names to arrays that are computed on first access and cached."""

    def __init__(self, factory: Callable[[str], np.ndarray]) -> None:
        super().__init__()
        self._make = factory

    def __missing__(self, name: str) -> np.ndarray:
        self[name] = self._make(name)
        return self[name]


Formula = Callable[[LazyColumns], np.ndarray]


@dataclass(frozen=True)
class ProductSpec:
    """Aggregations, scores and filters to apply to each ``(id, other_id)`` pair."""

    #: The terms of each sum, computed from joined rows. Right columns are prefixed with ``other_``.
    sums: Mapping[str, Formula]
    #: One score per ``ranking``, computed from a pair's sums and totals. NaN drops the pair.
    scores: Sequence[Formula]
    #: Columns present on both sides that are constant for each id.
    totals: Sequence[str] = ()
    #: Names in ``sums`` to aggregate with max instead of sum.
    highest: Sequence[str] = ()
    #: Inclusive minimum score, compared at nine decimal places.
    min_score: float | None = None
    k: int | None = None
    #: Decimal places for comparing scores (``None`` for exact). The smaller ``other_id`` wins ties.
    places: int | None = DECIMAL_PLACES
    #: A comparison that the two ids must satisfy, for when both sides share an id space.
    pairing: np.ufunc | None = None
    #: Pruning hint: the caller guarantees that a candidate matching on only one key is never
    #: selected if this many ids with that key have the same value, a smaller id and no higher
    #: totals. When above 0, the guarantee only needs to hold for positive inputs.
    rivals: int | None = None
    #: Ascending score bucket boundaries. Emits one pair per id and bucket, counted in ``partners``.
    levels: Sequence[float] = ()
    #: Predicate on joined rows. Emits a pair once per matching row, with that row's ``details``.
    itemised: Formula | None = None
    details: Sequence[str] = ()
    #: Pruning hint: the caller guarantees that only rows with right > left in this column matter.
    rising: str | None = None
    #: Names in ``totals`` that are stored squared in the entries, which compresses better.
    squared: Sequence[str] = ()


def pack(
    asked: Sequence[str],
    offered: Sequence[str],
    rising: str | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize one key bucket by tile. Left entries have a ``tile``; ``offers`` flags right ones."""
    if not (batches := list(batches)):
        return
    entries = pa.Table.from_batches(batches).combine_chunks()
    del batches
    keys, key_codes = _dictionary_encode(entries["key"].chunks)
    right_idx = np.flatnonzero(entries["offers"].to_numpy())
    sort_key = key_codes
    if rising:
        sides = entries[rising], entries[offered[0] if rising == "id" else rising]
        sort_key = (key_codes.astype(np.int64) << 32) - _dictionary_encode(
            pc.coalesce(*sides).chunks
        )[1]
    right_idx = right_idx[np.argsort(sort_key[right_idx])]
    sizes = np.bincount(key_codes[right_idx], minlength=len(keys))
    starts = np.cumsum(sizes) - sizes
    right_table = entries.select(offered).take(right_idx)
    right_table = right_table.rename_columns(
        ["other_id", *(f"other_{name}" for name in offered[1:])]
    )
    tile = entries["tile"].fill_null(-1).to_numpy()
    match_counts = (
        np.searchsorted(sort_key[right_idx], sort_key) - starts[key_codes]
        if rising
        else sizes[key_codes]
    )
    left_idx = np.flatnonzero((tile >= 0) & (match_counts > 0))
    left_idx = left_idx[
        np.argsort(tile[left_idx].astype(np.int64) * len(keys) + key_codes[left_idx])
    ]
    for low, high in _run_bounds(tile[left_idx]):
        idx = left_idx[low:high]
        is_new = np.diff(key_codes[idx], prepend=-1) != 0
        fan_out = np.maximum.reduceat(match_counts[idx], np.flatnonzero(is_new))[
            np.cumsum(is_new) - 1
        ]
        left_block = entries.select(asked).take(idx)
        left_block = left_block.append_column("new_key", [is_new]).append_column(
            "fan_out", [fan_out]
        )
        right_block = right_table.take(
            _concat_ranges(starts[key_codes[idx][is_new]], fan_out[is_new])
        )
        yield pa.record_batch(
            {
                "tile": tile[idx[:1]],
                "asks": [_to_parquet_bytes(left_block)],
                "offers": [_to_parquet_bytes(right_block)],
            }
        )


def multiply(
    product: ProductSpec, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that ``product`` selects from one tile, processing a few ids at a time."""
    if not (blocks := [block for batch in batches for block in batch.to_pylist()]):
        return
    tile = _Tile(product, blocks)
    del blocks
    if product.rivals is not None:
        tile.hide_beaten(limit)
    join_sizes = np.bincount(tile.row, tile.asks["fan_out"])
    batch_ids = (np.cumsum(join_sizes) - join_sizes) // _ROWS_AT_ONCE
    for low, high in _run_bounds(batch_ids[tile.row]):
        yield from tile.kept_pairs(low, high)


def pack_best(
    k: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk of about ``size`` pairs, serialize both sides' top ``k`` per id by ``tile``."""
    for pairs in _coalesce_batches(batches, size):
        ids, row = _dictionary_encode([*pairs["id"].chunks, *pairs["other_id"].chunks])
        column = np.roll(row, len(pairs))
        sim = np.tile(pairs["sim"].to_numpy(), 2)
        tile = np.append(pairs["tile"].to_numpy(), pairs["other_tile"].to_numpy())
        top_idx = _top_k_unsorted(row, column, sim, k)
        top_idx = top_idx[np.argsort(tile[top_idx], kind="stable")]
        for idx in (top_idx[low:high] for low, high in _run_bounds(tile[top_idx])):
            top_pairs = {
                "id": ids.take(row[idx]),
                "other_id": ids.take(column[idx]),
                "sim": sim[idx],
            }
            yield pa.record_batch(
                {
                    "tile": tile[idx[:1]],
                    "pairs": [_to_parquet_bytes(pa.table(top_pairs))],
                }
            )


def merge_best(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one tile's :func:`pack_best` output into the top ``k`` per id, with their ``rank``."""
    payloads = (payload for batch in batches for payload in batch["pairs"].to_pylist())
    if not (
        files := [pq.ParquetFile(pa.BufferReader(payload)) for payload in payloads]
    ):
        return
    (ids, row), (other_ids, column) = (
        _dictionary_encode(_chunks(files, name)) for name in ("id", "other_id")
    )
    sim = pa.chunked_array(_chunks(files, "sim")).to_numpy()
    top_idx = _top_k_unsorted(row, column, sim, k)
    rank = np.arange(len(top_idx)) - np.searchsorted(row[top_idx], row[top_idx]) + 1
    top_pairs = {
        "id": ids.take(row[top_idx]),
        "other_id": other_ids.take(column[top_idx]),
        "sim": sim[top_idx],
    }
    yield from pa.table({**top_pairs, "rank": rank.astype(np.int32)}).to_batches(
        _ROWS_AT_ONCE
    )


class _Tile:
    """Left entries (``asks``) sorted by ``row``, and right entries (``offers``) with their ``column``."""

    def __init__(self, product: ProductSpec, blocks: list[dict]) -> None:
        left_files, right_files = (
            [pq.ParquetFile(pa.BufferReader(block[side])) for block in blocks]
            for side in ("asks", "offers")
        )
        self.product = product
        self.ids, row = _dictionary_encode(_chunks(left_files, "id"))
        self.other_ids, self.column = _dictionary_encode(
            _chunks(right_files, "other_id")
        )
        if product.pairing:
            self.places = np.split(
                _dictionary_encode([self.ids, self.other_ids])[1], [len(self.ids)]
            )
        self.totals = {
            name: _read_values_by_id(left_files, name, row) for name in product.totals
        }
        for name in product.totals:
            self.totals[f"other_{name}"] = _read_values_by_id(
                right_files, f"other_{name}", self.column
            )
        for name in (
            prefix + name for name in product.squared for prefix in ("", "other_")
        ):
            self.totals[name] = np.sqrt(self.totals[name])
        left, self.offers = (
            self._varying(files) for files in (left_files, right_files)
        )
        left["start"] = (
            np.cumsum(left["fan_out"] * left.pop("new_key")) - left["fan_out"]
        )
        order = np.argsort(row, kind="stable")
        self.row = row[order]
        self.asks = {name: values[order] for name, values in left.items()}
        self.hidden = self.hidden_codes = np.zeros(0, np.int64)
        self.widest_ask = np.full(len(self.ids), -1)

    def _varying(self, files: list[pq.ParquetFile]) -> dict[str, np.ndarray]:
        names = (
            name for name in files[0].schema_arrow.names[1:] if name not in self.totals
        )
        return {
            name: pa.chunked_array(_chunks(files, name)).to_numpy() for name in names
        }

    def hide_beaten(self, limit: int) -> None:
        """Prune dominated candidates from each id's hottest key if its fan-out exceeds ``limit``.

        Pruned entries are tracked in ``hidden`` and looked up for pairs that match on another key.
        """
        start = self.asks["start"]
        fan_out = self.asks["fan_out"]
        hot_idx = np.flatnonzero(fan_out > limit)
        if not len(hot_idx) or (self.product.rivals and not self._is_positive()):
            return
        hot_idx = hot_idx[np.lexsort((-fan_out[hot_idx], self.row[hot_idx]))]
        hottest_idx = hot_idx[np.diff(self.row[hot_idx], prepend=-1) != 0]
        self.widest_ask[self.row[hottest_idx]] = hottest_idx
        starts, first_idx, key_codes = np.unique(
            start[hottest_idx], return_index=True, return_inverse=True
        )
        sizes = fan_out[hottest_idx[first_idx]]
        self.offers = {
            name: np.require(values, None, "W") for name, values in self.offers.items()
        }
        num_retained = np.array(
            [self._unbeaten_first(*bounds) for bounds in zip(starts, starts + sizes)]
        )
        fan_out[hottest_idx] = num_retained[key_codes]
        self.hidden = _concat_ranges(starts + num_retained, sizes - num_retained)
        key_offsets = np.repeat(starts * len(self.other_ids), sizes - num_retained)
        self.hidden_codes = key_offsets + self.column[self.hidden]

    def _is_positive(self) -> bool:
        columns = {**self.asks, **self.offers, **self.totals}
        del columns["start"]
        return all(
            0 < values.min() and values.max() < np.inf for values in columns.values()
        )

    def _unbeaten_first(self, low: int, high: int) -> int:
        """Sort a key's right entries by id, non-dominated first, and return the non-dominated count."""
        order = low + np.argsort(self.column[low:high])
        column = self.column[order]
        if not np.diff(column).all():
            return high - low
        totals = [self.totals[f"other_{name}"][column] for name in self.product.totals]
        cost = totals.pop() if totals else np.zeros(len(order))
        group_keys = [*totals, *(values[order] for values in self.offers.values())]
        non_dominated = _non_dominated_mask(cost, group_keys, self.product.rivals)
        for values in (self.column, *self.offers.values()):
            values[low:high] = values[
                np.append(order[non_dominated], order[~non_dominated])
            ]
        return np.count_nonzero(non_dominated)

    def _hidden_rows(
        self, row: np.ndarray, column: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pair, left and right indices of the joined rows pruned from these pairs."""
        pair_idx = np.flatnonzero(self.widest_ask[row] >= 0)
        left_idx = self.widest_ask[row[pair_idx]]
        codes = self.asks["start"][left_idx] * len(self.other_ids) + column[pair_idx]
        positions = np.searchsorted(self.hidden_codes[:-1], codes)
        found = self.hidden_codes[positions] == codes
        return pair_idx[found], left_idx[found], self.hidden[positions[found]]

    def kept_pairs(self, low: int, high: int) -> Iterator[pa.RecordBatch]:
        """Join, score and filter left entries ``low:high``. The slice must not split an id's entries."""
        product = self.product
        left = self.asks
        num_columns = len(self.other_ids)
        fan_out = left["fan_out"][low:high]
        first_row = self.row[low]
        if not len(right_idx := _concat_ranges(left["start"][low:high], fan_out)):
            return
        row_starts = (self.row[low:high] - first_row).astype(np.int64) * num_columns
        cells, pair_idx = _distinct(
            np.repeat(row_starts, fan_out) + self.column[right_idx]
        )
        row = cells // num_columns
        row, column = row + first_row, cells - row * num_columns
        pruned_left = []
        if len(self.hidden):
            pruned_pairs, pruned_left, pruned_right = self._hidden_rows(row, column)
            pair_idx, right_idx = np.append(pair_idx, pruned_pairs), np.append(
                right_idx, pruned_right
            )

        def get_joined_column(name: str) -> np.ndarray:
            if name in self.offers:
                return self.offers[name][right_idx]
            values = np.repeat(left[name][low:high], fan_out)
            return (
                np.append(values, left[name][pruned_left])
                if len(pruned_left)
                else values
            )

        def compute_pair_column(name: str) -> np.ndarray:
            if name in self.totals:
                return self.totals[name][row if name in product.totals else column]
            terms = product.sums[name](joined)
            if name in product.highest:
                np.fmax.at(maxima := np.full(len(cells), np.nan), pair_idx, terms)
                return maxima
            if np.isscalar(terms):
                return np.bincount(pair_idx) * terms
            return np.bincount(pair_idx, terms)

        joined = LazyColumns(get_joined_column)
        pairs = LazyColumns(compute_pair_column)
        pair_mask = True
        if product.pairing:
            pair_mask = product.pairing(self.places[0][row], self.places[1][column])
        min_score = -np.inf if product.min_score is None else product.min_score
        for ranking, formula in enumerate(product.scores):
            with np.errstate(all="ignore"):
                score = formula(pairs)
            filter_score = (
                score
                if product.min_score is None
                else _round_values(score, DECIMAL_PLACES)
            )
            selected = np.flatnonzero((filter_score >= min_score) & pair_mask)
            score = _round_values(score[selected], product.places)
            if product.k is not None:
                top_idx = _best(row[selected], score, product.k)
                selected, score = selected[top_idx], score[top_idx]
            extra_cols = {}
            if product.levels and len(selected):
                bucket = np.searchsorted(product.levels, score, "right")
                _, group_idx = _distinct(
                    (row[selected] - first_row) * (len(product.levels) + 1) + bucket
                )
                extra_cols["partners"] = np.bincount(group_idx)
                representatives = np.empty(len(extra_cols["partners"]), np.int64)
                representatives[group_idx] = np.arange(len(group_idx))
                selected, score = selected[representatives], score[representatives]
            if product.itemised:
                positions = np.full(len(cells), -1)
                positions[selected] = np.arange(len(selected))
                detail_idx = np.flatnonzero(
                    (positions[pair_idx] >= 0) & product.itemised(joined)
                )
                selected, score = (
                    pair_idx[detail_idx],
                    score[positions[pair_idx[detail_idx]]],
                )
                extra_cols = {
                    name: joined[name][detail_idx] for name in product.details
                }
            if len(selected):
                rank = (
                    np.arange(len(selected))
                    - np.searchsorted(row[selected], row[selected])
                    + 1
                )
                yield pa.record_batch(
                    {
                        "id": self.ids.take(row[selected]),
                        "other_id": self.other_ids.take(column[selected]),
                        "ranking": np.full(len(selected), ranking, np.int32),
                        "rank": rank.astype(np.int32),
                        "score": score,
                        **{
                            name: pairs[name][selected]
                            for name in (*product.sums, *self.totals)
                        },
                        **extra_cols,
                    }
                )


def _non_dominated_mask(
    cost: np.ndarray, group_keys: list[np.ndarray], rivals: int
) -> np.ndarray:
    """Flag entries with fewer than ``rivals`` earlier entries of equal or lower cost in their group."""
    lowest_costs = defaultdict(list)
    mask = np.zeros(len(cost), bool)
    if rivals:
        for i, entry in enumerate(
            zip(*(values.tolist() for values in (cost, *group_keys)))
        ):
            if bisect_right(costs := lowest_costs[entry[1:]], entry[0]) < rivals:
                mask[i] = True
                insort(costs, entry[0])
                del costs[rivals:]
    return mask


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _top_k_unsorted(
    row: np.ndarray, column: np.ndarray, sim: np.ndarray, k: int
) -> np.ndarray:
    order = np.argsort(row.astype(np.int64) << 32 | column)
    return order[_best(row[order], _round_values(sim[order], DECIMAL_PLACES), k)]


def _best(row: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores in rank order, breaking ties by position."""
    mask = np.ones(len(row), bool)
    for low, high in _run_bounds(row):
        if high - low > k:
            row_scores = score[low:high]
            threshold = np.partition(row_scores, -k)[-k]
            mask[low:high] = above = row_scores > threshold
            mask[
                low
                + (row_scores == threshold).nonzero()[0][: k - np.count_nonzero(above)]
            ] = True
    top_idx = np.flatnonzero(mask)
    return top_idx[np.lexsort((-score[top_idx], row[top_idx]))]


def _round_values(values: np.ndarray, places: int | None) -> np.ndarray:
    """Round values using exactly the same arithmetic as ``numbers.round_half_up``."""
    if places is None:
        return values
    half_up_factor = np.nextafter(1.0, 2.0)
    scaled = np.rint(values * 10.0**DECIMAL_PLACES * half_up_factor)
    if places < DECIMAL_PLACES:
        scaled = np.rint(scaled / 10.0 ** (DECIMAL_PLACES - places) * half_up_factor)
    return scaled / 10.0**places + 0.0


def _distinct(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their inverse indices, like ``np.unique``."""
    size = int(cells.max()) + 1
    index_bits = len(cells).bit_length()
    if size <= 8 * len(cells):
        present = np.zeros(size, bool)
        lookup = np.empty(size, np.int64)
        present[cells] = True
        distinct = np.flatnonzero(present)
        lookup[distinct] = np.arange(len(distinct))
        return distinct, lookup[cells]
    if size.bit_length() + index_bits > 63:
        return np.unique(cells, return_inverse=True)
    # Pack the original indices into the low bits, because a plain sort is faster than argsort.
    packed = np.sort(cells << index_bits | np.arange(len(cells)))
    sorted_cells = packed >> index_bits
    lookup = np.empty_like(cells)
    is_new = np.append(True, sorted_cells[1:] != sorted_cells[:-1])
    lookup[packed & (1 << index_bits) - 1] = np.cumsum(is_new) - 1
    return sorted_cells[is_new], lookup


def _dictionary_encode(chunks: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in Spark's ascending order and each input value's index into them."""
    encoded = pa.chunked_array(chunks).dictionary_encode(null_encoding="encode").chunks
    order = pc.array_sort_indices(
        encoded[-1].dictionary, null_placement="at_start"
    ).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    codes = np.concatenate([ranks[chunk.indices.to_numpy()] for chunk in encoded])
    return encoded[-1].dictionary.take(order), codes


def _read_values_by_id(
    files: list[pq.ParquetFile], name: str, id_codes: np.ndarray
) -> np.ndarray:
    values, offset = np.empty(id_codes.max() + 1), 0
    for chunk in (chunk for file in files for chunk in _chunks([file], name)):
        values[id_codes[offset : offset + len(chunk)]] = chunk.to_numpy(
            zero_copy_only=False
        )
        offset += len(chunk)
    return values


def _run_bounds(sorted_values: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(
        np.flatnonzero(np.diff(sorted_values, prepend=-1, append=-1)).tolist()
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])


def _to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize the table to Parquet, which takes a few bytes per entry rather than a few dozen."""
    split_cols = [
        name
        for name in table.column_names
        if _should_use_byte_stream_split(table[name])
    ]
    pq.write_table(
        table,
        sink := pa.BufferOutputStream(),
        compression="zstd",
        use_dictionary=[name for name in table.column_names if name not in split_cols],
        column_encoding=dict.fromkeys(split_cols, "BYTE_STREAM_SPLIT"),
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _should_use_byte_stream_split(column: pa.ChunkedArray) -> bool:
    """Return whether the column is numeric and dictionary encoding would cost more than it saves."""
    if not pa.types.is_floating(column.type):
        return pa.types.is_integer(column.type)
    return len(column.unique()) > _MOSTLY_DISTINCT * len(column)


def _chunks(files: list[pq.ParquetFile], name: str) -> list[pa.Array]:
    return [
        chunk
        for file in files
        for chunk in file.read([name], use_threads=False)[name].chunks
    ]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
