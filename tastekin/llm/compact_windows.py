"""Compact windows (Feng and Deng, 2021) and passage verification within a single task.

A passage is ``span`` consecutive tokens, identified by its start position. Tokens are hashed
shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.typing import DTypeLike

from tastekin.llm.words import mix64

# Break ties between equal tokens with a permutation of their positions to keep the tree shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_PASSAGE_BATCH_SIZE = 1 << 14
# Sized so that a batch of hashed tokens stays in the CPU cache while all tree levels are built.
_KEY_BATCH_SIZE = 1 << 17
# Cost of one comparison, in position lookups. Only affects the choice between exact plans.
_COMPARISON_COST = 16


def compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, span: int, hashes: int
) -> np.ndarray:
    """Return rows ``centre, first, last``: passages first to last have their min-hash at centre.

    The windows are the nodes of each text's Cartesian tree under each hash function. The minimum
    token of a range is its root, and the ranges on either side are its subtrees, recursing while a
    passage still fits. Every passage belongs to one window per hash function, and a text of n
    tokens has about ``2 * n / (span + 1)`` windows per function.
    """
    seeds = mix64(np.arange(1, hashes + 1, dtype=np.uint64))[:, None]
    splits = np.flatnonzero(
        np.diff(offsets[:-1] * hashes // _KEY_BATCH_SIZE, prepend=-1, append=-1)
    )
    max_keys = hashes * (np.diff(offsets[splits]).max(initial=0) + 1)
    tiebreakers = np.arange(max_keys, dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER)
    batches = (
        _build_window_batch(tokens, offsets[a : b + 1], span, seeds, tiebreakers)
        for a, b in pairwise(splits)
    )
    return np.hstack([np.zeros((3, 0), np.int64), *batches])


def _build_window_batch(
    tokens: np.ndarray,
    offsets: np.ndarray,
    span: int,
    seeds: np.ndarray,
    tiebreakers: np.ndarray,
) -> np.ndarray:
    """Build the windows for a batch of texts, concatenating the keys of all hash functions."""
    start, size = offsets[0], offsets[-1] - offsets[0]
    keys = mix64(np.append(tokens[start : start + size], np.uint64(0)) ^ seeds).ravel()
    keys = keys.astype("<u8", copy=False)
    keys.view("<u4")[::2] = tiebreakers[: len(keys)]
    bounds = offsets - start + (size + 1) * np.arange(len(seeds))[:, None]
    ranges = np.column_stack([bounds[:, :-1].ravel(), bounds[:, 1:].ravel()])
    nodes = [np.zeros((0, 4), np.int64)]
    while len(ranges := ranges.compress(ranges[:, 1] - ranges[:, 0] >= span, axis=0)):
        min_keys = np.minimum.reduceat(keys[: ranges[-1, 1] + 1], ranges.ravel())[::2]
        centre = min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        nodes.append(level := ranges.repeat(2, axis=1))
        level[:, 1], level[:, 2] = centre, centre + 1
        ranges = level.reshape(-1, 2)
    left, centre, _, right = np.concatenate(nodes).T
    first = np.maximum(left, centre - span + 1)
    last = np.minimum(centre, right - span)
    return np.array([centre, first, last]) + (start - centre // (size + 1) * (size + 1))


def count_covering_intervals(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the closed intervals that cover each position, as a single-sweep interval join."""
    deltas = np.bincount(starts, minlength=size + 1)
    deltas -= np.bincount(ends + 1, minlength=size + 1)
    return np.add.accumulate(deltas, out=deltas)[:size]


def split_into_runs(starts: np.ndarray, breaks: np.ndarray) -> list[np.ndarray]:
    """Split ascending ``starts`` after each position where ``breaks`` is true."""
    splits = (
        [0, *(breaks.nonzero()[0] + 1).tolist(), len(starts)] if len(starts) else []
    )
    return [starts[low:high] for low, high in pairwise(splits)]


def hash_passages(tokens: np.ndarray, span: int) -> np.ndarray:
    """Compute an order-independent hash of each passage's bag of tokens."""
    return passage_sums(mix64(tokens), span, np.uint64)


def find_near_duplicate_passages(
    tokens: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    span: int,
    min_overlap: int,
) -> Iterator[tuple[int, int, int]]:
    """Verify the candidate passages at ``starts`` against the passages of ``source``.

    Candidates that share at least ``min_overlap`` tokens with a source passage are trimmed to start
    and end with a shared token, merged, and kept if the result is at least ``span`` tokens long.
    Yields each token range and the minimum overlap of the accepted passages within it.
    """
    overlap = np.zeros(len(tokens), int)
    hashes = hash_passages(tokens, span)[starts]
    source_hashes = hash_passages(source, span)
    source_hashes.sort()
    is_exact = source_hashes[source_hashes[:-1].searchsorted(hashes)] == hashes
    exact_starts = starts[is_exact]
    overlap[exact_starts] = span
    is_shared = (
        count_covering_intervals(exact_starts, exact_starts + span - 1, len(tokens)) > 0
    )
    if len(fuzzy_starts := starts[~is_exact]):
        source_pos = _find_positions(
            _number_repeated_tokens(tokens), _number_repeated_tokens(source)
        )
        is_shared |= source_pos >= 0
        fuzzy_starts = fuzzy_starts[
            passage_sums(source_pos >= 0, span)[fuzzy_starts] >= min_overlap
        ]
        for offset in range(0, len(fuzzy_starts), _PASSAGE_BATCH_SIZE):
            batch = fuzzy_starts[offset : offset + _PASSAGE_BATCH_SIZE]
            sorted_pos = np.sort(source_pos[batch[:, None] + np.arange(span)])
            overlap[batch] = _compute_max_overlaps(sorted_pos, min_overlap)
    accepted = (overlap >= min_overlap).nonzero()[0]
    shared_pos = is_shared.nonzero()[0]
    shared_cumsum = np.add.accumulate(is_shared, dtype=int)
    match_starts = shared_pos[shared_cumsum[accepted] - is_shared[accepted]]
    match_ends = shared_pos[shared_cumsum[span - 1 :][accepted] - 1] + 1
    for run in split_into_runs(
        np.arange(len(accepted)), match_starts[1:] > match_ends[:-1]
    ):
        start = int(match_starts[run[0]])
        end = int(match_ends[run[-1]])
        if end - start >= span:
            run_overlap = overlap[start : end - span + 1]
            yield start, end, min(
                run_overlap[run_overlap >= min_overlap].tolist(), default=min_overlap
            )


def passage_sums(
    values: np.ndarray, span: int, dtype: DTypeLike = np.int32
) -> np.ndarray:
    """Compute the rolling sum of token values over each passage, along the first axis."""
    prefix_sums = np.zeros((len(values) + 1, *values.shape[1:]), dtype)
    np.add.accumulate(values, dtype=dtype, out=prefix_sums[1:])
    return prefix_sums[span:] - prefix_sums[:-span]


def may_match(is_shared: np.ndarray, span: int, min_overlap: int) -> np.ndarray:
    """Flag passages with at least ``min_overlap`` shared tokens, including their first and last."""
    meets_threshold = passage_sums(is_shared, span) >= min_overlap
    return meets_threshold & is_shared[: len(meets_threshold)] & is_shared[span - 1 :]


def select_probe_tokens(
    tokens: np.ndarray, freqs: np.ndarray, span: int, min_overlap: int
) -> np.ndarray:
    """Select distinct probe tokens such that every source of a passage contains at least one.

    A source must contain the passage's first token, its last token, and at least one of any
    ``span - min_overlap + 1`` of its tokens. Both endpoints are selected unless one of these three
    options has a much lower frequency in ``freqs``.
    """
    starts, ends, rarest = _get_probe_positions(freqs, span, min_overlap)
    rarer_endpoint = np.where(freqs[starts] <= freqs[ends], starts, ends)
    cost = np.minimum(freqs[rarer_endpoint], freqs[rarest].sum(axis=1, keepdims=True))
    cheapest = np.where(freqs[rarer_endpoint] == cost, rarer_endpoint, rarest)
    use_endpoints = freqs[starts] + freqs[ends] <= _COMPARISON_COST * cost
    positions = np.where(use_endpoints, [starts, ends], cheapest)
    return np.unique(tokens[positions[freqs[positions] > 0]])


def select_probe_pairs(
    tokens: np.ndarray, freqs: np.ndarray, span: int, min_overlap: int
) -> np.ndarray:
    """Select probe token pairs, returned as a two-row array with one pair per column.

    Every source of a passage contains both tokens of at least one pair close together. A passage
    uses its two endpoints, unless its rarest tokens have a lower total frequency than either
    endpoint. In that case each rare token is paired with the farther endpoint, because distant
    tokens are the least likely to belong to the same phrase.
    """
    starts, ends, rarest = _get_probe_positions(freqs, span, min_overlap)
    use_endpoints = np.minimum(freqs[starts], freqs[ends]) <= freqs[rarest].sum(
        axis=1, keepdims=True
    )
    anchors = np.where(use_endpoints, starts, rarest)
    positions = np.reshape(
        [anchors, np.where(anchors - starts > ends - anchors, starts, ends)], (2, -1)
    )
    return tokens[positions[:, (freqs[positions] > 0).all(axis=0)]]


def hash_pair_members(tokens: np.ndarray) -> np.ndarray:
    """Return signed token hashes that can be summed into an order-independent pair hash."""
    return mix64(tokens.view(np.uint64)).view(np.int64)


def _get_probe_positions(
    freqs: np.ndarray, span: int, min_overlap: int
) -> tuple[np.ndarray, ...]:
    """Return the positions of each passage's first, last and rarest tokens.

    The number of rarest tokens is one more than a matching source is allowed to be missing.
    """
    starts = np.arange(len(freqs) - span + 1)[:, None]
    passage_freqs = freqs[starts + np.arange(span)]
    rarest = starts + passage_freqs.argsort(kind="stable")[:, : span - min_overlap + 1]
    return starts, starts + span - 1, rarest


def compute_bag_overlaps(
    tokens: np.ndarray,
    source: np.ndarray,
    is_candidate: np.ndarray,
    span: int,
    min_overlap: int,
) -> np.ndarray:
    """Compute the maximum overlap with any source passage for each candidate that may match.

    Compares all pairs of passages, which is exact for repeated tokens but requires short texts.
    """
    is_equal = source[:, None] == tokens
    overlaps = np.zeros(len(is_candidate), int)
    starts = (
        is_candidate & may_match(is_equal.any(axis=0), span, min_overlap)
    ).nonzero()[0]
    if len(starts):
        # Sliding-window update: a token entering or leaving changes the overlap only if it occurs
        # more often in the source passage than in the rest of the current passage.
        earlier, later = (tokens[:, None] == tokens).nonzero()
        in_span = (earlier < later) & (later < earlier + span)
        counts = passage_sums(is_equal, span)
        size = len(tokens)
        deltas = (counts > np.bincount(later[in_span], minlength=size)).astype(np.int32)
        deltas[:, span:] -= (counts > np.bincount(earlier[in_span], minlength=size))[
            :, :-span
        ]
        overlaps[starts] = deltas.cumsum(axis=1, out=deltas).max(axis=0)[
            starts + span - 1
        ]
    return overlaps


def _compute_max_overlaps(source_pos: np.ndarray, min_overlap: int) -> np.ndarray:
    """For each row of sorted source positions, return the maximum count in one source passage.

    Results below ``min_overlap`` may be underestimates.
    """
    span = source_pos.shape[1]
    overlaps = np.count_nonzero(source_pos >= 0, axis=1)
    exceeds_span = (
        source_pos[:, -1] - source_pos[np.arange(len(source_pos)), -overlaps] >= span
    )
    if len(source_pos := source_pos[exceeds_span]):
        starts = source_pos[:, : span - min_overlap + 1, None]
        in_passage = (source_pos[:, None] >= starts) & (
            source_pos[:, None] < starts + span
        )
        overlaps[exceeds_span] = (in_passage.sum(axis=2) * (starts[:, :, 0] >= 0)).max(
            axis=1
        )
    return overlaps


def _find_positions(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``reference``, or -1 if it is not found."""
    order = reference.argsort()
    positions = order[reference[order[:-1]].searchsorted(values)]
    return np.where(reference[positions] == values, positions, -1)


def _number_repeated_tokens(tokens: np.ndarray) -> np.ndarray:
    """Add the occurrence index to repeated tokens so that each is matched at most once."""
    sorted_tokens = np.sort(tokens)
    if (sorted_tokens[1:] != sorted_tokens[:-1]).all():
        return tokens
    order = np.argsort(tokens, kind="stable")
    numbered = np.empty_like(tokens)
    occurrence_idx = np.arange(len(tokens)) - np.searchsorted(
        sorted_tokens, sorted_tokens
    )
    numbered[order] = sorted_tokens + occurrence_idx.astype(np.uint64)
    return numbered
