"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Use Cartesian trees to group each text's passages into compact windows that share a min-hash.
2. Count min-hashes across the corpus. Keep only the candidate segments, where enough windows with
   a shared min-hash overlap.
3. Join each window to the first segment that contains its min-hash. A passage found in a million
   documents therefore yields a million candidates rather than a quadratic number of pairs.
4. Where enough of the joined windows agree, verify the passage against the actual shingles.
5. A passage may match a later occurrence but none of the first ones. Count its shingles across
   the segments to select probes: rare shingles, at least one of which any source must contain.
6. Compare the passage with the first occurrence of each probe. If it is still unresolved, search by
   token pairs: two distant shingles that must co-occur in a source. This avoids comparing a passage
   made of two frequent phrases with documents that contain only one. Expand the search over the
   pairs' occurrences, earliest first, until the passage matches or no earlier occurrence remains.

Exact duplicates are always found. A near duplicate is found if enough of its min-hashes agree with
any source, regardless of where they first occurred. At the similarity threshold, recall is 99% for
a single passage and higher for longer ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastekin.llm.arrays import factorise, from_binary, slice_by_bytes, get_row_indices
from tastekin.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Lookup
from tastekin.llm.compact_windows import (
    compute_bag_overlaps,
    compact_windows,
    hash_pair_members,
    count_covering_intervals,
    may_match,
    find_near_duplicate_passages,
    passage_sums,
    select_probe_pairs,
    select_probe_tokens,
    split_into_runs,
)
from tastekin.llm.holders import (
    MAX_GROUPS_PER_TASK,
    find_first_occurrences,
    map_with_token_frequencies,
)
from tastekin.llm.key_sums import lowest
from tastekin.llm.sieves import probe_bloom_filter, build_bloom_filter
from tastekin.llm.staging import stage, stage_with_count
from tastekin.llm.words import SPACE_PATTERN, WORD_PATTERN, is_first_in_row, shingles
from tastekin.operators.joins import (
    broadcast_if_small,
    expand,
    fits_broadcast,
    salted_join,
)
from tastekin.operators.ranking import with_row_number
from tastekin.sources.scratch import discard

_RANGE = ["doc_id", "start", "end", "source_id", "similarity"]
# Each pass over the unresolved passages multiplies the per-pair occurrence limit by this factor.
_WIDENING = 16
# Number of following tokens that each token is paired with per vectorised step.
_LAGS_AT_ONCE = 8
# A result row is a matched range or, if ``tokens`` is set, a run of unresolved passages.
_FINDINGS = pa.schema(
    dict.fromkeys(("doc_id", "start", "end", "source_id"), pa.int64())
    | {"similarity": pa.float64(), "tokens": pa.binary()}
    | dict.fromkeys(("uses", "probes", "couples", "coupled"), pa.list_(pa.int64()))
)


@dataclass(frozen=True)
class PassageConfig:
    """Match thresholds and search parameters for duplicate passage detection."""

    min_words: int = 50
    shingle_words: int = 5
    #: Minimum Jaccard similarity between the shingle multisets of two ``min_words``-word passages.
    similarity: float = 0.8
    #: Number of hash functions, and how many must agree before a passage is verified.
    hashes: int = 8
    agreeing: int = 4

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.agreeing <= self.hashes
        ):
            raise ValueError(
                "a shingle must fit into a passage, and 1 to all hashes must agree"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError(f"the similarity must be in (0, 1], got {self.similarity}")

    @property
    def span(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """Maximum distance in the source between one shingle of a passage and the others."""
        return 2 * self.span - self.least_overlap

    @property
    def least_overlap(self) -> int:
        return math.ceil(
            round(2 * self.span * self.similarity / (1 + self.similarity), 9)
        )


def find_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Find word ranges that duplicate text from a document with a smaller ``doc_id``.

    Returns ``doc_id, start, end, source_id, similarity``. Ranges are zero-based and end-exclusive,
    and are never overlapping or adjacent. ``source_id`` is the earliest document that a range
    matched, and ``similarity`` is the minimum over its passages.

    First occurrences, repeats within a document, null or too-short texts, and rows with a null ID
    produce no output. Rows that share an ID are treated as one document.
    """
    segments = _find_candidate_segments(docs, passages)
    first_occurrences = segments.groupBy("content").agg(
        F.min("doc_id").alias("source_id")
    )
    with_source = stage(
        salted_join(segments, first_occurrences, ["content"], ["doc_id"]).drop(
            "content"
        )
    )
    discard(segments)
    exact_duplicates = with_source.where("doc_id > source_id").withColumn(
        "similarity", F.lit(1.0)
    )
    distinct_segments = with_source.where("doc_id = source_id")
    results = _verify_against_first_occurrences(distinct_segments, passages)
    results = results.union(
        _search_unresolved(_filter_unresolved(results), distinct_segments, passages)
    )
    return _merge_ranges(
        results.where("tokens IS NULL")
        .select(_RANGE)
        .union(exact_duplicates.select(_RANGE))
    )


def remove_passages(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove the ``ranges`` of :func:`find_repeated_passages` from ``text``, keeping all rows.

    Each word is removed with its trailing whitespace. Texts without a range are unchanged.
    """
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list((start, end))) AS cuts")
    )
    words = F.regexp_extract_all(
        "row.text", F.lit(f"(?:^{SPACE_PATTERN}*+)?{WORD_PATTERN}{SPACE_PATTERN}*"), 0
    )
    retained_slices_sql = (
        "zip_with(array_prepend(cuts.end, 0L), array_append(cuts.start, bigint(size(words))),"
        " (start, end) -> slice(words, int(start) + 1, int(greatest(end - start, 0))))"
    )
    deduplicated_text = F.expr(
        f"nvl2(cuts, array_join(flatten({retained_slices_sql}), ''), row.text)"
    )
    return (
        docs.select(F.struct("*").alias("row"), "doc_id")
        .join(ranges_by_doc, "doc_id", "left")
        .withColumn("words", F.when(F.col("cuts").isNotNull(), words))
        .select(F.col("row").withField("text", deduplicated_text).alias("row"))
        .select("row.*")
    )


def _find_candidate_segments(docs: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return text segments that may be duplicated, with their shingles and a content hash."""
    annotate = partial(_encode_windows, passages)
    corpus = BlockedCorpus.of_identified(
        docs, annotate=annotate, turns=MAX_GROUPS_PER_TASK
    )
    segments = corpus.map(
        partial(_extract_block_segments, passages),
        "doc_id long, start long, end long, tokens binary",
        *corpus.count(partial(_count_min_hashes, passages), "holders"),
    )
    segments = stage(
        segments.selectExpr(
            "*", "md5(tokens) AS content", "monotonically_increasing_id() AS id"
        )
    )
    corpus.discard()
    return segments


def _encode_windows(passages: PassageConfig, block: Block) -> np.ndarray:
    """Delta-encode a block's compact windows so that most values fit in one byte."""
    tokens, offsets = shingles(block.words, block.offsets, passages.shingle_words)
    centre, first, last = compact_windows(
        tokens, offsets, passages.span, passages.hashes
    )
    return np.concatenate([np.diff(centre, prepend=0), centre - first, centre - last])


def _decode_windows(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    centre_deltas, first_deltas, last_deltas = block.notes.reshape(3, -1)
    centre = centre_deltas.cumsum()
    return centre, centre - first_deltas, centre - last_deltas


def _count_min_hashes(
    passages: PassageConfig, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    tokens, offsets = shingles(block.words, block.offsets, passages.shingle_words)
    centre, _, _ = _decode_windows(block)
    min_hashes = tokens[centre]
    return min_hashes, is_first_in_row(min_hashes, get_row_indices(offsets)[centre])


def _extract_block_segments(
    passages: PassageConfig, block: Block, holders_of: Lookup
) -> pa.Table:
    tokens, offsets = shingles(block.words, block.offsets, passages.shingle_words)
    centre, first, last = _decode_windows(block)
    is_shared = holders_of(tokens[centre]) > 1
    starts = np.flatnonzero(
        count_covering_intervals(first[is_shared], last[is_shared], len(tokens))
        >= passages.agreeing
    )
    is_doc_boundary = np.diff(np.searchsorted(offsets, starts, "right")) > 0
    bounds = [
        run[[0, -1]]
        for run in split_into_runs(
            starts, is_doc_boundary | (np.diff(starts) > passages.span)
        )
    ]
    first, last = np.array(bounds, np.int64).reshape(-1, 2).T
    doc_indices = np.searchsorted(offsets, first, "right") - 1
    contents = [tokens[a : b + passages.span].tobytes() for a, b in bounds]
    return pa.table(
        {
            "doc_id": block.documents.field("doc_id").take(doc_indices),
            "start": first - offsets[doc_indices],
            "end": last - offsets[doc_indices] + passages.min_words,
            "tokens": pa.array(contents, pa.binary()),
        }
    )


def _verify_against_first_occurrences(
    stretches: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Compare each segment with the first occurrences of its min-hashes."""
    segment_tokens = stretches.select("doc_id", "id", "tokens")
    pairs = find_first_occurrences(segment_tokens, passages.span, passages.hashes)
    queries = stretches.selectExpr("id AS asking", "doc_id", "tokens", "start")
    results = _evaluate_candidates(
        queries, _join_source_tokens(pairs, stretches), partial(_verify, passages)
    )
    discard(pairs)
    return results


def _search_unresolved(
    open_runs: DataFrame, stretches: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Compare unresolved passages with all earlier occurrences that could match them.

    First occurrences are checked up front because they resolve most passages with frequent probes.
    """
    runs_with_probes = _add_probes(open_runs, stretches, passages)
    probes, probe_count = stage_with_count(
        runs_with_probes.selectExpr("explode(probes) AS shingle").distinct()
    )
    occurrences = _places(stretches, probes, probe_count)
    first_occurrences = occurrences.groupBy("shingle").agg(
        F.expr("min(struct(holder, id, at)) AS place")
    )
    first_occurrences = first_occurrences.select("shingle", "place.*")
    initial_results = _compared(
        runs_with_probes,
        _find_first_probe_ranges(runs_with_probes, first_occurrences, passages),
        stretches,
        passages,
    )
    unresolved = _filter_unresolved(initial_results)
    results = [initial_results]
    limit = 1
    discard(runs_with_probes, probes, occurrences)
    if unresolved.isEmpty():
        return initial_results
    pair_occurrences = _rank_pair_occurrences(unresolved, stretches, passages)
    while not unresolved.isEmpty():
        limit *= _WIDENING
        queries = stage(_add_search_cutoff(unresolved, pair_occurrences, limit))
        candidates = _find_ranges_before_cutoff(
            queries, pair_occurrences.where(f"age <= {limit}"), passages
        )
        results.append(_compared(queries, candidates, stretches, passages))
        discard(queries)
        unresolved = _filter_unresolved(results[-1])
    discard(pair_occurrences)
    return reduce(DataFrame.union, results)


def _filter_unresolved(results: DataFrame) -> DataFrame:
    return results.where("tokens IS NOT NULL")


def _places(stretches: DataFrame, probes: DataFrame, count: int) -> DataFrame:
    """Find the first occurrence of each of the ``count`` probe shingles per batch of segments."""
    bloom_filter = build_bloom_filter(probes, count)
    occurrences = stage(
        stretches.selectExpr("doc_id AS holder", "id", "tokens")
        .mapInArrow(
            partial(_scan_shingles, bloom_filter),
            "shingle long, holder long, id long, at long",
        )
        .join(broadcast_if_small(probes, count), "shingle", "left_semi")
    )
    bloom_filter.destroy()
    return occurrences


def _add_probes(
    open_runs: DataFrame, stretches: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Keep unresolved passages that share enough shingles with earlier documents and add probes."""
    return map_with_token_frequencies(
        open_runs.select("doc_id", "id", "tokens", "start"),
        stretches.select("doc_id", "id", "tokens"),
        partial(_prune_unmatchable_passages, passages),
        from_arrow_schema(_FINDINGS),
    )


def _explode_token_pairs(open_runs: DataFrame, *extra_columns: str) -> DataFrame:
    return open_runs.selectExpr(
        "id AS asking", *extra_columns, "explode(couples) AS couple"
    )


def _context_bounds(
    passages: PassageConfig, first: str = "at", last: str = "at"
) -> list[Column]:
    low = F.min(first) - passages.reach
    high = F.max(last) + passages.reach + 1
    return [F.greatest(low, F.lit(0)).alias("low"), high.alias("high")]


def _find_first_probe_ranges(
    open_runs: DataFrame, first_occurrences: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Return ``asking, id, low, high`` ranges around the first occurrences of each run's probes."""
    probes = open_runs.selectExpr("id AS asking", "explode(probes) AS shingle")
    return (
        salted_join(probes, first_occurrences, ["shingle"], ["asking"])
        .groupBy("asking", "id", F.expr(f"at div {4 * passages.reach} AS part"))
        .agg(*_context_bounds(passages))
        .drop("part")
    )


def _rank_pair_occurrences(
    open_runs: DataFrame, stretches: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Find the ``first`` and ``last`` position of each token pair in each ``part`` of a segment.

    ``age`` ranks the parts that contain a pair (``couple``), from 1 for the earliest document.
    """
    probe_pairs, pair_count = stage_with_count(
        _explode_token_pairs(open_runs).select("couple").distinct()
    )
    token_filter = build_bloom_filter(
        open_runs.selectExpr("explode(coupled)"), 2 * pair_count
    )
    pair_filter = build_bloom_filter(probe_pairs, pair_count)
    schema = "couple long, holder long, id long, part long, first long, last long"
    occurrences = stage(
        stretches.selectExpr("doc_id AS holder", "id", "tokens")
        .mapInArrow(
            partial(_scan_token_pairs, passages, token_filter, pair_filter), schema
        )
        .join(probe_pairs.hint("rebalance"), "couple", "left_semi")
    )
    token_filter.destroy()
    pair_filter.destroy()
    ranked = stage(
        with_row_number(occurrences, ["couple"], ["holder", "id", "part"], "age")
    )
    discard(probe_pairs, occurrences)
    return ranked


def _add_search_cutoff(
    open_runs: DataFrame, pair_occurrences: DataFrame, limit: int
) -> DataFrame:
    """Add ``horizon``, the exclusive ``doc_id`` cutoff for each run's search.

    It is the first document ranked past ``limit`` for any of the run's token pairs, capped at the
    run's own ``doc_id``.
    """
    first_excluded = pair_occurrences.where(f"age = {limit + 1}").select(
        "couple", "holder"
    )
    joined = salted_join(
        _explode_token_pairs(open_runs), first_excluded, ["couple"], ["asking"]
    )
    cutoffs = joined.groupBy(F.col("asking").alias("id")).agg(
        F.min("holder").alias("horizon")
    )
    return open_runs.join(cutoffs, "id", "left").withColumn(
        "horizon", F.least("horizon", "doc_id")
    )


def _find_ranges_before_cutoff(
    open_runs: DataFrame, pair_occurrences: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Return ``asking, id, low, high`` ranges before a run's cutoff that contain a pair from it."""

    def aggregate_before_cutoff(joined: DataFrame) -> DataFrame:
        by_part = joined.where("holder < horizon").groupBy("asking", "id", "part")
        return by_part.agg(*_context_bounds(passages, "first", "last")).drop("part")

    return expand(
        pair_occurrences,
        _explode_token_pairs(open_runs, "horizon"),
        ["id"],
        ["couple"],
        aggregate_before_cutoff,
    )


def _compared(
    open_runs: DataFrame,
    pairs: DataFrame,
    stretches: DataFrame,
    passages: PassageConfig,
) -> DataFrame:
    """Compare unresolved runs with their candidate segment ranges in ``pairs``."""
    pairs, pair_count = stage_with_count(pairs)
    segment_ids = pairs.select("id").distinct()
    if fits_broadcast(segment_ids, pair_count):
        stretches = stretches.join(F.broadcast(segment_ids), "id", "left_semi")
    final_sql = (
        "horizon = doc_id AS final"
        if "horizon" in open_runs.columns
        else "false AS final"
    )
    queries = open_runs.selectExpr(
        "id AS asking", "doc_id", "tokens", "start", "uses", final_sql
    )
    results = _evaluate_candidates(
        queries, _join_source_tokens(pairs, stretches), partial(_compare, passages)
    )
    discard(pairs)
    return results


def _join_source_tokens(pairs: DataFrame, stretches: DataFrame) -> DataFrame:
    """Replace ``id, low, high`` with the source segment's ``doc_id`` and slice of ``tokens``."""
    return salted_join(pairs, stretches, ["id"], ["asking"]).selectExpr(
        *pairs.drop("id", "low", "high").columns,
        "doc_id",
        "substring(tokens, 8 * low + 1, 8 * (high - low)) AS tokens",
    )


def _evaluate_candidates(
    asking: DataFrame, candidates: DataFrame, judge: Callable
) -> DataFrame:
    """Apply ``judge`` to each query row in ``asking`` and its candidates, ordered by ``doc_id``."""
    return stage(
        asking.unionByName(candidates, allowMissingColumns=True)
        .repartition("asking")
        .sortWithinPartitions("asking", F.isnull("start"), "doc_id")
        .mapInArrow(partial(_evaluate_batches, judge), from_arrow_schema(_FINDINGS))
        .withColumn("id", F.monotonically_increasing_id())
    )


def _scan_shingles(
    sieve: Broadcast[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        b[part] for b in batches for part in slice_by_bytes(b["tokens"], BLOCK_BYTES)
    ):
        batch = batch.sort_by([("holder", "ascending"), ("id", "ascending")])
        tokens, offsets = from_binary(batch["tokens"], np.int64)
        hits = probe_bloom_filter(sieve.value, tokens)
        codes, uniques = factorise(tokens[hits].view(np.uint64))
        (hits,) = lowest(codes, len(uniques), hits)
        row_indices = np.searchsorted(offsets, hits, "right") - 1
        id_columns = {name: batch[name].take(row_indices) for name in ("holder", "id")}
        yield pa.record_batch(
            {"shingle": tokens[hits], **id_columns, "at": hits - offsets[row_indices]}
        )


def _scan_token_pairs(
    passages: PassageConfig,
    coupled: Broadcast[np.ndarray],
    sieve: Broadcast[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield pairs of nearby tokens that pass both Bloom filters.

    ``coupled`` filters the individual tokens and ``sieve`` filters the pair hashes.
    """
    max_distance = 2 * passages.reach
    for batch in (
        b[part]
        for b in batches
        for part in slice_by_bytes(b["tokens"], BLOCK_BYTES // 32)
    ):
        tokens, offsets = from_binary(batch["tokens"], np.int64)
        token_hits = probe_bloom_filter(coupled.value, tokens)
        row_indices = offsets.searchsorted(token_hits, "right") - 1
        positions = token_hits - offsets[row_indices]
        padded_positions = token_hits + row_indices * max_distance
        matches = []
        neighbour_counts = padded_positions.searchsorted(
            padded_positions + max_distance, "right"
        ) - np.arange(len(token_hits))
        member_hashes = hash_pair_members(tokens[token_hits])
        for min_lag in range(0, neighbour_counts.max(initial=1), _LAGS_AT_ONCE):
            left = (neighbour_counts > min_lag).nonzero()[0]
            right = left + np.arange(min_lag, min_lag + _LAGS_AT_ONCE)[:, None]
            pair_hashes = (
                member_hashes.take(right, mode="clip") + member_hashes[left]
            ).ravel()
            pair_hits = probe_bloom_filter(sieve.value, pair_hashes)
            left, right = left[pair_hits % len(left)], right.ravel()[pair_hits]
            matches.append(
                np.compress(
                    right - left < neighbour_counts[left],
                    [pair_hashes[pair_hits], left, right],
                    1,
                )
            )
        pair_hashes, left, right = np.hstack(matches)
        keys = {name: batch[name].take(row_indices[left]) for name in ("holder", "id")}
        keys = {
            "couple": pair_hashes,
            **keys,
            "part": positions[left] // (8 * passages.reach),
        }
        grouped = pa.table(
            {**keys, "at": positions[left], "to": positions[right]}
        ).group_by(list(keys), False)
        bounds = grouped.aggregate([("at", "min"), ("to", "max")]).select(
            [*keys, "at_min", "to_max"]
        )
        yield from bounds.rename_columns([*keys, "first", "last"]).to_batches()


def _evaluate_batches(
    judge: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream candidates to ``judge`` one at a time. Each query row must precede its candidates."""
    rows = (row for batch in batches for row in batch.to_pylist())
    results = (
        result
        for _, group in groupby(rows, itemgetter("asking"))
        for result in judge(next(group), group)
    )
    for chunk in batched(results, 10_000):
        yield pa.RecordBatch.from_pylist(list(chunk), _FINDINGS)


def _verify(
    passages: PassageConfig, stretch: dict, sources: Iterator[dict]
) -> Iterator[dict]:
    """Accumulate votes from source windows, earliest first, and verify where enough agree."""
    tokens = np.frombuffer(stretch["tokens"], np.uint64)
    span = passages.span
    votes = np.zeros(len(tokens) - span + 1, int)
    is_unresolved = np.ones(len(votes), bool)
    unmatched = np.ones(len(tokens), bool)
    for source in sources:
        windows = np.frombuffer(source["windows"], np.int64)
        source_votes = count_covering_intervals(windows[::2], windows[1::2], len(votes))
        votes += source_votes
        starts = (
            is_unresolved & (source_votes > 0) & (votes >= passages.agreeing)
        ).nonzero()[0]
        if source["doc_id"] == stretch["doc_id"] or not len(starts):
            continue
        source_tokens = np.frombuffer(source["tokens"], np.uint64)
        matches = find_near_duplicate_passages(
            tokens, source_tokens, starts, span, passages.least_overlap
        )
        for start, end, overlap in matches:
            is_unresolved[start : end - span + 1] = False
            unmatched[start:end] = False
            yield _build_match_record(
                passages, stretch, source["doc_id"], start, end, overlap
            )
    is_unresolved = (passage_sums(unmatched, span) > 0) & (votes >= passages.agreeing)
    starts = is_unresolved.nonzero()[0]
    for run in split_into_runs(starts, starts[1:] - starts[:-1] > 1):
        content = tokens[run[0] : run[-1] + span].tobytes()
        yield {
            "doc_id": stretch["doc_id"],
            "start": stretch["start"] + run[0],
            "tokens": content,
        }


def _prune_unmatchable_passages(
    passages: PassageConfig, open_runs: pa.Table, uses: np.ndarray
) -> pa.Table:
    """Keep passages that could match, given the frequencies (``uses``) of shingles seen earlier."""
    offsets = from_binary(open_runs["tokens"], np.int64)[1]
    span = passages.span
    row_indices = get_row_indices(offsets)
    is_unresolved = may_match(uses > 0, span, passages.least_overlap)
    is_unresolved &= row_indices[: len(is_unresolved)] == row_indices[span - 1 :]
    run_indices = np.unique(row_indices[span - 1 :][is_unresolved])
    results = []
    for run, low, high in zip(
        open_runs.take(run_indices).to_pylist(),
        offsets[run_indices],
        offsets[run_indices + 1],
    ):
        run_arrays = uses[low:high], is_unresolved[low : high - span + 1]
        results += _split_unresolved_runs(
            passages, run, *run_arrays, _build_token_probes
        )
    return pa.Table.from_pylist(results, _FINDINGS)


def _compare(
    passages: PassageConfig, run: dict, sources: Iterator[dict]
) -> Iterator[dict]:
    """Match each passage in a run to the earliest source that contains a near duplicate of it."""
    tokens = np.frombuffer(run["tokens"], np.uint64)
    span = passages.span
    is_unresolved = np.ones(len(tokens) - span + 1, bool)
    min_overlap = passages.least_overlap
    unmatched = np.ones(len(tokens), bool)
    unique_tokens = np.unique(tokens)
    seen_patterns = set()
    for source_id, parts in groupby(sources, itemgetter("doc_id")):
        overlaps = np.zeros(len(is_unresolved), int)
        for part in parts:
            source_tokens = np.frombuffer(part["tokens"], np.uint64)
            indices = unique_tokens[:-1].searchsorted(source_tokens)
            if (
                np.count_nonzero(is_shared := unique_tokens[indices] == source_tokens)
                < min_overlap
            ):
                continue
            # Sources with the run's shingles at the same positions match the same passages.
            pattern = blake2b(np.where(is_shared, indices, -1), digest_size=16).digest()
            if pattern in seen_patterns:
                continue
            seen_patterns.add(pattern)
            overlaps = np.maximum(
                overlaps,
                compute_bag_overlaps(
                    tokens, source_tokens, is_unresolved, span, min_overlap
                ),
            )
        if not len(starts := (overlaps >= min_overlap).nonzero()[0]):
            continue
        for matched in split_into_runs(starts, np.diff(starts) > span):
            start, end = matched[0], matched[-1] + span
            unmatched[start:end] = False
            yield _build_match_record(
                passages, run, source_id, start, end, overlaps[matched].min()
            )
        is_unresolved = passage_sums(unmatched, span) > 0
        if not is_unresolved.any():
            return
    if not run["final"]:
        yield from _split_unresolved_runs(
            passages, run, np.array(run["uses"]), is_unresolved, _build_pair_probes
        )


def _split_unresolved_runs(
    passages: PassageConfig,
    run: dict,
    uses: np.ndarray,
    is_unresolved: np.ndarray,
    keys: Callable[..., dict],
) -> Iterator[dict]:
    """Yield unresolved passages with search ``keys``, in short runs to bound comparison cost."""
    tokens = np.frombuffer(run["tokens"], np.int64)
    span = passages.span
    starts = is_unresolved.nonzero()[0]
    for chunk in split_into_runs(
        starts, (starts[1:] - starts[:-1] > 1) | (starts[1:] % span == 0)
    ):
        token_slice = slice(chunk[0], chunk[-1] + span)
        yield {
            "doc_id": run["doc_id"],
            "start": run["start"] + chunk[0],
            "tokens": tokens[token_slice].tobytes(),
            "uses": uses[token_slice].tolist(),
            **keys(
                tokens[token_slice], uses[token_slice], span, passages.least_overlap
            ),
        }


def _build_token_probes(
    tokens: np.ndarray, uses: np.ndarray, span: int, least_overlap: int
) -> dict:
    return {"probes": select_probe_tokens(tokens, uses, span, least_overlap).tolist()}


def _build_pair_probes(
    tokens: np.ndarray, uses: np.ndarray, span: int, least_overlap: int
) -> dict:
    probe_pairs = select_probe_pairs(tokens, uses, span, least_overlap)
    return {
        "couples": sorted(set(hash_pair_members(probe_pairs).sum(axis=0).tolist())),
        "coupled": sorted(set(probe_pairs.ravel().tolist())),
    }


def _build_match_record(
    passages: PassageConfig,
    text: dict,
    source_id: int,
    start: int,
    end: int,
    overlap: int,
) -> dict:
    """Build the result row for a token range ``[start, end)`` that duplicates a source."""
    word_range = text["start"] + start, text["start"] + end + passages.shingle_words - 1
    similarity = overlap / (2 * passages.span - overlap)
    return dict(zip(_RANGE, (text["doc_id"], *word_range, source_id, similarity)))


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = ranges.withColumn("apart", F.col("start") > previous_max_end)
    islands = with_gap_flags.withColumn("island", F.count_if("apart").over(doc_window))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    min_aggregates = (F.min(name).alias(name) for name in ("source_id", "similarity"))
    return (
        islands.groupBy("doc_id", "island").agg(*bounds, *min_aggregates).drop("island")
    )
