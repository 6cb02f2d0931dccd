"""First occurrences of min-hashes and shingles, and shingle frequencies.

Texts are rows of ``doc_id, id, tokens``. The overhead of one row per token would far exceed the
actual work, so texts are partitioned into blocks of a few megabytes, and each block acts as one
sender in ``key_sums``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastekin.llm.arrays import from_binary, get_row_indices, to_binary
from tastekin.llm.blocks import BLOCK_BYTES, BLOCK_BYTES_CONF_KEY
from tastekin.llm.compact_windows import compact_windows
from tastekin.llm.key_sums import (
    KeySums,
    group_round_robin,
    look_up_all,
    lowest,
    summed,
)
from tastekin.llm.staging import stage
from tastekin.sources.scratch import discard

#: Blocks or buckets per task. Task startup costs more than processing a single one.
MAX_GROUPS_PER_TASK = 6

_OCCURRENCE_COLUMNS = ("doc_id", "id", "first", "last")
_FREQUENCY_COLUMNS = ("uses", "first")


def find_first_occurrences(texts: DataFrame, span: int, num_hashes: int) -> DataFrame:
    """Pair each text (``asking``) with the source texts (``id``) where its min-hashes first occur.

    Returns ``asking, id, windows, low, high``. ``windows`` has the first and last passage of each
    window whose min-hash first occurs in ``id``. The source's own windows span the tokens from
    ``low`` to ``high`` (exclusive).
    """
    num_blocks = _block_count(texts)
    aggregator = KeySums(
        _OCCURRENCE_COLUMNS,
        num_blocks,
        num_blocks,
        _combine_earliest_occurrences,
        MAX_GROUPS_PER_TASK,
    )
    request = aggregator.requester()

    def build_requests(block: pa.Table) -> pa.Table:
        return pa.table(
            request(
                block["sender"][0].as_py(),
                *_compute_min_hash_windows(block, span, num_hashes),
            )
        )

    def build_pairs(block: pa.Table, replies: pa.Table) -> pa.Table:
        min_hash, _, query_ids, *bounds = _compute_min_hash_windows(
            block, span, num_hashes
        )
        source_ids, low, last = look_up_all(replies, min_hash, *_OCCURRENCE_COLUMNS[1:])
        matched = np.flatnonzero(source_ids != query_ids)
        matched = matched[np.lexsort((source_ids[matched], query_ids[matched]))]
        query_ids = query_ids[matched]
        source_ids = source_ids[matched]
        starts = np.flatnonzero(
            np.diff(query_ids, prepend=-1) | np.diff(source_ids, prepend=-1)
        )
        windows = np.column_stack(bounds).take(matched, axis=0).ravel()
        return pa.table(
            {
                "asking": query_ids[starts],
                "id": source_ids[starts],
                "windows": to_binary(windows, 2 * np.append(starts, len(matched))),
                "low": np.minimum.reduceat(low[matched], starts),
                "high": np.maximum.reduceat(last[matched], starts) + span,
            }
        )

    replies, _ = aggregator.answer(
        _group_into_blocks(texts, num_blocks).applyInArrow(
            build_requests, aggregator.request_schema
        )
    )
    block_replies = group_round_robin(
        replies.drop("doc_id"), "sender", num_blocks, MAX_GROUPS_PER_TASK
    )
    schema = "asking long, id long, windows binary, low long, high long"
    pairs = stage(
        _group_into_blocks(texts, num_blocks)
        .cogroup(block_replies)
        .applyInArrow(build_pairs, schema)
    )
    discard(replies)
    return pairs


def map_with_token_frequencies(
    parts: DataFrame,
    texts: DataFrame,
    function: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``function`` to each block of ``parts`` and stage the output rows with a new ``id``.

    ``function`` also receives each token's frequency across all ``texts``, or 0 if no earlier
    document contains the token.
    """
    num_query_blocks = _block_count(parts)
    num_corpus_blocks = _block_count(texts)
    aggregator = KeySums(
        _FREQUENCY_COLUMNS,
        num_query_blocks + num_corpus_blocks,
        num_query_blocks + num_corpus_blocks,
        _combine_frequencies,
        MAX_GROUPS_PER_TASK,
    )
    request = aggregator.requester()

    def build_requests(block: pa.Table) -> pa.Table:
        sender, (tokens, offsets) = block["sender"][0].as_py(), _decode_tokens(block)
        doc_ids = np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
        return pa.table(
            request(
                sender,
                tokens,
                np.full(len(tokens), sender >= num_query_blocks),
                doc_ids,
            )
        )

    def map_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        tokens, offsets = _decode_tokens(block)
        frequencies, first_doc_ids = look_up_all(replies, tokens, *_FREQUENCY_COLUMNS)
        frequencies[
            first_doc_ids >= np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
        ] = 0
        return function(block, frequencies)

    lookups = _group_into_blocks(parts, num_query_blocks).applyInArrow(
        build_requests, aggregator.request_schema
    )
    counts = _group_into_blocks(
        texts, num_corpus_blocks, num_query_blocks
    ).applyInArrow(build_requests, aggregator.request_schema)
    replies, _ = aggregator.answer(lookups.union(counts))
    block_replies = group_round_robin(
        replies.filter(f"sender < {num_query_blocks}"),
        "sender",
        num_query_blocks,
        MAX_GROUPS_PER_TASK,
    )
    rows = (
        _group_into_blocks(parts, num_query_blocks)
        .cogroup(block_replies)
        .applyInArrow(map_block, schema)
    )
    rows = stage(rows.withColumn("id", F.monotonically_increasing_id()))
    discard(replies)
    return rows


def _block_count(texts: DataFrame) -> int:
    """Count the blocks needed. They are half-size because keys carry ids, not one-byte counts."""
    block_bytes = int(
        texts.sparkSession.conf.get(BLOCK_BYTES_CONF_KEY, str(BLOCK_BYTES))
    )
    return (
        2 * texts.selectExpr("nvl(sum(length(tokens)), 0)").first()[0] // block_bytes
        + 1
    )


def _group_into_blocks(
    texts: DataFrame, num_blocks: int, first: int = 0
) -> GroupedData:
    sender_expr = f"int({first} + pmod(xxhash64(id), {num_blocks})) AS sender"
    return group_round_robin(
        texts.selectExpr("*", sender_expr), "sender", num_blocks, MAX_GROUPS_PER_TASK
    )


def _decode_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return from_binary(block["tokens"], np.uint64)


def _compute_min_hash_windows(
    block: pa.Table, span: int, num_hashes: int
) -> tuple[np.ndarray, ...]:
    """Return each window's min-hash and ``doc_id, id, first, last``, independent of row order."""
    block = block.sort_by("id")
    tokens, offsets = _decode_tokens(block)
    centre, first, last = compact_windows(tokens, offsets, span, num_hashes)
    row = get_row_indices(offsets)[centre]
    id_columns = (block[name].to_numpy()[row] for name in ("doc_id", "id"))
    return tokens[centre], *id_columns, first - offsets[row], last - offsets[row]


def _combine_earliest_occurrences(
    places: np.ndarray, keys: int, *windows: np.ndarray
) -> list[np.ndarray]:
    """Return the smallest ``doc_id, id`` per key, and the range spanned by that text's windows."""
    doc_id, text_id, first, last = windows
    (min_doc_id,) = lowest(places, keys, doc_id)
    earliest = np.flatnonzero(doc_id == min_doc_id[places])
    (min_text_id,) = lowest(places[earliest], keys, text_id[earliest])
    earliest = earliest[text_id[earliest] == min_text_id[places[earliest]]]
    low, negated_high = lowest(places[earliest], keys, first[earliest], -last[earliest])
    return [min_doc_id, min_text_id, low, -negated_high]


def _combine_frequencies(
    places: np.ndarray, keys: int, uses: np.ndarray, first: np.ndarray
) -> list[np.ndarray]:
    return summed(places, keys, uses) + lowest(places, keys, first)
