"""Corpus-wide counts of hashed n-grams, joined back to the documents that contain them.

One row per n-gram occurrence would be many times larger than the corpus, so texts are grouped into
blocks of a few megabytes. Each block is a sender in ``key_sums``: it submits its distinct keys and
receives their totals. The exchange carries no document ids, and a task holds one block or bucket
at a time, so its memory use is independent of corpus size.

``spark.tastekin.blockBytes`` sets the block and bucket size and does not affect results. A task
needs about 30 times that much memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.llm.arrays import (
    PACKED_COUNTS_SCHEMA,
    from_binary,
    lengths_to_offsets,
    pack_counts,
    slice_by_bytes,
    unpack_counts,
)
from tastekin.llm.key_sums import KeySums, Totals, group_round_robin, look_up
from tastekin.llm.staging import stage_with_metrics
from tastekin.llm.words import split_words
from tastekin.sources.scratch import discard

BLOCK_BYTES_CONF_KEY = "spark.tastekin.blockBytes"
BLOCK_BYTES = 8 << 20
_KEY_BYTES = 8

#: Returns corpus-wide totals. Must be called with exactly the keys that the block counted.
Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Block:
    #: All columns except ``text``.
    documents: pa.StructArray
    #: Word hashes of all texts, and the start offset of each text.
    words: np.ndarray
    offsets: np.ndarray
    #: Output of the corpus's ``annotate`` callback for this block.
    notes: np.ndarray | None = None


KeyCounter = Callable[[Block], Sequence[np.ndarray]]


class BlockedCorpus:
    """Tokenised documents, staged so that task retries see the same blocks.

    ``annotate`` runs once per block and returns integers, mostly small ones, that are stored for
    all later passes. Each task processes up to ``turns`` blocks or buckets sequentially.
    """

    def __init__(
        self,
        docs: DataFrame,
        annotate: Callable[[Block], np.ndarray] | None = None,
        turns: int = 1,
    ) -> None:
        block_bytes = int(
            docs.sparkSession.conf.get(BLOCK_BYTES_CONF_KEY, str(BLOCK_BYTES))
        )
        input_df = docs.select(
            F.struct(*docs.drop("text").columns), F.col("text").cast("string")
        )

        def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index, batch in enumerate(_rebatch_by_bytes(batches, block_bytes)):
                yield _encode_block(*batch.columns, annotate).append_column(
                    "number", [index]
                )

        notes_ddl = f"notes {PACKED_COUNTS_SCHEMA}, " if annotate else ""
        schema = (
            f"documents array<{input_df.dtypes[0][1]}>, "
            f"vocabulary binary, word_ids binary, lengths binary, words long, {notes_ddl}number long"
        )
        encoded_df = input_df.mapInArrow(tokenise, schema).withColumn(
            "task", F.spark_partition_id()
        )
        blocks, metrics = stage_with_metrics(
            encoded_df,
            words="nvl(sum(words), 0)",
            tasks="nvl(max(task), 0) + 1",
            per_task="nvl(max(number), 0) + 1",
        )
        self._blocks = blocks.selectExpr(
            "*", f"int(number * {metrics['tasks']} + task) AS block_id"
        )
        self._block_ids = metrics["tasks"] * metrics["per_task"]
        self._buckets = metrics["words"] * _KEY_BYTES // block_bytes + 1
        self._staged, self._turns = [blocks], turns

    @classmethod
    def of_identified(cls, docs: DataFrame, **options) -> BlockedCorpus:
        """Build a corpus from rows with a non-null ``doc_id``, keeping only the id and text."""
        texts = docs.filter("doc_id IS NOT NULL").selectExpr(
            "bigint(doc_id) AS doc_id", "text"
        )
        return cls(texts, **options)

    def count(self, count_keys: KeyCounter, *names: str) -> list[Totals]:
        """Sum weights by key. ``count_keys`` returns a block's keys, then weights for each name."""
        key_sums = KeySums(names, self._block_ids, self._buckets, turns=self._turns)
        build_request = key_sums.requester()

        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                yield build_request(
                    row["block_id"][0].as_py(), *count_keys(_decode_block(row))
                )

        replies, totals = key_sums.answer(
            self._blocks.mapInArrow(generate_requests, key_sums.request_schema)
        )
        self._staged.append(replies)
        return totals

    def map(
        self, func: Callable[..., pa.Table], schema: str, *totals: Totals
    ) -> DataFrame:
        """Apply ``func`` to each block, passing one :data:`Lookup` per item in ``totals``."""
        num_tables = len(totals)

        def process_block(row: pa.Table, replies: pa.Table) -> pa.Table:
            table_replies = (
                replies.filter(pc.field("table") == i) for i in range(num_tables)
            )
            return func(
                _decode_block(row), *(partial(look_up, part) for part in table_replies)
            )

        reply_dfs = (
            t.replies.withColumn("table", F.lit(index))
            for index, t in enumerate(totals)
        )
        blocks = group_round_robin(
            self._blocks, "block_id", self._block_ids, self._turns
        )
        replies = group_round_robin(
            reduce(DataFrame.union, reply_dfs), "sender", self._block_ids, self._turns
        )
        return blocks.cogroup(replies).applyInArrow(process_block, schema)

    def discard(self) -> None:
        """Delete the staged blocks and totals. Results of :meth:`map` must be staged first."""
        discard(*self._staged)


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split large batches and merge small ones so that each has about ``block_bytes`` of text."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[1], block_bytes)
    ):
        if buffer and buffered_bytes + chunk[1].nbytes > block_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(chunk)
        buffered_bytes += chunk[1].nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_block(
    documents: pa.StructArray, texts: pa.Array, annotate: Callable | None = None
) -> pa.RecordBatch:
    vocabulary, word_ids, lengths = split_words(texts)
    # Byte-shuffle the ids (all first bytes, then all second bytes, ...) for far better compression.
    byte_planes = word_ids.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()
    row = pa.record_batch(
        {
            "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
            "vocabulary": [vocabulary.tobytes()],
            "word_ids": [pa.compress(byte_planes, "zstd", asbytes=True)],
            "lengths": [lengths.astype(np.int32).tobytes()],
            "words": [len(word_ids)],
        }
    )
    if annotate is None:
        return row
    notes = annotate(
        Block(documents, vocabulary.take(word_ids), lengths_to_offsets(lengths))
    )
    return row.append_column("notes", pack_counts(notes, [0, len(notes)]))


def _decode_block(row: pa.Table | pa.RecordBatch) -> Block:
    vocabulary = from_binary(row["vocabulary"], np.uint64)[0]
    offsets = lengths_to_offsets(from_binary(row["lengths"], np.int32)[0])
    byte_planes = pa.decompress(row["word_ids"][0].as_buffer(), 4 * offsets[-1], "zstd")
    word_ids = np.column_stack(
        np.frombuffer(byte_planes, np.uint8).reshape(4, -1)
    ).view(np.int32)
    notes = unpack_counts(row["notes"]) if "notes" in row.column_names else None
    return Block(
        row["documents"][0].values, vocabulary.take(word_ids.ravel()), offsets, notes
    )
