"""Token counts by dynamic programming over a trie of distinct pre-tokens.

Texts are split at boundaries that no vocabulary piece can span, so each pre-token can be segmented
independently. Each task inserts its distinct pre-tokens into a trie. A node represents a prefix
and stores the score and token count of its best segmentation, computed once for all pre-tokens
and texts that share the prefix. The job is a single scan with no shuffle.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.llm.arrays import from_binary, slice_by_bytes, get_row_indices, to_binary

DEFAULT_MODEL = "piece_bpe_32k.model"

_COUNTS_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "unigram_tokens": pa.int64(),
        "unigram_score": pa.float64(),
    }
)
_BATCH_BYTES = 4 << 20
# A trie above this size is reset between batch slices. This repeats work without changing results.
_MAX_TRIE_NODES = 1_000_000
_MAX_CACHE_ENTRIES = 400_000
# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_SPACE_MARK = "▁"

#: A matched piece, its negative start offset from the end of the prefix, score and token count.
Match = tuple[str, int, float, int]


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, ``unigram_tokens`` and ``unigram_score`` using a SentencePiece model.

    ``unigram_score`` is the natural log probability of the text's most likely segmentation, and
    ``unigram_tokens`` is its length; ties prefer the longer last piece. ``n_tokens`` is the number
    of tokens the model emits. For a unigram model the two counts are equal. A BPE model has piece
    ranks instead of probabilities, so probabilities are estimated with Zipf's law, and
    ``n_tokens`` is computed by applying its merges over the same trie.

    ``model_path`` is read on the driver and defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.
    Rows are counted independently; null and empty texts get zeros.
    """
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    shared = SimpleNamespace(model=path.read_bytes(), vocabulary=None)
    shared = docs.sparkSession.sparkContext.broadcast(shared)

    @F.arrow_udf("n_tokens long, unigram_tokens long, unigram_score double")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers cache broadcast values, so the lazily built automaton is reused across tasks.
        shared.value.vocabulary = shared.value.vocabulary or Vocabulary(
            shared.value.model
        )
        trie = PrefixTrie(shared.value.vocabulary)
        for texts in batches:
            for row_slice in slice_by_bytes(texts, _BATCH_BYTES):
                if len(trie) > _MAX_TRIE_NODES:
                    trie = PrefixTrie(trie.vocabulary)
                yield _count_batch_tokens(texts[row_slice], trie)

    with_counts = docs.withColumn(
        "n_tokens", count_tokens_udf(F.col("text").cast("string"))
    )
    return with_counts.withColumns(
        {name: F.col("n_tokens")[name] for name in _COUNTS_SCHEMA.names}
    )


def _count_batch_tokens(texts: pa.Array, trie: PrefixTrie) -> pa.StructArray:
    pre_tokens, offsets = trie.vocabulary.pre_tokenise(texts)
    encoded = pre_tokens.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    terminals = np.fromiter(map(trie.insert, distinct), np.int64)[
        encoded.indices.to_numpy()
    ]
    row_indices = get_row_indices(offsets)
    columns = (trie.model_counts, trie.unigram_counts, trie.scores)
    totals = [
        np.bincount(row_indices, np.array(column)[terminals], len(texts))
        for column in columns
    ]
    return (
        pa.record_batch(totals, _COUNTS_SCHEMA.names)
        .cast(_COUNTS_SCHEMA)
        .to_struct_array()
    )


class Vocabulary:
    """A SentencePiece vocabulary, represented as a lazily built string-matching automaton."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        pieces = [
            piece.replace(_SPACE_MARK, " ")
            for piece in processor.id_to_piece(normal_ids)
        ]
        self._scores = self._priorities = dict(
            zip(pieces, processor.get_score(normal_ids))
        )
        self._byte_fallback = any(map(processor.is_byte, ids))
        unknown_pattern = f"[^{re.escape(''.join(set().union(*pieces)))}]"
        self._unknown_run = re.compile(f"({unknown_pattern}){unknown_pattern}+")
        self._beginnings = {
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        }

        self.has_merges = all(score.is_integer() for score in self._scores.values())
        if self.has_merges:
            harmonic = sum(1 / rank for rank in range(1, len(pieces) + 1))
            self._scores = {
                p: -math.log(rank * harmonic) for rank, p in enumerate(pieces, 1)
            }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY

        self._joined_bytes = np.zeros((256, 256), bool)
        self._joined_bytes[:, 0x80:0xC0] = True
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            self._joined_bytes[pair] = True
        self.advance = lru_cache(_MAX_CACHE_ENTRIES)(self._advance)
        self.merges_into = lru_cache(_MAX_CACHE_ENTRIES)(self._merges_into)

    def pre_tokenise(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split normalised texts at character boundaries whose byte pair occurs in no piece."""
        normalised = pa.array(
            [self._normalise(text or "") for text in texts.to_pylist()]
        )
        data, offsets = from_binary(normalised, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined_bytes[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries).cast(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _normalise(self, text: str) -> str:
        """Normalise text. Without byte fallback, collapse each unknown run, as it is one token."""
        text = self._model.normalize(text).replace(_SPACE_MARK, " ")
        return text if self._byte_fallback else self._unknown_run.sub(r"\1", text)

    def _advance(self, state: str, character: str) -> tuple[str, list[Match]]:
        """Return the longest suffix that is a piece prefix, and its matches, longest first."""
        state += character
        while state not in self._beginnings:
            state = state[1:]
        suffixes = (state[start:] for start in range(len(state)))
        matches = [
            (s, -len(s), self._scores[s], 1) for s in suffixes if s in self._scores
        ]
        if character not in self._scores:
            num_tokens = len(character.encode()) if self._byte_fallback else 1
            matches.append((character, -1, self._unknown_score, num_tokens))
        return state, matches

    def _merges_into(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` yields exactly these pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            priorities = [
                self._priorities.get(a + b, -math.inf) for a, b in pairwise(parts)
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            index = priorities.index(max_priority)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


class PrefixTrie:
    """A trie storing the Viterbi score and token counts of every inserted pre-token prefix."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.scores = array("d", [0])
        self.unigram_counts = array("q", [0])
        self.model_counts = (
            array("q", [0]) if vocabulary.has_merges else self.unigram_counts
        )
        #: Keyed by character, then parent node, which uses far less memory than a dict per node.
        self._children: dict[str, dict[int, int]] = defaultdict(dict)
        self._states, self._last_pieces = [""], [""]
        self._advance = vocabulary.advance
        self._merges_into = vocabulary.merges_into

    def __len__(self) -> int:
        return len(self.scores)

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its terminal node. Only new nodes require matching."""
        node, path, children = 0, [], self._children
        for character in pre_token:
            path.append(node)
            node = children[character].get(node) or self._add_node(path, character)
        return node

    def _add_node(self, path: list[int], character: str) -> int:
        """Add a node by extending an ancestor's best segmentation with a piece ending here."""
        state, matches = self._advance(self._states[path[-1]], character)
        best_score = -math.inf
        for _, offset, score, num_tokens in matches:
            if (score := score + self.scores[path[offset]]) > best_score:
                best_score = score
                count = self.unigram_counts[path[offset]] + num_tokens
        node = self._children[character][path[-1]] = len(self.scores)
        self._states.append(state)
        self.scores.append(best_score)
        self.unigram_counts.append(count)
        # BPE yields the unique segmentation in which every adjacent pair re-encodes to itself.
        for piece, offset, _, num_tokens in (
            matches if self.vocabulary.has_merges else ()
        ):
            if offset == -1 or self._merges_into(
                self._last_pieces[path[offset]], piece
            ):
                self._last_pieces.append(piece)
                self.model_counts.append(self.model_counts[path[offset]] + num_tokens)
                break
        return node
