"""Word tokenisation and n-grams. Text is split on ASCII whitespace and A-Z is lowercased.

Within tasks, words and n-grams are represented as 64-bit hashes. Among 10^13 distinct n-grams,
about one in two million has a hash collision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastekin.llm.arrays import (
    lengths_to_offsets,
    get_positions_in_row,
    get_row_indices,
    sort_hashes,
)

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TEXT_START = np.uint64(1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and word counts per text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes,
        encoded.indices.to_numpy(),
        words.value_lengths().fill_null(0).to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fixed pseudorandom permutation of the 64-bit integers to each value."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def trailing_ngrams(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word, truncated at the start of its text."""
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngrams = words
    for _ in range(n - 1):
        history = np.roll(ngrams, 1)
        history[text_starts] = _TEXT_START
        ngrams = mix64(history) + words
    return ngrams


def shingles(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ``n``-word shingle hashes in order, with offsets.

    A non-empty text with fewer than ``n`` words produces one shingle.
    """
    lengths = np.diff(offsets)
    num_incomplete = np.clip(lengths - 1, 0, n - 1)
    is_complete = get_positions_in_row(offsets) >= np.repeat(num_incomplete, lengths)
    return trailing_ngrams(words, offsets, n)[is_complete], lengths_to_offsets(
        lengths - num_incomplete
    )


def is_first_in_row(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each hash within its row."""
    sorted_hashes, sort_order = sort_hashes(
        hashes + row_indices.astype(np.uint64) * _GOLDEN_RATIO
    )
    is_first = np.ones(len(hashes), bool)
    is_first[sort_order[1:][sorted_hashes[1:] == sorted_hashes[:-1]]] = False
    return is_first


def shingle_sets(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return :func:`shingles` deduplicated within each text."""
    hashes, offsets = shingles(words, offsets, n)
    is_first = is_first_in_row(hashes, get_row_indices(offsets))
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]
