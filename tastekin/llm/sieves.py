"""A size-bounded Bloom filter that lets tasks drop non-matching keys before a join."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the filter at 32 MB. A fuller filter has more false positives, but never false negatives.
_MAX_FILTER_WORDS = 1 << 22
_HASH_SHIFTS = (40, 46, 52, 58)


def build_bloom_filter(hashes: DataFrame, expected_items: int) -> Broadcast[np.ndarray]:
    """Build and broadcast a Bloom filter from a single column of 64-bit hashes.

    ``expected_items`` is the approximate number of distinct hashes.
    """
    words = np.zeros(min(1 << expected_items.bit_length(), _MAX_FILTER_WORDS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _HASH_SHIFTS
    )
    by_word = hashes.toDF("hash").groupBy(
        F.expr(f"int(hash & {len(words) - 1}) AS word")
    )
    word_masks = by_word.agg(F.expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words)


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed ``hashes`` that may be in the Bloom filter."""
    words = bloom_filter.take(hashes & len(bloom_filter) - 1)
    indices = _indices_with_bit_set(words, hashes, _HASH_SHIFTS[0])
    for shift in _HASH_SHIFTS[1:]:
        indices = indices[_indices_with_bit_set(words[indices], hashes[indices], shift)]
    return indices


def _indices_with_bit_set(
    words: np.ndarray, hashes: np.ndarray, shift: int
) -> np.ndarray:
    return (words >> (hashes >> shift & 63) & 1).astype(bool).nonzero()[0]
