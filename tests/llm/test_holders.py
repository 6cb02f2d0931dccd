"""Test that first occurrences and token frequencies are exact across blocks, buckets and relays."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from tastekin.llm import key_sums
from tastekin.llm.arrays import from_binary
from tastekin.llm.blocks import BLOCK_BYTES_CONF_KEY
from tastekin.llm.compact_windows import compact_windows
from tastekin.llm.holders import find_first_occurrences, map_with_token_frequencies
from tests.support import assert_same_rows, make_df, settings

# Adjacent IDs at both ends of the int64 range differ only in bits that a double would lose.
DOC_IDS = [2**63 - 1, 2**63 - 2, 300, 0, -1, 300, 1 - 2**63, -(2**63)]
TEXTS = [
    (
        doc_id,
        text_id,
        np.random.default_rng(text_id).integers(0, 40, 30, np.uint64) << 58,
    )
    for text_id, doc_id in enumerate(DOC_IDS)
]


@pytest.fixture(autouse=True)
def small_blocks(spark, monkeypatch):
    monkeypatch.setattr(key_sums, "_MAX_FAN_OUT", 3)
    with settings(spark, {BLOCK_BYTES_CONF_KEY: 900}):
        yield


def make_tokens_df(spark, texts):
    rows = [(doc_id, text_id, tokens.tobytes()) for doc_id, text_id, tokens in texts]
    return make_df(spark, rows, "doc_id long, id long, tokens binary")


def test_pairs_each_text_with_first_occurrences_of_its_min_hashes(spark):
    windows_by_hash = defaultdict(list)
    expected = defaultdict(lambda: ([], []))
    for _, text_id, tokens in sorted(TEXTS):
        for centre, first, last in compact_windows(tokens, np.array([0, 30]), 5, 2).T:
            windows_by_hash[tokens[centre]].append((text_id, range(first, last + 1)))
    for occurrences in windows_by_hash.values():
        source_id = occurrences[0][0]
        source_starts = [
            start
            for text_id, starts in occurrences
            if text_id == source_id
            for start in starts
        ]
        for text_id, starts in occurrences:
            expected[text_id, source_id][0].extend(starts)
            expected[text_id, source_id][1].extend(source_starts)

    def unpack_passage_starts(packed):
        bounds = np.frombuffer(packed, np.int64).reshape(-1, 2)
        return sorted(
            start for first, last in bounds for start in range(first, last + 1)
        )

    actual = find_first_occurrences(make_tokens_df(spark, TEXTS), 5, 2).collect()
    assert_same_rows(
        [
            (row.asking, row.id, unpack_passage_starts(row.windows), row.low, row.high)
            for row in actual
        ],
        [
            (
                query_id,
                source_id,
                sorted(starts),
                min(source_starts),
                max(source_starts) + 5,
            )
            for (query_id, source_id), (starts, source_starts) in expected.items()
            if query_id != source_id
        ],
    )


def test_reports_corpus_frequency_only_for_tokens_seen_in_earlier_documents(spark):
    def to_frequency_table(block, frequencies):
        offsets = from_binary(block["tokens"], np.uint64)[1]
        return pa.table(
            {
                "part": block["id"],
                "uses": pa.ListArray.from_arrays(offsets, frequencies),
            }
        )

    segments = [(doc_id, text_id, tokens[5:20]) for doc_id, text_id, tokens in TEXTS]
    schema = StructType.fromDDL("part long, uses array<long>")
    actual_df = map_with_token_frequencies(
        make_tokens_df(spark, segments),
        make_tokens_df(spark, TEXTS),
        to_frequency_table,
        schema,
    )

    frequencies = Counter(token for *_, tokens in TEXTS for token in tokens)
    first_doc_ids = {
        token: doc_id for doc_id, _, tokens in sorted(TEXTS)[::-1] for token in tokens
    }
    expected = [
        (n, [frequencies[t] * (first_doc_ids[t] < doc_id) for t in tokens])
        for doc_id, n, tokens in segments
    ]
    assert_same_rows(actual_df.drop("id"), expected)
