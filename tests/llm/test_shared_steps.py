from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastekin.llm import key_sums
from tastekin.llm.arrays import (
    factorise,
    lengths_to_offsets,
    pack_counts,
    get_row_indices,
    unpack_counts,
)
from tastekin.llm.blocks import BLOCK_BYTES_CONF_KEY, BlockedCorpus
from tastekin.llm.words import is_first_in_row
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, split_words
from tests.support import assert_same_rows, settings


@given(
    st.lists(
        st.tuples(st.integers(0, 20) | st.integers(0, 2**64 - 1), st.integers(0, 3))
    )
)
def test_distinguishes_hashes_differing_only_in_low_bits(entries):
    hashes, row_indices = np.array(entries, np.uint64).reshape(-1, 2).T
    codes, uniques = factorise(hashes)
    assert uniques.tolist() == sorted(set(hashes.tolist()))
    assert uniques[codes].tolist() == hashes.tolist()
    is_first = [entry not in entries[:i] for i, entry in enumerate(entries)]
    assert is_first_in_row(hashes, row_indices).tolist() == is_first


@given(st.lists(st.lists(st.integers(250, 260) | st.integers(0, 2**62)), min_size=1))
def test_packed_counts_of_any_size_round_trip_after_reordering(rows):
    counts = np.array([count for row in rows for count in row], np.int64)
    packed = pack_counts(counts, lengths_to_offsets([len(row) for row in rows]))
    assert unpack_counts(packed[::-1]).tolist() == [
        count for row in rows[::-1] for count in row
    ]


@pytest.mark.parametrize(
    "batch_rows, fan_out, own_tasks",
    [(2, 8192, 8192), (1000, 8192, 8192), (1000, 4, 8192), (1000, 3, 1)],
    ids=[
        "joined batches",
        "cut batches",
        "one level of relays",
        "two levels in shared tasks",
    ],
)
def test_aggregates_word_counts_across_blocks_and_buckets(
    spark, monkeypatch, batch_rows, fan_out, own_tasks
):
    monkeypatch.setattr(key_sums, "_MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(key_sums, "_OWN_TASKS", own_tasks)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(40, seed, vocabulary=60)) for seed in range(30)),
    ]
    conf = {
        BLOCK_BYTES_CONF_KEY: 1000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, conf):
        corpus = BlockedCorpus(documents(spark, texts).select("doc_id", "text"))

    def emit_word_counts(block):
        return block.words, np.ones(len(block.words)), np.full(len(block.words), 100)

    def look_up_word_totals(block, *lookups):
        doc_ids = block.documents.field("doc_id").take(get_row_indices(block.offsets))
        totals = (lookup(block.words) for lookup in lookups)
        return pa.table([doc_ids, *totals], ["doc_id", "uses", "cents"])

    frequencies, scaled_frequencies = corpus.count(emit_word_counts, "uses", "cents")
    actual_df = corpus.map(
        look_up_word_totals,
        "doc_id long, uses long, cents long",
        frequencies,
        scaled_frequencies,
    )
    words = [(n, word) for n, text in enumerate(texts) for word in split_words(text)]
    counts = Counter(word for _, word in words)
    assert_same_rows(
        actual_df, [(n, counts[word], 100 * counts[word]) for n, word in words]
    )
    assert (frequencies.overall, frequencies.distinct) == (counts.total(), len(counts))


@pytest.mark.parametrize("blocks", [1, 8192, 8193, 12_500_000])
def test_requests_batch_many_keys_regardless_of_corpus_size(blocks):
    keys = np.random.default_rng(0).integers(0, 2**64, 1_000_000, np.uint64)
    sums = key_sums.KeySums(["uses"], senders=blocks, buckets=blocks)
    assert len(keys) / len(sums.requester()(0, keys, np.ones(len(keys)))) > 100
