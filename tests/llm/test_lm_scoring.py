import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastekin.llm import lm_scoring
from tastekin.llm.lm_scoring import fit_weights, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_clashing_columns,
    split_words,
)
from tests.support import make_df


def chain(num_words, seed):
    """Generate synthetic text in which each word is usually determined by the previous two."""
    rng, word_ids = random.Random(seed), [0, seed % 7]
    for _ in range(num_words):
        is_deterministic = rng.random() < 0.8
        word_ids.append(
            (3 * word_ids[-2] + word_ids[-1] + 1) % 23
            if is_deterministic
            else rng.randrange(23)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def iter_ngram_events(text, order):
    tokens = [*split_words(text), None]
    for pos, token in enumerate(tokens):
        history = (*[0] * order, *tokens[max(pos - order, 0) : pos])
        yield [(history[len(history) - n :], token) for n in range(order)]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_implementation(spark, monkeypatch, order):
    weights = np.random.default_rng(0).uniform(0.1, 0.9, (order, 64)) * (
        np.arange(64) > 0
    )
    monkeypatch.setattr(lm_scoring, "fit_weights", lambda *_: weights)
    texts = [
        *EDGE_CASE_TEXTS,
        *(chain(60, seed) for seed in range(30)),
        chain(20_000, 0),
        "w1 unseen w2",
    ]
    is_held_out = F.col("doc_id") % 4 == 2
    scored = collect_by_doc_id(
        score_documents(documents(spark, texts), is_held_out, order)
    )

    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4 != 2]
    ngram_counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngram_events(text, order)
        for ngram in ngrams
    )
    context_counts = Counter(history for history, _ in ngram_counts.elements())
    total_tokens = context_counts[()]
    vocab_size = sum(not history for history, _ in ngram_counts)
    for doc_id, text in enumerate(texts):
        num_in_vocab = base_score = score = 0
        for ngrams in iter_ngram_events(text, order):
            probability = 1 / (vocab_size + 1)
            for ngram, bucket_weights in zip(ngrams, weights):
                context_count = context_counts[ngram[0]]
                weight = bucket_weights[context_count.bit_length()]
                probability += weight * (
                    ngram_counts[ngram] / max(context_count, 1) - probability
                )
            num_in_vocab += ngram_counts[ngrams[0]] > 0
            base_score += math.log10(
                (ngram_counts[ngrams[0]] + 0.1)
                / (total_tokens + 0.1 * (vocab_size + 1))
            )
            score += math.log10(probability)
        expected = (
            doc_id,
            doc_id % 4 == 2,
            len(split_words(text)) + 1,
            num_in_vocab,
            total_tokens,
            base_score,
            score,
        )
        assert scored[doc_id][:7] == pytest.approx(expected)


def test_weights_maximise_held_out_likelihood(spark):
    rows = [
        (3, 0.5, 7000),
        (3, 0.0, 3000),
        (5, 0.9, 500),
        (5, 0.001, 9500),
        (0, 0.0, 100),
    ]
    events_df = make_df(spark, rows, "bucket_1 int, estimate_1 double, count bigint")
    [weights] = fit_weights(events_df, order=1, uniform=0.01, tolerance=1e-6)
    grid = np.linspace(0.001, 0.999, 999)
    for bucket in (3, 5):
        bucket_events = [
            (estimate, count) for b, estimate, count in rows if b == bucket
        ]
        log_likelihood = sum(
            count * np.log(grid * p + (1 - grid) * 0.01) for p, count in bucket_events
        )
        assert weights[bucket] == pytest.approx(
            grid[log_likelihood.argmax()], abs=0.002
        )
    assert weights[0] == 0


def test_model_learns_word_order_without_training_on_held_out_rows(spark):
    train_texts = [chain(200, seed) for seed in range(150)]
    fluent_text = chain(400, 1000)
    shuffled_text = " ".join(random.Random(0).sample(fluent_text.split(), 402))
    is_held_out = F.col("doc_id") >= 150
    scored = collect_by_doc_id(
        score_documents(
            documents(spark, [*train_texts, fluent_text, shuffled_text]), is_held_out
        )
    )
    assert scored[150].base_score == pytest.approx(scored[151].base_score)
    assert scored[150].perplexity < 4.5 and scored[151].perplexity > 23
    rescored = collect_by_doc_id(
        score_documents(
            documents(spark, [*train_texts, *[fluent_text] * 9], 1), is_held_out
        )
    )
    assert rescored[150].score == pytest.approx(scored[150].score)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = documents(spark, [(None, "a b"), (1, "a"), (1, "a"), (2, None)])
    docs_df = with_clashing_columns(docs_df, "score", "held_out", "training", "deleted")
    rows = score_documents(docs_df, F.col("doc_id") == 2, order=2).collect()
    row_counts = Counter(
        (row.doc_id, row.held_out, row.n_tokens, row.train_tokens) for row in rows
    )
    assert row_counts == {
        (None, False, 3, 7): 1,
        (1, False, 2, 7): 2,
        (2, True, 1, 7): 1,
    }
    assert {
        row.score for row in score_documents(docs_df, F.lit(True), order=1).collect()
    } == {0}
    assert score_documents(documents(spark, []), order=1).collect() == []
