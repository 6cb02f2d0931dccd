"""Scores texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

``P_n = w * count / context + (1 - w) * P_(n-1)``, down to a uniform ``P_0`` over the vocabulary and
one unknown token. The weight ``w`` depends on the order and on the context frequency, bucketed by
powers of two. To fit the weights, a subset of the training texts (the deleted split) is excluded
from the counts, and expectation-maximisation maximises its likelihood under the remaining counts.
The final model uses counts from all training texts, without pruning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.llm.arrays import get_row_indices
from tastekin.llm.blocks import Block, BlockedCorpus, Lookup
from tastekin.llm.key_sums import Totals
from tastekin.llm.staging import stage
from tastekin.llm.words import trailing_ngrams
from tastekin.sources.scratch import discard

_END = np.uint64(2)
_BUCKETS = 64
_BASE_SMOOTHING = 0.1


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    deleted_one_in: int = 10,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    Tokens are a text's words plus an end token, so a null or empty text has one token. Returns
    ``doc_id, held_out, n_tokens``; ``n_known``, the tokens seen in training; ``train_tokens``;
    ``base_score``, the log10 probability under add-0.1 unigrams; and the model's own log10
    probability ``score`` and ``perplexity``.

    One in ``deleted_one_in`` training texts is used to tune the weights. The split is by content
    hash, so duplicates cannot leak across it. Rows are counted and scored independently, regardless
    of id; a null ``held_out`` is treated as false. Without training rows all scores are 0.
    """
    if order < 1 or deleted_one_in < 2:
        raise ValueError("the order must be at least 1, and deleted_one_in at least 2")
    held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    in_deleted_split = F.pmod(F.xxhash64("text"), F.lit(deleted_one_in)) == 0
    corpus = BlockedCorpus(
        docs.select(
            F.col("doc_id").cast("long"),
            (~held_out).alias("training"),
            (~held_out & in_deleted_split).alias("deleted"),
            "text",
        )
    )
    orders = range(1, order + 1)
    # The highest order needs the most space, so count it before any other totals are stored.
    totals_by_order = [
        corpus.count(partial(_count_ngrams, n), "training", "kept")
        for n in reversed(orders)
    ]
    training_totals, retained_totals = zip(*reversed(totals_by_order))

    event_schema = ", ".join(f"bucket_{n} int, estimate_{n} double" for n in orders)
    events = corpus.map(
        partial(_collect_deleted_events, retained_totals[0].overall),
        event_schema,
        *retained_totals,
    )
    events = stage(events.groupBy(*events.columns).count())
    weights = fit_weights(events, order, _uniform_probability(retained_totals[0]))
    discard(events)

    unigrams = training_totals[0]
    scores = corpus.map(
        partial(_scores, weights, unigrams.overall, _uniform_probability(unigrams)),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
        *training_totals,
    )
    return scores.withColumn("perplexity", F.expr("pow(10D, -score / n_tokens)"))


def fit_weights(
    events: DataFrame, order: int, uniform: float, tolerance: float = 1e-3
) -> np.ndarray:
    """Fit the interpolation weights, by order and bucket, that maximise held-out likelihood.

    ``events`` has ``bucket_n, estimate_n`` for each order and the ``count`` of matching tokens.
    Each EM iteration is one aggregation to at most 64 rows per order. Stops when the per-token
    log-likelihood improves by less than ``tolerance``. Bucket 0 (unseen context) always has
    weight 0.
    """
    weights = np.full((order, _BUCKETS), 0.5)
    weights[:, 0] = 0
    log_likelihood = -np.inf
    while stats := _compute_expected_counts(events, weights, uniform).collect():
        for row in stats:
            # A pseudocount of 0.5 per outcome keeps the weights of rare buckets away from 0 and 1.
            weights[row.n - 1, row.bucket] = row.bucket and (row.chosen + 0.5) / (
                row.reached + 1
            )
        prev_log_likelihood = log_likelihood
        log_likelihood = sum(row.likelihood for row in stats) / sum(
            row.tokens for row in stats
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    return weights


def _compute_expected_counts(
    events: DataFrame, weights: np.ndarray, uniform: float
) -> DataFrame:
    """Compute, per bucket, the expected token counts reaching and generated by each order."""
    orders = range(1, len(weights) + 1)
    interpolated = events.withColumn("p_0", F.lit(uniform))
    for n in orders:
        interpolated = interpolated.withColumn(
            f"w_{n}", F.lit(weights[n - 1])[F.col(f"bucket_{n}")]
        )
        interpolated = interpolated.selectExpr(
            "*", f"w_{n} * estimate_{n} + (1 - w_{n}) * p_{n - 1} AS p_{n}"
        )

    def build_stack_row(n: int) -> str:
        scale_sql = " * ".join(
            [f"count / p_{orders[-1]}", *(f"(1 - w_{m})" for m in orders[n:])]
        )
        return (
            f"{n}, bucket_{n}, {scale_sql} * p_{n}, {scale_sql} * w_{n} * estimate_{n}"
        )

    by_order = interpolated.selectExpr(
        f"stack({len(orders)}, {', '.join(map(build_stack_row, orders))}) AS (n, bucket, reached, chosen)",
        f"count * ln(p_{orders[-1]}) AS likelihood",
        "count AS tokens",
    )
    return by_order.groupBy("n", "bucket").agg(
        *(F.sum(c).alias(c) for c in by_order.columns[2:])
    )


def _uniform_probability(unigrams: Totals) -> float:
    return 1 / (unigrams.distinct + 1)


def _append_end_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.insert(block.words, block.offsets[1:], _END)
    return tokens, block.offsets + np.arange(len(block.offsets))


def _repeat_flag_per_token(block: Block, flag_column: str) -> np.ndarray:
    flags = block.documents.field(flag_column).to_numpy(zero_copy_only=False)
    return np.repeat(flags, np.diff(block.offsets) + 1)


def _count_ngrams(n: int, block: Block) -> tuple[np.ndarray, ...]:
    is_training = _repeat_flag_per_token(block, "training")
    return (
        trailing_ngrams(*_append_end_tokens(block), n),
        is_training,
        is_training & ~_repeat_flag_per_token(block, "deleted"),
    )


def _estimate_ngram_probabilities(
    block: Block, lookups: Sequence[Lookup], all_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each token's n-gram count, context bucket and maximum-likelihood estimate, per order.

    The context is the (n-1)-gram ending at the previous token. At the start of a text, the context
    count equals the end token count.
    """
    tokens, offsets = _append_end_tokens(block)
    context_counts = np.full(len(tokens), all_tokens)
    for n, lookup in enumerate(lookups, 1):
        counts = lookup(trailing_ngrams(tokens, offsets, n))
        yield counts, np.frexp(context_counts)[1], counts / np.maximum(
            context_counts, 1
        )
        if n == 1:
            num_texts = counts[-1]
        context_counts = np.roll(counts, 1)
        context_counts[offsets[:-1]] = num_texts


def _collect_deleted_events(
    all_tokens: int, block: Block, *lookups: Lookup
) -> pa.Table:
    in_deleted_split = _repeat_flag_per_token(block, "deleted")
    columns = {}
    for n, (_, bucket, estimate) in enumerate(
        _estimate_ngram_probabilities(block, lookups, all_tokens), 1
    ):
        columns |= {
            f"bucket_{n}": bucket[in_deleted_split],
            f"estimate_{n}": estimate[in_deleted_split],
        }
    return pa.table(columns)


def _scores(
    weights: np.ndarray, all_tokens: int, uniform: float, block: Block, *lookups: Lookup
) -> pa.Table:
    probability = uniform
    for n, (counts, bucket, estimate) in enumerate(
        _estimate_ngram_probabilities(block, lookups, all_tokens), 1
    ):
        weight = weights[n - 1][bucket]
        probability = weight * estimate + (1 - weight) * probability
        if n == 1:
            in_vocabulary = counts > 0
            base_probability = (counts + _BASE_SMOOTHING) / (
                all_tokens + _BASE_SMOOTHING / uniform
            )
    offsets = block.offsets + np.arange(len(block.offsets))
    doc_indices = get_row_indices(offsets)
    return pa.table(
        {
            "doc_id": block.documents.field("doc_id"),
            "held_out": ~block.documents.field("training").to_numpy(
                zero_copy_only=False
            ),
            "n_tokens": np.diff(offsets),
            "n_known": np.bincount(doc_indices, in_vocabulary).astype(np.int64),
            "train_tokens": np.full(len(block.documents), all_tokens),
            "base_score": np.bincount(doc_indices, np.log10(base_probability)),
            "score": np.bincount(doc_indices, np.log10(probability)),
        }
    )
