"""Distributed aggregation of weights by hashed key, returning to each sender its keys' totals.

A sender deduplicates its keys and emits one array per bucket (a hash range). Totals are returned
in the same order, so replies do not need to include the keys.

The numbers of senders and buckets both grow with the corpus, so an all-to-all shuffle would shrink
the arrays to single keys. With many buckets, tree aggregation is used instead: a relay merges the
requests from a group of senders for one coarse bucket, then acts as a sender to the finer buckets
within it. This keeps arrays large and limits skew, because a relay or bucket receives even a hot
key at most once per sender.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tastekin.llm.arrays import (
    PACKED_COUNTS_SCHEMA,
    factorise,
    from_binary,
    lengths_to_offsets,
    pack_counts,
    to_binary,
    unpack_counts,
)
from tastekin.llm.staging import stage, stage_with_metrics
from tastekin.session import default_parallelism, shuffle_tasks
from tastekin.sources.scratch import discard

# Maximum number of arrays per sender. With a million keys, each array still holds over a hundred.
_MAX_FAN_OUT = 8192
# Up to this many groups get a dedicated task, even if the session has fewer shuffle partitions.
_OWN_TASKS = 8192

#: Computes totals from each key's index among the distinct keys, the distinct key count and the
#: weights. Must be associative and commutative, as it is reapplied to partial results in any order.
Combiner = Callable[..., Sequence[np.ndarray]]


@dataclass(frozen=True)
class Totals:
    #: Rows of ``sender, bucket, totals``, read with :func:`look_up`.
    replies: DataFrame
    #: The sum over all keys, and the number of keys with a total above 0.
    overall: int
    distinct: int


def summed(places: np.ndarray, keys: int, *weights: np.ndarray) -> list[np.ndarray]:
    """Return the sum of each weight by key."""
    return [np.bincount(places, values, keys).astype(np.int64) for values in weights]


def lowest(places: np.ndarray, keys: int, *weights: np.ndarray) -> list[np.ndarray]:
    """Return the minimum of each weight by key."""
    totals = [np.full(keys, np.iinfo(np.int64).max) for _ in weights]
    for minimums, values in zip(totals, weights):
        np.minimum.at(minimums, places, values)
    return totals


class KeySums:
    """Aggregates one weight per entry in ``names`` by key, across ``senders`` numbered from 0.

    Each task processes up to ``turns`` buckets sequentially.
    """

    def __init__(
        self,
        names: Sequence[str],
        senders: int,
        buckets: int,
        combine: Combiner = summed,
        turns: int = 1,
    ) -> None:
        self._names = names
        self._senders = senders
        self._combine = combine
        self._turns = turns
        self._levels = next(
            levels for levels in count(1) if _MAX_FAN_OUT**levels >= buckets
        )
        self._fan_out = math.ceil(buckets ** (1 / self._levels))
        weight_fields = ", ".join(f"{name} {PACKED_COUNTS_SCHEMA}" for name in names)
        self._reply_schema = f"sender int, bucket int, {weight_fields}"
        self.request_schema = f"{self._reply_schema}, keys binary"

    def requester(self) -> Callable[..., pa.RecordBatch]:
        """Return a task function that builds request rows from a sender id, keys and weights."""
        return partial(_build_requests, self._names, self._combine, self._fan_out)

    def answer(self, requests: DataFrame) -> tuple[DataFrame, list[Totals]]:
        """Aggregate all senders' requests and return the staged replies and the totals per name."""
        names = self._names
        combine = self._combine
        requests_by_level = {}
        for level in range(1, self._levels):
            requests_by_level[level] = stage(requests)
            requests = self._pass_on(requests_by_level[level], level)

        metric_columns = [
            f"{name}_{metric}" for name in names for metric in ("overall", "distinct")
        ]
        schema = ", ".join(
            [self._reply_schema, *(f"{column} long" for column in metric_columns)]
        )
        by_bucket = group_round_robin(
            requests, "bucket", self._fan_out**self._levels, self._turns
        )
        replies = by_bucket.applyInArrow(
            lambda group: _build_replies(names, combine, group), schema
        )
        # Summing other aggregates, such as minimum ids, is meaningless and may overflow.
        sum_fn = "sum" if combine is summed else "try_sum"
        replies, metrics = stage_with_metrics(
            replies, **{c: f"coalesce({sum_fn}({c}), 0L)" for c in metric_columns}
        )

        for level, level_requests in reversed(requests_by_level.items()):
            relay_replies, replies = replies, stage(
                self._hand_back(level_requests, replies, level)
            )
            discard(level_requests, relay_replies)
        return replies, [
            Totals(
                replies.selectExpr("sender", "bucket", f"{name} AS totals"),
                metrics[f"{name}_overall"],
                metrics[f"{name}_distinct"],
            )
            for name in names
        ]

    def _pass_on(self, requests: DataFrame, level: int) -> DataFrame:
        names, fan_out = self._names, self._fan_out
        build_requests = partial(
            _build_requests, names, self._combine, fan_out ** (level + 1)
        )

        def merge_requests(relay_requests: pa.Table) -> pa.Table:
            sender_group = relay_requests["sender"][0].as_py() // fan_out
            keys = from_binary(relay_requests["keys"], np.uint64)[0]
            weights = (unpack_counts(relay_requests[name]) for name in names)
            return pa.table(build_requests(sender_group, keys, *weights))

        by_relay = self._by_relay(requests, level, f"sender DIV {fan_out}", "bucket")
        return by_relay.applyInArrow(merge_requests, self.request_schema)

    def _hand_back(
        self, requests: DataFrame, replies: DataFrame, level: int
    ) -> DataFrame:
        names, fan_out = self._names, self._fan_out

        def scatter_replies(
            relay_requests: pa.Table, relay_replies: pa.Table
        ) -> pa.Table:
            keys, offsets = from_binary(relay_requests["keys"], np.uint64)
            totals = {
                name: pack_counts(look_up(relay_replies, keys, name), offsets)
                for name in names
            }
            return pa.table(
                {
                    "sender": relay_requests["sender"],
                    "bucket": relay_requests["bucket"],
                    **totals,
                }
            )

        grouped_requests = self._by_relay(
            requests, level, f"sender DIV {fan_out}", "bucket"
        )
        grouped_replies = self._by_relay(
            replies, level, "sender", f"bucket DIV {fan_out}"
        )
        return grouped_requests.cogroup(grouped_replies).applyInArrow(
            scatter_replies, self._reply_schema
        )

    def _by_relay(
        self, df: DataFrame, level: int, sender_group: str, bucket: str
    ) -> GroupedData:
        num_buckets = self._fan_out**level
        with_relay_id = df.selectExpr(
            "*", f"int(({sender_group}) * {num_buckets} + {bucket}) AS relay"
        )
        return group_round_robin(
            with_relay_id, "relay", math.ceil(self._senders / num_buckets) * num_buckets
        )


def look_up(replies: pa.Table, keys: np.ndarray, column: str = "totals") -> np.ndarray:
    """Return each key's total, given all of a sender's ``replies`` and the exact ``keys`` sent."""
    return look_up_all(replies, keys, column)[0]


def look_up_all(replies: pa.Table, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
    """Like :func:`look_up`, for several columns at once."""
    sorted_replies = replies.sort_by("bucket")
    codes = factorise(keys)[0]
    return [unpack_counts(sorted_replies[column]).take(codes) for column in columns]


def group_round_robin(
    df: DataFrame, number: str, num_groups: int, turns: int = 1
) -> GroupedData:
    """Group by the id column ``number``, assigning groups to partitions round-robin.

    This balances equal-sized groups better than hash partitioning. Up to ``turns`` groups share a
    task to amortise its startup cost, as long as that leaves no core idle.
    """
    parallelism = default_parallelism(df.sparkSession)
    num_waves = math.ceil(num_groups / (turns * parallelism))
    num_partitions = min(
        num_groups,
        num_waves * parallelism,
        max(shuffle_tasks(df.sparkSession), _OWN_TASKS),
    )
    return df.repartitionById(num_partitions, number).groupBy(number)


def _build_requests(
    names: Sequence[str],
    combine: Combiner,
    buckets: int,
    sender: int,
    keys: np.ndarray,
    *weights: np.ndarray,
) -> pa.RecordBatch:
    codes, distinct_keys = factorise(keys)
    # Buckets are hash ranges, so the sorted keys are already in bucket order.
    bucket_sizes = np.bincount(((distinct_keys >> 32) * buckets >> 32).view(np.int64))
    nonempty_buckets = np.flatnonzero(bucket_sizes).astype(np.int32)
    offsets = lengths_to_offsets(bucket_sizes[nonempty_buckets])
    columns = {
        "sender": np.full_like(nonempty_buckets, sender),
        "bucket": nonempty_buckets,
    }
    for name, totals in zip(
        names, combine(codes, len(distinct_keys), *weights), strict=True
    ):
        columns[name] = pack_counts(totals, offsets)
    return pa.record_batch(columns | {"keys": to_binary(distinct_keys, offsets)})


def _build_replies(
    names: Sequence[str], combine: Combiner, requests: pa.Table
) -> pa.Table:
    keys, offsets = from_binary(requests["keys"], np.uint64)
    (codes, distinct_keys), is_first_row = (
        factorise(keys),
        np.arange(len(requests)) == 0,
    )
    replies = {"sender": requests["sender"], "bucket": requests["bucket"]}
    weights = (unpack_counts(requests[name]) for name in names)
    for name, totals in zip(names, combine(codes, len(distinct_keys), *weights)):
        replies[name] = pack_counts(totals.take(codes), offsets)
        replies[f"{name}_overall"] = is_first_row * totals.sum()
        replies[f"{name}_distinct"] = is_first_row * np.count_nonzero(totals)
    return pa.table(replies)
