"""Tests for correctness and skew handling in the join and ranking operators."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tastekin.operators import joins
from tastekin.operators.joins import join_lookup, explode_range, expand, sized_join
from tastekin.operators.ranking import with_running_total, top_k
from tastekin.session import BROADCAST_LIMIT, GROUP_LIMIT
from tests.support import assert_same_rows, executed_plan, make_df, settings


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_LIMIT: 0}, {BROADCAST_LIMIT: 0, GROUP_LIMIT: 7}],
    ids=["broadcast", "packed", "tiled"],
)
def test_expand_matches_inner_join(spark, limits):
    rng = random.Random(1)
    keys = [None, *[0] * 8, *range(1, 20)]
    left = [(rng.choice([0, n]), rng.choice(keys)) for n in range(120)]
    right = [(rng.choice([*keys, 99]), n) for n in range(120)]

    with settings(spark, limits):
        input_dfs = make_df(spark, left, "row int, via int"), make_df(
            spark, right, "via int, col int"
        )
        joined_df = expand(*input_dfs, row=["row"], via=["via"]).select(
            "row", "via", "col"
        )
        expected = [
            (r, k, c)
            for r, k in left
            for right_key, c in right
            if k == right_key is not None
        ]
        assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("hot", ["via", "row"])
def test_expand_splits_skewed_key_or_row_across_partitions(spark, monkeypatch, hot):
    monkeypatch.setattr(joins, "_SMALL_TASK_ROWS", 2000)
    ids_df = spark.range(200)
    left_df = ids_df.selectExpr(
        *[f"{'0L' if n == hot else 'id'} AS {n}" for n in ("row", "via")]
    )
    if hot == "via":
        right_df = ids_df.selectExpr("0L AS via", "id AS col")
    else:
        right_df = spark.range(40_000).selectExpr("id % 200 AS via", "id AS col")

    with settings(spark, {BROADCAST_LIMIT: 0, GROUP_LIMIT: 10}):
        joined_df = expand(left_df, right_df, row=["row"], via=["via"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 5000


def test_join_lookup_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id", "IF(id % 50 = 0, id, 1) AS k"
    )
    with settings(spark, skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("k").count(), "k")
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("counted", [None, "key"])
def test_sized_join_splits_skewed_key_across_partitions(spark, how, counted):
    df = spark.range(9000).selectExpr(
        "id", "IF(id < 6000, 0, id % 50) AS key", "key % 2 AS odd"
    )
    lookup_df = spark.range(40).selectExpr(
        "id AS key", "id % 2 AS odd", "id + 100 AS value"
    )
    join_keys = ["key", "odd"]
    keys_df = counted and df.select(counted)
    sort_merge_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, {BROADCAST_LIMIT: 39, **sort_merge_conf}):
        joined_df = sized_join(df, lookup_df, 40, join_keys, ["id"], how, keys_df)
        rows_with_partition = joined_df.withColumn(
            "task", F.spark_partition_id()
        ).collect()
        assert "SortMergeJoin" in executed_plan(joined_df)
    assert_same_rows(
        [row[:-1] for row in rows_with_partition], df.join(lookup_df, join_keys, how)
    )
    assert len({row.task for row in rows_with_partition if row.key == 0}) > 1


def test_top_k_limits_groups_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr("id", "id % 2 AS k")
    top_df = top_k(df, ["k"], [F.desc("id")], 2)

    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "2, Partial" in executed_plan(top_df)
    with pytest.raises(ValueError, match="at least 1"):
        top_k(df, ["k"], ["id"], 0)


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    amounts = {"large": rng.choices(range(9), k=300), "small": [4, 0]}
    rows = [
        (group, n, value) for group in amounts for n, value in enumerate(amounts[group])
    ]
    rng.shuffle(rows)

    multi_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 7,
    }
    with settings(spark, multi_partition_conf):
        totals_df = with_running_total(
            make_df(spark, rows, "g string, n int, v int"), ["g"], ["n"], "v", "t"
        )
    expected = [
        (g, n, total) for g in amounts for n, total in enumerate(accumulate(amounts[g]))
    ]
    assert_same_rows(totals_df.drop("v"), expected)


def test_explode_range_crosses_block_boundaries(spark):
    df = make_df(spark, [(0,), (1,), (4,), (9,)], "times int")
    with settings(spark, {GROUP_LIMIT: 4}):
        row_counts = Counter(map(tuple, explode_range(df, "times", "n").collect()))
    assert row_counts == Counter(
        (times, n + 1) for times in (1, 4, 9) for n in range(times)
    )
