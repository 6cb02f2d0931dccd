"""Streaming jobs over the store's action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.operators.actions import (
    OWNING_ACTIONS,
    action_weight,
    device_scores,
    identified,
    is_calendar_day,
)
from tastekin.operators.joins import join_lookup
from tastekin.operators.measures import COOCCURRENCE
from tastekin.operators.pairs import add_other_prefix, join_shared_entries
from tastekin.operators.ranking import top_k
from tastekin.sources.scratch import stage
from tastekin.sources.workspace import InputLocations, Workspace
from tastekin.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    MicroBatch,
    read_input_stream,
    process_available_batches,
)

# Minimum number of common owners for two products to count as co-occurring.
MIN_COMMON_OWNERS = 2

_PAIR = ["id", "other_id"]
_IN_ORDER = ["least(id, other_id) AS id", "greatest(id, other_id) AS other_id"]


def stream_implicit_scores(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update the implicit score per device and product in ``live_scores`` as actions arrive."""
    workspace = Workspace(spark, data, out)
    updates = device_scores(
        identified(read_input_stream(workspace, "action_log", batches))
    )
    scores_table = workspace.table("live_scores", updates.schema)

    def process_batch(batch: MicroBatch) -> None:
        batch.upsert(scores_table, batch.rows, ["imei", "product_id"])

    process_available_batches(workspace, "live_scores", updates, process_batch)
    return scores_table.read()


def stream_daily_top_products(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    length: int = 10,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each day's top products by score in ``daily_top``, re-ranking days with late data.

    Actions without a valid calendar date are quarantined in ``undated_actions``.
    """
    workspace = Workspace(spark, data, out)
    actions = identified(read_input_stream(workspace, "action_log", batches))
    valid_actions = actions.filter(is_calendar_day("date"))
    key = ["date", "product_id"]
    weights = valid_actions.select(*key, action_weight().alias("weight"))
    distinct_devices = valid_actions.select(*key, "imei").dropDuplicates()
    updates = (
        weights.unionByName(distinct_devices, allowMissingColumns=True)
        .groupBy(*key)
        .agg(F.sum("weight").alias("score"), F.count("imei").alias("devices"))
    )
    totals_table = workspace.table("daily_totals")
    top_table = workspace.table(
        "daily_top",
        "date int, product_id string, rank int, score bigint, devices bigint",
    )
    quarantine_table = workspace.table("undated_actions")

    def update_rankings(batch: MicroBatch) -> None:
        batch.upsert(totals_table, batch.rows, key)
        affected_totals = batch.touched(totals_table.read(), batch.rows, ["date"])
        top_products = top_k(
            affected_totals, ["date"], [F.desc("score"), "product_id"], length
        )
        batch.upsert(
            top_table, top_products.select(*key, "rank", "score", "devices"), ["date"]
        )

    def quarantine_batch(batch: MicroBatch) -> None:
        batch.append(quarantine_table, batch.rows)

    workspace.side_by_side(
        lambda: process_available_batches(
            workspace, "daily_top", updates, update_rankings
        ),
        lambda: process_available_batches(
            workspace,
            "undated",
            actions.filter(~is_calendar_day("date")),
            quarantine_batch,
        ),
    )
    return top_table.read()


def stream_product_cooccurrence(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update product co-occurrence as devices download, apply or buy products.

    Maintains ``ownerships``, ``owner_counts`` and ``pair_counts``. Similarity is computed on read,
    because storing it would mean rewriting all of a product's pairs for each new owner.
    """
    workspace = Workspace(spark, data, out)
    actions = identified(read_input_stream(workspace, "action_log", batches))
    ownership_actions = actions.filter(F.col("action").isin(*OWNING_ACTIONS))
    new_ownerships = ownership_actions.selectExpr(
        "product_id AS id", "imei AS key"
    ).dropDuplicates()
    ownerships_table = workspace.table("ownerships", new_ownerships.schema)
    owner_counts_table = workspace.table("owner_counts", "id string, size bigint")
    pair_counts_table = workspace.table(
        "pair_counts", "id string, other_id string, shared bigint"
    )

    def update_owner_counts(batch: MicroBatch) -> None:
        deltas = batch.rows.groupBy("id").agg(F.count("*").alias("size"))
        batch.upsert(
            owner_counts_table,
            batch.add_counts(owner_counts_table, deltas, ["id"]),
            ["id"],
        )
        batch.append(ownerships_table, batch.rows.sortWithinPartitions("key"))

    def update_pair_counts(batch: MicroBatch) -> None:
        existing = batch.touched(batch.before(ownerships_table), batch.rows, ["key"])
        batch.upsert(
            pair_counts_table,
            batch.add_counts(
                pair_counts_table, _cooccurrence_deltas(batch.rows, existing), _PAIR
            ),
            _PAIR,
        )

    def process_batch(batch: MicroBatch) -> None:
        workspace.side_by_side(
            lambda: update_owner_counts(batch), lambda: update_pair_counts(batch)
        )

    process_available_batches(workspace, "cooccurrence", new_ownerships, process_batch)
    frequent_pairs = pair_counts_table.read().filter(f"shared >= {MIN_COMMON_OWNERS}")
    owner_counts = owner_counts_table.read()
    return join_lookup(
        join_lookup(frequent_pairs, owner_counts, "id"),
        add_other_prefix(owner_counts),
        "other_id",
    ).selectExpr(
        "id AS product_id", "other_id", "shared", f"{COOCCURRENCE.formula} AS sim"
    )


def _cooccurrence_deltas(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Count the common owners each pair gains from adding ``new`` to ``existing`` ownerships."""
    ownerships = new.selectExpr("*", "true is_new").unionByName(
        existing.selectExpr("*", "false is_new")
    )
    return join_shared_entries(
        new,
        stage(ownerships),
        lambda joined: joined.filter("id < other_id OR NOT other_is_new")
        .groupBy(*_PAIR)
        .count(),
    ).selectExpr(*_IN_ORDER, "count AS shared")
