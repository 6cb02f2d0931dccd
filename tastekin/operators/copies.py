"""Find all positive neighbours, deduplicating users with identical ratings (e.g. cloned accounts).

Users in a duplicate group are perfectly correlated and share the same correlation with any other
user. Only two *representatives* per group are therefore compared: the leader (smallest id) and
the last member (largest id), which represents every member except the leader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import SMALLEST_POSITIVE
from tastekin.operators.joins import join_lookup, expand
from tastekin.operators.measures import PEARSON
from tastekin.operators.pairs import fingerprint, filter_by_ids, to_vector_entries
from tastekin.operators.similarity import similar_pairs, similar_to_targets
from tastekin.sources.scratch import stage


def find_duplicate_users(ratings: DataFrame) -> DataFrame:
    """Group users with identical ratings.

    Returns each user ``id`` with its group's smallest id (``leader``), largest id (``last``) and
    size (``copies``).
    """
    fingerprints = to_vector_entries(ratings, "user").groupBy("id").agg(fingerprint())
    groups = fingerprints.groupBy("fingerprint").agg(
        F.expr("min(id) AS leader"),
        F.expr("max(id) AS last"),
        F.expr("count(*) AS copies"),
    )
    return join_lookup(fingerprints, groups, "fingerprint").drop("fingerprint")


def correlate_representatives(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Return exact positive correlations between representatives as ``id < other_id, sim``."""
    pairs = similar_pairs(
        _filter_to_representatives(ratings, members), "user", PEARSON, SMALLEST_POSITIVE
    )
    return pairs.select("id", "other_id", "sim")


def add_neighbour_weights(links: DataFrame, members: DataFrame) -> DataFrame:
    """Weight directed ``links`` between representatives, treating the source as a group leader.

    Returns ``id, other_id, sim, voices``, where ``voices`` is the number of users the neighbour
    represents and ``sim`` is the sum of their correlations.
    """
    weights = members.filter("id = last AND copies > 2").selectExpr(
        "id other_id", "copies - 1 n"
    )
    return links.join(weights, "other_id", "left").selectExpr(
        "id", "other_id", "sim * coalesce(n, 1L) AS sim", "coalesce(n, 1L) AS voices"
    )


def find_leader_links(
    ratings: DataFrame, members: DataFrame, asking: DataFrame
) -> DataFrame:
    """Return :func:`add_neighbour_weights` rows for only the leaders of the users in ``asking``."""
    leaders = asking.select("leader").distinct()
    links = similar_to_targets(
        _filter_to_representatives(ratings, members), "user", PEARSON, targets=leaders
    )
    return add_neighbour_weights(links, members)


def expand_to_members(
    df: DataFrame, asking: DataFrame, owner_col: str, entry_col: str
) -> DataFrame:
    """Replicate each leader's rows to its group members in ``asking``.

    ``df`` has one row per ``owner_col`` (the leader's id) and ``entry_col``.
    """
    member_leaders = asking.selectExpr(f"id AS {owner_col}", "leader")
    expanded = expand(
        df.withColumnRenamed(owner_col, "leader"),
        member_leaders,
        ["leader", entry_col],
        ["leader"],
    )
    return expanded.select(df.columns)


def find_positive_neighbours(
    ratings: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Return :func:`add_neighbour_weights` rows for ``targets``, filtering before pairing."""
    members = stage(find_duplicate_users(ratings))
    target_members = filter_by_ids(members, targets)
    return expand_to_members(
        find_leader_links(ratings, members, target_members),
        target_members,
        "id",
        "other_id",
    )


def _filter_to_representatives(ratings: DataFrame, members: DataFrame) -> DataFrame:
    non_representatives = members.filter("id != leader AND id != last").selectExpr(
        "id AS user_id"
    )
    return ratings.join(non_representatives, "user_id", "left_anti")
