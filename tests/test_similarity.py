"""Tests for similarity measures, similar-pair search and nearest-neighbour search."""

import random
from collections import Counter
from itertools import permutations

import pytest

from tastekin.operators import bounds, joins, measures, pairs, similarity
from tastekin.operators.measures import COSINE, regularized_pearson
from tastekin.operators.pairs import SearchCriteria, sum_given_pairs, to_vector_entries
from tastekin.operators.similarity import (
    cosine_links_with_counts,
    nearest,
    nearest_per_measure,
    refresh_nearest,
    similar_pairs,
)
from tastekin.session import BROADCAST_LIMIT, GROUP_LIMIT, LOOKUP_COST
from tastekin.sources.scratch import stage
from tests import brute_force
from tests.critics import make_critics_df
from tests.support import RATINGS_SCHEMA, assert_same_rows, make_df, settings

STAR_RATINGS = [0.5, 1.0, 2.5, 10 / 3, 4.0, 5.0]
SIGNED_RATINGS = [-4.0, -1.0, 0.0, 0.0, 1.0, 1.0, 2.0, 9.0]

MEASURES = {
    measure.name: measure
    for measure in (
        measures.COSINE,
        measures.DIRECTED_COSINE,
        measures.IMPROVED_COSINE,
        measures.COOCCURRENCE,
        measures.JACCARD,
        measures.PEARSON,
        regularized_pearson(),
    )
}


@pytest.fixture
def crowded_path_only(spark, monkeypatch):
    """Lower the hot-key threshold to 12 raters and fail if a search uses the all-pairs join."""
    monkeypatch.setattr(
        similarity, "_pair_up", lambda *_: pytest.fail("paired up a crowd")
    )
    with settings(spark, {GROUP_LIMIT: 12, LOOKUP_COST: 0}):
        yield


def select_ranking_columns(df):
    return df.select("id", "other_id", "sim", "rank")


def test_measures_match_hand_computed_values(spark):
    # Toby's similarity to Lisa, Jack and Michael, computed by hand.
    expected = {
        "cosine": (0.712501, 0.805550, 0.683164),
        "pearson": (0.991241, 0.662849, -1.0),
        "regularized_pearson": (0.228748, 0.152965, -0.166667),
        "cooccurrence": (0.707107, 0.774597, 0.577350),
        "improved_cosine": (0.591719, 0.684938, 0.397375),
        "jaccard": (0.5, 0.6, 0.4),
    }
    neighbours = nearest_per_measure(
        make_critics_df(spark), "user", [MEASURES[name] for name in expected], k=6
    )
    sims = {
        (row.measure, row.other_id): row.sim
        for row in neighbours.filter("id = 'Toby'").collect()
    }
    for name, values in expected.items():
        actual = [sims[name, other] for other in ("Lisa", "Jack", "Michael")]
        assert actual == pytest.approx(values, abs=1e-6)


def test_item_similarity_matches_user_similarity_on_transposed_ratings(spark):
    rows = brute_force.make_skewed_ratings(0, STAR_RATINGS, users=40)
    actual = similar_pairs(make_df(spark, rows, RATINGS_SCHEMA), "item", COSINE)
    expected_pairs = brute_force.all_pairs(
        [(item, user, r) for user, item, r in rows], "cosine"
    )
    assert_same_rows(
        actual.select("id", "other_id", "sim"),
        [p for p in expected_pairs if p[0] < p[1]],
    )


def test_sum_given_pairs_handles_short_and_long_vectors(spark):
    rng = random.Random(0)
    rows = [
        (user, item, rng.choice(STAR_RATINGS))
        for user, size in enumerate([700, 1, 128, 129, 400, 3])
        for item in rng.sample(range(800), size)
    ]
    candidate_pairs = make_df(
        spark, list(permutations(range(6), 2)), "id long, other_id long"
    )
    criteria = SearchCriteria(measures.DIRECTED_COSINE)
    sums = sum_given_pairs(
        candidate_pairs,
        to_vector_entries(make_df(spark, rows, RATINGS_SCHEMA), "user"),
        criteria.measure,
    )

    expected = brute_force.all_pairs(rows, "directed_cosine")
    assert_same_rows(criteria.select(sums).select("id", "other_id", "sim"), expected)


def test_constant_vector_has_no_correlation_despite_rounding_error(spark):
    rows = [(1, item, 10 / 3) for item in range(7)] + [
        (2, item, item / 2) for item in range(7)
    ]
    rows += [(3, 0, 1.0), (3, 1, 2.0), (4, 6, 5.0)]
    actual = similar_pairs(
        make_df(spark, rows, RATINGS_SCHEMA), "user", regularized_pearson(2, prior=0.5)
    )
    assert_same_rows(actual.select("id", "other_id", "sim"), [(2, 3, 0.75)])


def test_rejects_unknown_axis_and_out_of_range_prior(spark):
    with pytest.raises(ValueError, match="axis"):
        nearest(make_critics_df(spark), "genre", COSINE, 1)
    with pytest.raises(ValueError, match="prior"):
        regularized_pearson(prior=2)


@pytest.mark.parametrize(
    ("name", "values"),
    [
        *[(name, STAR_RATINGS) for name in MEASURES],
        *[(n, SIGNED_RATINGS) for n in MEASURES if "cosine" in n],
    ],
)
def test_neighbours_match_brute_force_under_skew(
    spark, crowded_path_only, concurrently, name, values
):
    def run_search(name, values):
        rows = brute_force.make_skewed_ratings(len(name), values)
        neighbours = nearest(
            make_df(spark, rows, RATINGS_SCHEMA), "user", MEASURES[name], 3
        )
        return rows, select_ranking_columns(neighbours).collect()

    rows, actual = concurrently(run_search)
    assert_same_rows(actual, brute_force.top(brute_force.all_pairs(rows, name), 3))


@pytest.mark.parametrize(
    ("name", "min_sim"), [("cosine", 0.6), ("jaccard", 0.5), ("pearson", None)]
)
def test_similar_pairs_match_brute_force_under_skew(
    spark, crowded_path_only, concurrently, name, min_sim
):
    rows = brute_force.make_skewed_ratings(1, STAR_RATINGS)

    def run_search(name, min_sim):
        pairs_df = similar_pairs(
            make_df(spark, rows, RATINGS_SCHEMA), "user", MEASURES[name], min_sim
        )
        return pairs_df.select("id", "other_id", "sim").collect()

    expected_pairs = brute_force.all_pairs(rows, name, min_sim or -1)
    assert_same_rows(
        concurrently(run_search), [p for p in expected_pairs if p[0] < p[1]]
    )


def test_cosine_links_preserve_pair_counts_and_connected_components_in_fewer_rows(
    spark,
):
    rows = brute_force.make_skewed_ratings(8, [1.0, 5.0], users=300)
    with settings(spark, {GROUP_LIMIT: 20}):
        links = cosine_links_with_counts(
            make_df(spark, rows, RATINGS_SCHEMA), "user", 0.7
        ).collect()
    expected_pairs = brute_force.all_pairs(rows, "cosine", 0.7)

    counts = Counter()
    for link in links:
        counts[link.id, round(link.sim, 9)] += link.partners
    assert counts == Counter((user, round(sim, 9)) for user, _, sim in expected_pairs)
    edges = [link for link in links if link.partners > 0]
    users = range(300)
    assert brute_force.components(users, edges) == brute_force.components(
        users, expected_pairs
    )
    assert len(links) < len(expected_pairs) / 2


def test_combined_search_options_under_skew_with_broadcast_disabled(
    spark, crowded_path_only
):
    rows = brute_force.make_skewed_ratings(2, STAR_RATINGS)
    options = dict(
        min_sim=0.3, places=1, targets=spark.range(90), among=spark.range(50, 150)
    )
    with settings(
        spark, {BROADCAST_LIMIT: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        actual = select_ranking_columns(
            nearest(make_df(spark, rows, RATINGS_SCHEMA), "user", COSINE, 4, **options)
        ).collect()

    expected_pairs = [
        p
        for p in brute_force.all_pairs(rows, "cosine", 0.3)
        if p[0] < 90 and p[1] >= 50
    ]
    assert_same_rows(actual, brute_force.top(expected_pairs, 4, places=1))


def test_item_rated_by_all_users_does_not_cause_join_explosion(spark, monkeypatch):
    num_users, pair_counts = 20_000, []

    def spy_expand(left, right, row_key, join_keys, *args, **kwargs):
        pair_counts.append(joins.compute_join_stats(left, right, join_keys).output_rows)
        return joins.expand(left, right, row_key, join_keys, *args, **kwargs)

    for module in (pairs, bounds):
        monkeypatch.setattr(module, "expand", spy_expand)
    hot_item_ratings = spark.range(num_users).selectExpr(
        "id AS user_id", "-1L AS item_id", "id % 7 - 2 rating"
    )
    long_tail_ratings = spark.range(0, num_users, 2).selectExpr(
        "id", "id div 10", "id % 101 + 1"
    )

    assert (
        nearest(
            stage(hot_item_ratings.union(long_tail_ratings)), "user", COSINE, 5
        ).count()
        == 5 * num_users
    )
    assert 0 < sum(pair_counts) < num_users**2 / 50


def test_uses_all_pairs_join_when_hot_key_search_costs_more(spark, monkeypatch):
    monkeypatch.setattr(
        similarity, "search_crowds", lambda *_: pytest.fail("searched the crowds")
    )
    rng = random.Random(0)
    zipf_weights = [1 / rank for rank in range(1, 201)]
    rows = [
        (user, item, rng.choice(STAR_RATINGS))
        for user in range(150)
        for item in set(rng.choices(range(200), zipf_weights, k=30))
    ]
    ratings = make_df(spark, rows, RATINGS_SCHEMA)
    with settings(spark, {GROUP_LIMIT: 12}):
        assert similarity.is_skewed(
            joins.compute_join_stats(ratings, ratings, ["item_id"])
        )
        actual = select_ranking_columns(nearest(ratings, "user", COSINE, 3)).collect()
    assert_same_rows(actual, brute_force.top(brute_force.all_pairs(rows, "cosine"), 3))


def test_refreshed_neighbours_match_full_search(spark):
    def compute_neighbours(rows):
        return brute_force.top(brute_force.all_pairs(rows, "cosine", 0.5), 3)

    old_ratings = brute_force.make_skewed_ratings(3, STAR_RATINGS, users=60)
    changed_ids = [3, 17, 60]
    new_ratings = [row for row in old_ratings if row[0] not in changed_ids]
    new_ratings += [(3, 0, 5.0), (3, 1, 4.0), (17, 99, 1.0), (60, 0, 1.0), (60, 2, 2.5)]

    affected_ids, recomputed_df = refresh_nearest(
        make_df(spark, new_ratings, RATINGS_SCHEMA),
        "user",
        COSINE,
        3,
        previous=make_df(
            spark,
            compute_neighbours(old_ratings),
            "id bigint, other_id bigint, sim double, rank int",
        ),
        changed=make_df(spark, [(user,) for user in changed_ids], "id bigint"),
        min_sim=0.5,
    )
    affected_ids = {row.id for row in affected_ids.collect()}
    unaffected_rows = [
        row for row in compute_neighbours(old_ratings) if row[0] not in affected_ids
    ]
    assert unaffected_rows
    assert_same_rows(
        unaffected_rows + recomputed_df.collect(), compute_neighbours(new_ratings)
    )
