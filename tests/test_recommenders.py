"""Tests for recommendation scoring on small, hand-checkable examples, and for skew optimizations."""

import random
from collections import defaultdict

import pytest

from tastekin.operators import recommenders
from tastekin.operators.copies import find_positive_neighbours
from tastekin.operators.measures import PEARSON
from tastekin.operators.shortlists import Shortlist, select_top_unseen
from tastekin.operators.similarity import nearest
from tastekin.session import GROUP_LIMIT
from tests import brute_force
from tests.critics import make_critics_df
from tests.support import RATINGS_SCHEMA, assert_same_rows, make_df, settings

NEIGHBOURS_SCHEMA = "id bigint, other_id bigint, sim double"


def for_toby(df, *columns):
    return df.filter("user_id = 'Toby'").select("item_id", *columns)


def test_predictions_respect_filter_rules(spark):
    ratings = make_critics_df(spark)
    neighbours = find_positive_neighbours(ratings)

    def predict(rules, *columns):
        return for_toby(
            recommenders.predict_all(neighbours, ratings, rules, 5), *columns
        )

    expected_unseen = [("Night", 3.35, 5), ("Lady", 2.83, 4), ("Luck", 2.53, 4)]
    assert_same_rows(predict(["rated"], "predicted", "support"), expected_unseen)
    assert_same_rows(
        predict(["unhot"]), [("Snakes",), ("Superman",), ("Dupree",), ("Night",)]
    )
    assert_same_rows(predict(["unhot", "rated"]), [("Night",)])
    assert predict([]).count() == 6


@pytest.mark.parametrize("rules", [["hot"], "rated"])
def test_rejects_invalid_filter_rules(rules):
    with pytest.raises(ValueError, match="rules"):
        recommenders.validate_filter_rules(rules)


def test_recommendation_uses_rating_of_nearest_rater(spark):
    ratings = make_critics_df(spark)
    recommendations = recommenders.recommend_by_nearest_rater(
        nearest(ratings, "user", PEARSON, 2), ratings
    )
    expected = [
        ("Luck", 3.0, "Lisa", 1),
        ("Night", 3.0, "Lisa", 2),
        ("Lady", 2.5, "Lisa", 3),
    ]
    assert_same_rows(
        for_toby(recommendations, "rating", "neighbour_id", "rank"), expected
    )


@pytest.mark.parametrize(
    ("missing", "expected"),
    [("zero", [(20, 3.25, 1), (30, 0.5, 2)]), ("skip", [(30, 5.0, 1), (20, 3.25, 2)])],
)
def test_mean_centring_with_missing_ratings(spark, missing, expected):
    # Users 1, 2 and 3 have mean ratings of 3, 4 and 2, respectively.
    rows = [
        (1, 10, 3.0),
        (2, 10, 3.5),
        (2, 20, 4.5),
        (3, 10, 0.5),
        (3, 20, 1.5),
        (3, 30, 4.0),
    ]
    neighbours = make_df(spark, [(1, 2, 0.75), (1, 3, 0.25)], NEIGHBOURS_SCHEMA)
    recommendations = recommenders.recommend_by_mean_centring(
        neighbours, make_df(spark, rows, RATINGS_SCHEMA), 5, missing
    )
    assert_same_rows(recommendations.select("item_id", "score", "rank"), expected)


def test_ranks_scores_numerically_and_breaks_ties_by_item_id(spark):
    rows = [
        (2, 7, 4.75),
        (3, 7, 4.75),
        (2, 9, 5.1),
        (3, 9, 5.1),
        (2, 8, 5.1),
        (3, 8, 5.1),
    ]
    neighbours = make_df(spark, [(1, 2, 1.0), (1, 3, 1.0)], NEIGHBOURS_SCHEMA)
    recommendations = recommenders.recommend_by_weighted_sum(
        neighbours, make_df(spark, rows, RATINGS_SCHEMA), 3
    )
    assert_same_rows(
        recommendations.select("item_id", "rank"), [(8, 1), (9, 2), (7, 3)]
    )


@pytest.mark.parametrize(
    "shortlist",
    [
        Shortlist("weighted_sum", 2),
        Shortlist("weighted_mean", 2, places=0),
        Shortlist("weighted_mean", 3, min_support=2),
    ],
    ids=["sum", "coarse_mean", "supported_mean"],
)
def test_shortlists_match_brute_force_under_skew(spark, shortlist):
    rng = random.Random(4)
    rating_counts = [150, 90, 145, *[rng.randrange(1, 12) for _ in range(40)]]
    rows = [
        (user, item, rng.choice([1.0, 3.0, 3.5, 4.6, 4.7, 5.0]))
        for user, count in enumerate(rating_counts)
        for item in rng.sample(range(150), count)
    ]
    neighbour_rows = [
        (user, neighbour, rng.choice([0.2, 0.5, 0.9, -0.3]))
        for user in range(len(rating_counts))
        for neighbour in {0, *rng.sample(range(8), rng.randrange(3))} - {user}
    ]
    vectors = brute_force.build_vectors(rows)
    contributions_by_pair = defaultdict(list)
    for user, neighbour, sim in neighbour_rows:
        for item in vectors[neighbour].keys() - vectors[user].keys():
            contributions_by_pair[user, item].append((sim, vectors[neighbour][item]))

    def compute_score(contributions):
        denominator = (
            sum(abs(sim) for sim, _ in contributions)
            if shortlist.score == "weighted_mean"
            else 1
        )
        return sum(sim * rating for sim, rating in contributions) / denominator

    candidates = {
        pair: contributions
        for pair, contributions in contributions_by_pair.items()
        if len(contributions) >= shortlist.min_support
    }
    scores = [
        (*pair, compute_score(contributions), len(contributions))
        for pair, contributions in candidates.items()
    ]
    with settings(spark, {GROUP_LIMIT: 50}):
        recommendations = select_top_unseen(
            make_df(spark, neighbour_rows, NEIGHBOURS_SCHEMA),
            make_df(spark, rows, RATINGS_SCHEMA),
            shortlist,
        )
    assert_same_rows(
        recommendations, brute_force.top(scores, shortlist.n, shortlist.places)
    )
