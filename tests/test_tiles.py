"""Tables too large to broadcast give exact results, and their joined rows are not shuffled."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastekin.jobs import JOBS
from tastekin.operators import (
    copies,
    graphs,
    joins,
    parcels,
    recommenders,
    scoring,
    similarity,
)
from tastekin.operators.measures import DIRECTED_COSINE
from tastekin.operators.similarity import (
    cosine_links_with_counts,
    nearest,
    nearest_per_measure,
)
from tastekin.plans import common
from tastekin.session import BROADCAST_LIMIT, GROUP_LIMIT, LOOKUP_COST
from tastekin.sources.workspace import Workspace
from tests import brute_force
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    executed_plan,
    make_df,
    run_sql,
    settings,
    get_job_sql,
    write_inputs,
)
from tests.test_similarity import (
    MEASURES,
    SIGNED_RATINGS,
    STAR_RATINGS,
    select_ranking_columns,
)


@pytest.fixture(autouse=True)
def tiles_only(spark, monkeypatch):
    """Treat every table as too large to broadcast, and fail any step that shuffles joined rows."""
    monkeypatch.setattr(
        joins, "_join_with_packs", lambda *_: pytest.fail("shuffled joined rows")
    )
    with settings(spark, {BROADCAST_LIMIT: 0, LOOKUP_COST: 1e9}):
        yield


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    rows = brute_force.make_skewed_ratings(5, [0.5, 2.0, 3.5, 4.0, 5.0])
    action_by_rating = {
        0.5: "dis_like",
        2.0: "view",
        3.5: "click",
        4.0: "apply",
        5.0: "download",
    }
    return write_inputs(
        tmp_path_factory.mktemp("tiles"),
        ratings=[(*row, 1_600_000_000) for row in rows],
        action_log=[
            (
                f"é{user}",
                f"p{item}",
                action_by_rating[rating],
                20230320 if n % 5 == 0 else 20230110,
            )
            for n, (user, item, rating) in enumerate(rows)
        ],
    )


def assert_matches_sql(spark, data_dir, job_name):
    _, expected = run_sql(data_dir, get_job_sql(job_name))
    assert expected
    assert_same_rows(JOBS[job_name](spark, data_dir), expected)


def test_cosine_links_above_threshold_match_brute_force(spark):
    rows = brute_force.make_skewed_ratings(4, STAR_RATINGS)
    links = cosine_links_with_counts(make_df(spark, rows, RATINGS_SCHEMA), "user", 0.6)
    assert_same_rows(
        links, [(*pair, 1) for pair in brute_force.all_pairs(rows, "cosine", 0.6)]
    )


@pytest.mark.parametrize("name", MEASURES)
def test_nearest_matches_brute_force_across_multiple_tiles(spark, concurrently, name):
    def run(name):
        rows = brute_force.make_skewed_ratings(
            len(name), SIGNED_RATINGS if "cosine" in name else STAR_RATINGS
        )
        ratings = make_df(spark, [*rows, (None, 1, 2.0)], RATINGS_SCHEMA)
        return (
            rows,
            select_ranking_columns(
                nearest(ratings, "user", MEASURES[name], 3)
            ).collect(),
        )

    with settings(spark, {GROUP_LIMIT: 10}):
        rows, actual = concurrently(run)
    assert_same_rows(actual, brute_force.top(brute_force.all_pairs(rows, name), 3))


def test_nearest_combines_threshold_rounding_and_id_filters(spark):
    rows = brute_force.make_skewed_ratings(2, STAR_RATINGS)
    options = dict(
        min_sim=0.33, places=1, targets=spark.range(90), among=spark.range(50, 150)
    )
    actual = nearest(
        make_df(spark, rows, RATINGS_SCHEMA), "user", MEASURES["cosine"], 4, **options
    )

    expected_pairs = [
        p
        for p in brute_force.all_pairs(rows, "cosine", 0.33)
        if p[0] < 90 and p[1] >= 50
    ]
    assert_same_rows(
        select_ranking_columns(actual), brute_force.top(expected_pairs, 4, places=1)
    )


def test_pearson_recommendations_match_sql(spark, data, monkeypatch):
    monkeypatch.setattr(
        copies, "expand", lambda left, right, row, via: left.join(right, via)
    )
    assert_matches_sql(spark, data, "recommend_pearson")


def test_nearest_per_measure_matches_brute_force(spark):
    rows = brute_force.make_skewed_ratings(6, STAR_RATINGS)
    actual = nearest_per_measure(
        make_df(spark, rows, RATINGS_SCHEMA), "user", list(MEASURES.values()), 3
    )
    expected = [
        (user, other_id, name, sim, rank)
        for name in MEASURES
        for user, other_id, sim, rank in brute_force.top(
            brute_force.all_pairs(rows, name), 3
        )
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ["recommend_item_based"])
def test_item_based_recommendations_match_sql(spark, data, name):
    assert_matches_sql(spark, data, name)


def test_skips_bounded_search_for_sets_with_multiple_frequent_features(
    spark, monkeypatch
):
    monkeypatch.setattr(
        similarity, "search_crowds", lambda *_: pytest.fail("searched the crowds")
    )
    rng = random.Random(0)
    rows = [
        (f"é{n}", f"t{tag}", 1.0) for n in range(400) for tag in rng.sample(range(8), 4)
    ]
    features = make_df(spark, rows, "item_id string, user_id string, rating double")
    with settings(spark, {GROUP_LIMIT: 64, LOOKUP_COST: 8}):
        actual = select_ranking_columns(
            nearest(features, "item", MEASURES["jaccard"], 3)
        ).collect()
    assert_same_rows(actual, brute_force.top(brute_force.all_pairs(rows, "jaccard"), 3))


def test_neighbour_favourites_match_sql(spark, data):
    assert_matches_sql(spark, data, "neighbour_favourites")


def test_nearest_item_recommendations_exclude_contributions_from_disliked_items(spark):
    rows = brute_force.make_skewed_ratings(7, SIGNED_RATINGS)
    item_pairs = brute_force.all_pairs(
        [(item, user, r) for user, item, r in rows], "cooccurrence"
    )
    neighbours = make_df(spark, item_pairs, "id long, other_id long, sim double")
    with settings(spark, {BROADCAST_LIMIT: 1_000_000}):
        expected = recommenders.recommend_by_nearest_items(
            neighbours, make_df(spark, rows, RATINGS_SCHEMA), 4
        ).collect()
    assert_same_rows(
        recommenders.recommend_by_nearest_items(
            neighbours, make_df(spark, rows, RATINGS_SCHEMA), 4
        ),
        expected,
    )


def test_replication_of_shared_ratings_stays_bounded_with_many_tiles(
    spark, monkeypatch
):
    original_pack = parcels.pack
    entries_sent = spark.sparkContext.accumulator(0)

    def pack_spy(*args):
        for batch in original_pack(*args):
            entries_sent.add(
                pq.read_metadata(pa.BufferReader(batch["offers"][0].as_py())).num_rows
            )
            yield batch

    monkeypatch.setattr(parcels, "pack", pack_spy)
    rows = [
        (u, u % 600 * 4 + n, 1.0 + (u + n) % 7 / 2)
        for u in range(4800)
        for n in range(4)
    ]
    with settings(spark, {GROUP_LIMIT: 64}):
        actual = nearest(
            make_df(spark, rows, RATINGS_SCHEMA), "user", MEASURES["cosine"], 10
        ).collect()

    expected = [
        (u, v) for u in range(4800) for v in range(u % 600, 4800, 600) if u != v
    ]
    assert sorted((row.id, row.other_id) for row in actual) == expected
    assert len(rows) <= entries_sent.value < 2 * len(rows)


def test_user_cluster_shares_a_tile_despite_different_minhashes(spark, monkeypatch):
    original_pack = parcels.pack
    entries_sent = spark.sparkContext.accumulator(0)

    def pack_spy(*args):
        for batch in original_pack(*args):
            entries_sent.add(
                pq.read_metadata(pa.BufferReader(batch["offers"][0].as_py())).num_rows
            )
            yield batch

    monkeypatch.setattr(parcels, "pack", pack_spy)
    # Synthetic clusters (32 per block) of 40 users who each rated 10 of their cluster's 30 items.
    rng, rows, expected = random.Random(0), [], []
    for cluster in range(128):
        users = range(cluster * 40, cluster * 40 + 40)
        cluster_rows = [
            (u, cluster * 30 + n, 1.0) for u in users for n in rng.sample(range(30), 10)
        ]
        rows += cluster_rows
        expected += brute_force.top(brute_force.all_pairs(cluster_rows, "jaccard"), 3)
    with settings(spark, {GROUP_LIMIT: 160}):
        actual = select_ranking_columns(
            nearest(
                make_df(spark, rows, RATINGS_SCHEMA), "user", MEASURES["jaccard"], 3
            )
        )
        assert_same_rows(actual, expected)
    assert len(rows) <= entries_sent.value < 2 * len(rows)


@pytest.mark.parametrize("axis", ["user", "item"])
def test_staged_ratings_are_clustered_by_vector_id(spark, data, axis):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ratings = common.movie_ratings(Workspace(spark, data), axis)
    tables = [pq.read_table(urlparse(uri).path) for uri in ratings.inputFiles()]
    ids_per_file = [set(table[f"{axis}_id"].to_pylist()) for table in tables]
    assert len(tables) > 1
    assert sum(map(len, ids_per_file)) < len(set.union(*ids_per_file)) + len(tables)


def make_hot_item_ratings(num_users, rating_values):
    """Generate ratings in which every user rates item 0 and up to three long-tail items."""
    rng = random.Random(num_users)
    return [
        (user, item, rng.choice(rating_values))
        for user in range(num_users)
        for item in (0, *rng.sample(range(1, num_users // 2), user % 4))
    ]


@pytest.mark.parametrize("name", MEASURES)
def test_hot_item_does_not_generate_all_user_pairs(spark, monkeypatch, name):
    original_distinct = parcels._distinct
    joined_count = spark.sparkContext.accumulator(0)

    def distinct_spy(cells):
        joined_count.add(len(cells))
        return original_distinct(cells)

    monkeypatch.setattr(parcels, "_distinct", distinct_spy)
    rows = make_hot_item_ratings(400, [1.0, 4.0, 5.0])
    with settings(spark, {GROUP_LIMIT: 64}):
        actual = select_ranking_columns(
            nearest(make_df(spark, rows, RATINGS_SCHEMA), "user", MEASURES[name], 3)
        ).collect()

    assert_same_rows(actual, brute_force.top(brute_force.all_pairs(rows, name), 3))
    assert 0 < joined_count.value < 400**2 / 2


def test_neighbours_are_exact_when_hot_item_can_lower_cosine(spark):
    rows = make_hot_item_ratings(200, [-4.0, 0.0, 1.0, 5.0])
    with settings(spark, {GROUP_LIMIT: 64}):
        actual = select_ranking_columns(
            nearest(make_df(spark, rows, RATINGS_SCHEMA), "user", MEASURES["cosine"], 3)
        )
    assert_same_rows(actual, brute_force.top(brute_force.all_pairs(rows, "cosine"), 3))


def test_weighted_sum_scores_for_all_unseen_items_match_sql(spark, data):
    assert_matches_sql(spark, data, "score_weighted_sum")


def test_propagated_neighbour_scores_match_sql(spark, data):
    assert_matches_sql(spark, data, "propagate_neighbour_scores")


@pytest.mark.parametrize("rounds", [1, 2])
def test_weight_propagation_matches_rating_propagation(spark, rounds):
    rows = make_hot_item_ratings(40, STAR_RATINGS)
    links = [
        link
        for link in brute_force.top(brute_force.all_pairs(rows, "cosine"), 3)
        if link[0]
    ]
    neighbours = make_df(spark, links, "id long, other_id long, sim double, rank int")
    ratings = make_df(spark, rows, RATINGS_SCHEMA)
    with settings(spark, {BROADCAST_LIMIT: 1_000_000}):
        expected = graphs.propagate_ratings(neighbours, ratings, rounds, 0.3).collect()
    assert_same_rows(
        graphs.propagate_ratings(neighbours, ratings, rounds, 0.3), expected
    )


def test_threshold_sweep_with_hot_item_matches_sql(spark, tmp_path):
    rows = make_hot_item_ratings(300, [0.5, 3.0, 4.0, 5.0])
    data_dir = write_inputs(tmp_path, ratings=[(*row, 1_600_000_000) for row in rows])
    with settings(spark, {GROUP_LIMIT: 12}):
        assert_matches_sql(spark, data_dir, "neighbour_threshold_sweep")


def test_propagated_scores_are_ranked_in_tiles_without_a_window(spark, data):
    assert "Window" not in executed_plan(
        JOBS["propagate_neighbour_scores"](spark, data)
    )


@pytest.fixture(scope="module")
def circles(tmp_path_factory):
    """Write clusters of 12 users who each rated 7 of their cluster's 10 movies, some recently."""
    rng = random.Random(0)
    user_movie_pairs = [
        (u, u // 12 * 10 + n) for u in range(96) for n in rng.sample(range(10), 7)
    ]
    timestamps = [1_600_000_000] * 3 + [1_700_000_000]
    return write_inputs(
        tmp_path_factory.mktemp("circles"),
        ratings=[
            (2**60 + u, m, rng.choice(STAR_RATINGS), rng.choice(timestamps))
            for u, m in user_movie_pairs
        ],
        movies=[(movie, f"Movie {movie}", "(none)") for movie in range(75)],
    )


def test_tiled_explanations_match_sql(spark, circles):
    assert_matches_sql(spark, circles, "explain_recommendations")


def test_supporting_ratings_across_multiple_tiles_match_broadcast_lookup(spark):
    rows = [
        (f"é{user}", f"p{item}", rating)
        for user, item, rating in make_hot_item_ratings(300, STAR_RATINGS)
    ]
    ratings = make_df(spark, rows, "user_id string, item_id string, rating double")
    links = [
        (f"é{u}", f"é{u * n % 310}", 1 / n, n) for u in range(300) for n in (1, 2, 3)
    ]
    neighbours = make_df(
        spark, links, "id string, other_id string, sim double, rank int"
    )
    target_rows = [
        *rows[5::2],
        (None, "p0", 1.0),
        ("é1", None, 1.0),
        ("é0", "p0", None),
    ]
    targets = make_df(
        spark, target_rows, "user_id string, item_id string, actual double"
    )
    with settings(spark, {BROADCAST_LIMIT: 1_000_000}):
        expected = scoring.supporting_ratings(targets, neighbours, ratings)
    with settings(spark, {GROUP_LIMIT: 12}):
        actual = scoring.supporting_ratings(targets, neighbours, ratings)
        assert_same_rows(actual.select(expected.columns), expected)


@pytest.fixture
def offers_sent(spark, monkeypatch):
    """Return accumulators for the count and byte size of right-side entries sent to tiles."""
    original_pack, (entries_sent, bytes_sent) = parcels.pack, map(
        spark.sparkContext.accumulator, (0, 0)
    )

    def pack_spy(*args):
        for batch in original_pack(*args):
            bytes_sent.add(len(payload := batch["offers"][0].as_py()))
            entries_sent.add(pq.read_metadata(pa.BufferReader(payload)).num_rows)
            yield batch

    monkeypatch.setattr(parcels, "pack", pack_spy)
    return entries_sent, bytes_sent


def test_directed_cosine_shuffles_only_higher_ratings(spark, offers_sent):
    rows = [(user, user // 2, 2.0 + user % 2) for user in range(200)]
    actual = select_ranking_columns(
        nearest(make_df(spark, rows, RATINGS_SCHEMA), "user", DIRECTED_COSINE, 3)
    )
    assert_same_rows(actual, [(user, user + 1, 1.0, 1) for user in range(0, 200, 2)])
    assert offers_sent[0].value == 100


@pytest.mark.parametrize("words, most", [(1, 20_000), (1000, 60)])
def test_small_prediction_set_shuffles_only_required_ratings(
    spark, monkeypatch, words, most
):
    filtered_counts = []

    def prefilter_spy(*args):
        filtered_counts.append((filtered := joins.sifted(*args)).count())
        return filtered

    monkeypatch.setattr(scoring, "sifted", prefilter_spy)
    ratings = spark.range(20_000).selectExpr(
        "id div 10 user_id", "id % 10 item_id", "4D rating"
    )
    neighbours = spark.range(2000).selectExpr(
        "id", "id + 1 AS other_id", "0.5D AS sim", "1 AS rank"
    )
    target_rows = [(user, user % 20) for user in (7, *range(100))]
    targets = make_df(spark, [*target_rows, (None, 1)], "user_id long, item_id long")
    with settings(spark, {BROADCAST_LIMIT: words}):
        actual = scoring.predict(targets, neighbours, ratings)
    expected = [
        (u, item, 1, 4.0) if item < 10 else (u, item, 0, None)
        for u, item in target_rows
    ]
    assert_same_rows(actual, [*expected, (None, 1, 0, None)])
    assert 50 <= filtered_counts[-1] <= most


def test_totals_and_block_ids_are_added_in_a_single_join(spark):
    rows = make_hot_item_ratings(100, STAR_RATINGS)
    with settings(
        spark, {BROADCAST_LIMIT: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        actual = select_ranking_columns(
            nearest(
                make_df(spark, rows, RATINGS_SCHEMA), "user", MEASURES["jaccard"], 3
            )
        )
        plan = actual._jdf.queryExecution().optimizedPlan().toString()
        assert_same_rows(
            actual, brute_force.top(brute_force.all_pairs(rows, "jaccard"), 3)
        )
    assert len(re.findall(r"Project \[.*\bkey#.*\n.*Join LeftOuter", plan)) == 1


def test_similarities_round_trip_losslessly_without_dictionary_encoding():
    rng = random.Random(0)
    table = pa.table({"sim": [rng.random() for _ in range(20_000)]})
    payload = parcels._to_parquet_bytes(table)
    assert pq.read_table(pa.BufferReader(payload)) == table
    assert len(payload) < 7.5 * len(table)


@pytest.mark.parametrize("limit", [2048, 6])
def test_unordered_pairs_shuffle_only_the_larger_id(spark, offers_sent, limit):
    rows = [(user, user // 2 * 2 + n, 2.0 + n) for user in range(100) for n in range(2)]
    with settings(spark, {GROUP_LIMIT: limit}):
        actual = similarity.similar_pairs(
            make_df(spark, rows, RATINGS_SCHEMA), "user", MEASURES["pearson"]
        )
    expected = [(user, user + 1, 1.0) for user in range(0, 100, 2)]
    assert_same_rows(actual.select("id", "other_id", "sim"), expected)
    assert offers_sent[0].value == len(rows) / 2


def test_norms_are_encoded_compactly_in_small_payloads(spark, offers_sent):
    rng = random.Random(0)
    user_items = ((u, rng.sample(range(3000), 10 + u % 60)) for u in range(600))
    rows = [
        (user, item, rng.choice(STAR_RATINGS))
        for user, items in user_items
        for item in items
    ]
    with settings(spark, {GROUP_LIMIT: 110}):
        actual = select_ranking_columns(
            nearest(make_df(spark, rows, RATINGS_SCHEMA), "user", MEASURES["cosine"], 3)
        )
    assert_same_rows(actual, brute_force.top(brute_force.all_pairs(rows, "cosine"), 3))
    entries_sent, bytes_sent = offers_sent
    assert bytes_sent.value < 4.5 * entries_sent.value


def test_tiled_holdout_prediction_error_matches_sql(spark, circles):
    assert_matches_sql(spark, circles, "holdout_prediction_error")


def test_target_filter_is_applied_before_tile_planning(spark):
    ratings = make_df(spark, make_hot_item_ratings(100, STAR_RATINGS), RATINGS_SCHEMA)
    actual = nearest(ratings, "user", MEASURES["cosine"], 3, targets=spark.range(50))
    assert "LeftSemi" not in executed_plan(actual)
