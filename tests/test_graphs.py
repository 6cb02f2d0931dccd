"""Check iterative graph jobs against exact reference solutions."""

from collections import Counter

import numpy as np
import pytest

from tastekin.operators import graphs
from tastekin.plans import networks
from tastekin.plans.common_sql import RATED_CTE
from tastekin.session import BROADCAST_LIMIT
from tests import brute_force
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    make_df,
    run_sql,
    settings,
    write_inputs,
)


@pytest.fixture(scope="module")
def rated(tiny_data):
    """Return the sample ratings, plus an isolated movie and three cloned users."""
    _, rows = run_sql(tiny_data, f"WITH {RATED_CTE} FROM rated")
    clones = [
        (-n, movie, rating)
        for n in (1, 2, 3)
        for user, movie, rating in rows
        if user == 5
    ]
    return [*rows, *clones, (-9, -9, 2.0)]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory, rated):
    invalid_rows = [(None, 1, 3.0), (1, None, 3.0), (1, 1, None), (77_777, 1, 45.0)]
    return write_inputs(
        tmp_path_factory.mktemp("graph"), ratings=[*rated, *rated[:9], *invalid_rows]
    )


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (7000, 7000),
    ]
    components_df = graphs.connected_components(
        make_df(spark, edges * 2, "id long, other_id long")
    )

    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_same_rows(components_df, expected)


def test_taste_communities(spark, data, rated):
    edges = brute_force.all_pairs(rated, "cosine", 0.6)
    components = brute_force.components({user for user, _, _ in rated}, edges)

    expected = [
        (user, min(component), len(component)) for user, component in components.items()
    ]
    assert_same_rows(networks.taste_communities(spark, data), expected)


def test_dense_core_matches_iterative_pruning(spark, data, rated):
    core, prev_size = rated, None
    while prev_size != len(core):
        prev_size, user_counts, movie_counts = (
            len(core),
            Counter(r[0] for r in core),
            Counter(r[1] for r in core),
        )
        core = [
            row
            for row in core
            if user_counts[row[0]] > 10 and movie_counts[row[1]] > 10
        ]

    assert 0 < len(core) < len(rated)
    expected = [(*row, user_counts[row[0]], movie_counts[row[1]]) for row in core]
    assert_same_rows(networks.dense_rating_core(spark, data), expected)


def test_dense_core_of_chain_is_empty(spark):
    chain = [(user, user + step, 3.0) for user in range(4) for step in (0, 1)]
    assert graphs.find_dense_core(make_df(spark, chain, RATINGS_SCHEMA), 1, 1).isEmpty()


def exact_centrality(nodes, edges):
    index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight, *_ in edges:
        transitions[index[source], index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    pagerank = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, pagerank))


def test_movie_centrality(spark, data, rated):
    by_movie = [(movie, user, rating) for user, movie, rating in rated]
    edges = brute_force.top(brute_force.all_pairs(by_movie, "cosine"), 5)

    actual = dict(networks.movie_graph_centrality(spark, data, similar=5).collect())
    assert actual == pytest.approx(
        exact_centrality({row[0] for row in by_movie}, edges), rel=1e-3
    )


def test_centrality_converges_on_directed_cycle_where_momentum_would_not(spark):
    edges = [(n, (n + 1) % 4, 1.0) for n in range(4)] + [(4, 0, 1.0)]
    neighbours_df = make_df(spark, edges, "id long, other_id long, sim double")
    centrality_df = graphs.centrality(spark.range(5), neighbours_df)
    assert dict(centrality_df.collect()) == pytest.approx(
        exact_centrality(range(5), edges), rel=1e-3
    )


@pytest.mark.parametrize(
    "limit", [0, 100], ids=["too_large_once", "too_large_for_all_steps"]
)
def test_iterations_do_not_shuffle_edges_or_broadcast_large_state(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(
        graphs, "sized_join", lambda *_: pytest.fail("joined anew in each step")
    )
    nodes_df = spark.range(20).selectExpr(
        "id", "double(id) constant", "0D guess", "1e-4 tolerance"
    )
    edges_df = spark.range(1, 20).selectExpr(
        "id", "id - 1 AS other_id", "0.1D AS weight"
    )
    with settings(spark, {BROADCAST_LIMIT: limit}):
        solution_df = graphs.solve_linear(nodes_df, edges_df, 0.1)
    expected = np.linalg.solve(np.eye(20) - 0.1 * np.eye(20, k=-1), np.arange(20))
    assert_same_rows(solution_df, list(enumerate(expected.tolist())), tolerance=2e-4)
