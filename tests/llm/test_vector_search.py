import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastekin.llm.cover_tree import CoverTree, DualTreeSearch
from tastekin.llm.vector_search import top_inner_products
from tests.llm.corpus import with_clashing_columns
from tests.llm.plain_versions import top_k_matches
from tests.support import assert_same_rows, make_df


def build_cover_tree(rows, leaf_size):
    return CoverTree(*map(np.array, zip(*rows)), leaf_size)


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=40),
    st.integers(1, 4),
)
def test_dual_tree_search_is_exact_with_ties_and_duplicates(points, k):
    rows = list(enumerate(points))[::-1]
    actual = zip(
        *DualTreeSearch(
            build_cover_tree(rows[::2], 2),
            build_cover_tree(rows, 2),
            k,
            skip_own_id=True,
        ).run()
    )
    expected = top_k_matches(rows[::2], rows, k)
    assert sorted(actual) == sorted(
        (query, i, score) for query, _, i, score in expected
    )


def test_prunes_most_node_pairs_in_low_dimensions():
    points = np.random.default_rng(0).normal(size=(5000, 3))
    rows = list(enumerate(points / np.linalg.norm(points, axis=1, keepdims=True)))
    search = DualTreeSearch(
        build_cover_tree(rows[:200], 8), build_cover_tree(rows, 32), 5, skip_own_id=True
    )
    search.run()
    assert search.products < 0.1 * 200 * 5000


@pytest.mark.parametrize("block_values", [1 << 19, 300])
def test_result_is_independent_of_block_size(spark, block_values):
    points = np.random.default_rng(1).integers(-9, 9, (300, 8))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_df(spark, rows, "vec_id bigint, embedding array<int>")
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    matches_df = top_inner_products(
        queries_df, vectors_df, 5, block_values=block_values, leaf_size=8
    )
    assert_same_rows(matches_df, top_k_matches(rows[::4], rows, 5))


def test_integers_beyond_double_precision_stay_exact(spark):
    rows = [(0, [2**31 + 1, 1]), (1, [2**31 + 1, 0]), (2, [2**31 + 1, 1])]
    vectors_df = make_df(spark, rows, "vec_id bigint, embedding array<bigint>")
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5), top_k_matches(rows, rows, 5)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, [0.0]), (3, [-1.0, 0.5])]
    invalid_rows = [
        (None, [9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
    ]
    rows = [*valid_rows, *invalid_rows, valid_rows[0], (1, [4.0]), (2, [])]
    vectors_df = make_df(spark, rows, "vec_id bigint, embedding array<float>")
    vectors_df = with_clashing_columns(vectors_df, "score", "rank", "query_block")
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5),
        top_k_matches(valid_rows, valid_rows, 5),
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert (
        top_inner_products(vectors_df.limit(0), vectors_df.limit(0), 5).collect() == []
    )
