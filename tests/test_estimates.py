"""Check that approximate jobs match exact results within their error bounds."""

from itertools import product

import numpy as np
import pytest

from tastekin.operators import quantiles
from tastekin.operators.measures import COSINE
from tests import brute_force
from tests.support import RATINGS_SCHEMA, make_df, run_sql, get_job_sql


def sims_by_pair(rows):
    return {(row[0], row[1]): row[-1] for row in rows}


def exact_sims(data_dir, job_name):
    return sims_by_pair(run_sql(data_dir, get_job_sql(job_name))[1])


def assert_recall(actual, ground_truth, expected_pairs, min_recall):
    assert expected_pairs
    assert actual == pytest.approx({pair: ground_truth[pair] for pair in actual})
    assert len(actual.keys() & expected_pairs) >= min_recall * len(expected_pairs)


def assert_rank_error_within(estimates, values, max_error):
    values = np.round(list(values), 9)
    for percentile, sim in estimates:
        assert np.mean(values < round(sim, 9)) <= percentile / 100 + max_error
        assert np.mean(values <= round(sim, 9)) >= percentile / 100 - max_error


def test_quantiles_from_sampled_pairs_are_within_rank_error(spark, monkeypatch):
    def spy_draw_pairs(entries, measure, downsample_factor):
        assert downsample_factor > 5
        return original_draw_pairs(entries, measure, downsample_factor)

    original_draw_pairs = quantiles._draw_pairs
    monkeypatch.setattr(quantiles, "_draw_pairs", spy_draw_pairs)
    rows = brute_force.make_skewed_ratings(7, [1.0, 3.0, 5.0], users=3000)
    matrix = np.zeros((3000, 70))
    for user, item, rating in rows:
        matrix[user, item] = rating
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    cosines = np.triu(matrix @ matrix.T, 1)

    ratings_df = make_df(spark, rows, RATINGS_SCHEMA)
    estimates = quantiles.similarity_quantiles(
        ratings_df, "user", COSINE, [10, 50, 90]
    ).collect()
    assert len(estimates) == 3
    assert_rank_error_within(estimates, cosines[cosines > 0], 0.005)
