"""Tests for the prediction accuracy of fitted models."""

import numpy as np
import pytest

from tastekin.models import factors
from tests.support import RATINGS_SCHEMA, make_df


def test_factor_model_learns_opposite_preferences(spark):
    rows = [
        (u, i, 5.0 if u % 2 == i % 2 else 1.0) for u in range(200) for i in range(6)
    ]
    ratings_df = make_df(spark, rows, RATINGS_SCHEMA)
    predictions = factors.predict_ratings(
        factors.fit_factors(ratings_df), ratings_df
    ).collect()

    assert len(predictions) == len(rows)
    assert all(abs(row.predicted - row.rating) < 0.5 for row in predictions)
