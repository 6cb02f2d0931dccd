"""Check that the rating model does not collect factors to the driver on each iteration."""

from tastekin.models import factors
from tastekin.operators.joins import sized_join
from tastekin.session import BROADCAST_LIMIT
from tests import brute_force
from tests.support import RATINGS_SCHEMA, assert_same_rows, make_df, settings


def test_factors_within_broadcast_limit_are_not_broadcast_every_iteration(
    spark, monkeypatch
):
    def spy_sized_join(df, lookup_df, *args, **kwargs):
        assert "factors" not in lookup_df.columns
        return sized_join(df, lookup_df, *args, **kwargs)

    ratings_df = make_df(
        spark, brute_force.make_skewed_ratings(0, [1.0, 2.5, 5.0]), RATINGS_SCHEMA
    )
    expected = factors.fit_factors(ratings_df, rank=2, sweeps=2).collect()
    monkeypatch.setattr(factors, "sized_join", spy_sized_join)
    with settings(spark, {BROADCAST_LIMIT: 300}):
        assert_same_rows(factors.fit_factors(ratings_df, rank=2, sweeps=2), expected)
