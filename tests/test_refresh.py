"""Tests that incremental refreshes match a full recompute and limit scans of the ratings."""

import pytest

from tastekin.operators import measures, similarity
from tastekin.operators.measures import COSINE
from tastekin.plans.recommendations import refresh_recommendations
from tastekin.session import BROADCAST_LIMIT, GROUP_LIMIT, LOOKUP_COST
from tastekin.streaming.movies import stream_user_neighbours
from tests import brute_force
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    with_read_counter,
    make_df,
    run_sql,
    settings,
    get_job_sql,
    write_inputs,
)

# All ratings and CSV lines in this file are synthetic.
OLD_RATINGS = brute_force.make_skewed_ratings(
    3, [0.5, 1.0, 2.5, 10 / 3, 4.0, 5.0], users=60
)
# User 17's ratings are all deleted, and user IDs from 60 upwards are new.
CHANGED_USER_IDS = [3, 17, *range(60, 70)]
NEW_RATINGS = [row for row in OLD_RATINGS if row[0] not in CHANGED_USER_IDS] + [
    (3, 0, 5.0),
    (3, 1, 4.0),
]
NEW_RATINGS += [
    (user, item, 1.0 + (user + item) % 5) for user in range(60, 70) for item in (0, 2)
]

PLAN_SETTINGS = {
    "broadcast": {},
    "tiles": {BROADCAST_LIMIT: 5},
    "crowds": {GROUP_LIMIT: 5, LOOKUP_COST: 0},
}


def expected_neighbours(rows, measure=COSINE):
    return brute_force.top(brute_force.all_pairs(rows, measure.name, 0.5), 3)


def run_refresh(ratings, previous_rows, changed_ids, measure=COSINE):
    """Run an incremental refresh and return the unaffected rows and the recomputed rows."""
    spark = ratings.sparkSession
    affected_ids, recomputed_df = similarity.refresh_nearest(
        ratings,
        "user",
        measure,
        3,
        previous=make_df(
            spark, previous_rows, "id bigint, other_id bigint, sim double, rank int"
        ),
        changed=make_df(spark, [(user,) for user in changed_ids], "id bigint"),
        min_sim=0.5,
    )
    affected_ids = {row.id for row in affected_ids.collect()}
    return [
        row for row in previous_rows if row[0] not in affected_ids
    ], recomputed_df.collect()


@pytest.mark.parametrize(
    ("plan", "measure"),
    [*((plan, "COSINE") for plan in PLAN_SETTINGS), ("tiles", "JACCARD")],
)
def test_refresh_scans_ratings_at_most_three_times(spark, monkeypatch, plan, measure):
    measure = getattr(measures, measure)
    if plan == "crowds":
        monkeypatch.setattr(
            similarity, "_pair_up", lambda *_: pytest.fail("paired up a crowd")
        )
    ratings, read_counter = with_read_counter(
        make_df(spark, NEW_RATINGS, RATINGS_SCHEMA)
    )
    with settings(spark, PLAN_SETTINGS[plan]):
        unaffected_rows, recomputed_rows = run_refresh(
            ratings,
            expected_neighbours(OLD_RATINGS, measure),
            [*CHANGED_USER_IDS, 3, None],
            measure,
        )

    assert unaffected_rows
    assert_same_rows(
        unaffected_rows + recomputed_rows, expected_neighbours(NEW_RATINGS, measure)
    )
    assert read_counter.value <= 3 * len(NEW_RATINGS)


def test_refresh_without_changes_is_noop(spark):
    assert run_refresh(
        make_df(spark, OLD_RATINGS, RATINGS_SCHEMA),
        expected_neighbours(OLD_RATINGS),
        [],
    ) == (expected_neighbours(OLD_RATINGS), [])


def test_tiled_full_search_needs_no_extra_scan_for_norms(spark):
    ratings, read_counter = with_read_counter(
        make_df(spark, OLD_RATINGS, RATINGS_SCHEMA)
    )
    with settings(spark, PLAN_SETTINGS["tiles"]):
        neighbours = similarity.nearest(ratings, "user", COSINE, 3, min_sim=0.5)
        assert_same_rows(
            neighbours.select("id", "other_id", "sim", "rank"),
            expected_neighbours(OLD_RATINGS),
        )
    assert read_counter.value <= 3 * len(OLD_RATINGS)


def test_later_batch_handles_null_duplicate_and_out_of_range_rows(spark, tmp_path, out):
    stream_user_neighbours(
        spark, write_inputs(tmp_path / "data", ratings=OLD_RATINGS), out, batches=1
    )
    invalid_rows = [
        (None, 0, 3.0),
        (5, None, 3.0),
        (6, 0, None),
        (7, 0, 9.0),
        (8, 0, float("nan")),
    ]
    duplicate_rows = [
        (60, 0, 1.0),
        (60, 0, 1.0),
        (60, 0, 4.0),
        (60, 1, 2.0),
        OLD_RATINGS[0],
    ]
    data = write_inputs(
        tmp_path / "data", ratings=OLD_RATINGS + invalid_rows + duplicate_rows
    )

    _, expected = run_sql(data, get_job_sql("stream_user_neighbours"))
    assert_same_rows(stream_user_neighbours(spark, data, out, batches=1), expected)


@pytest.mark.parametrize(("line", "searches"), [("1,31,5.0", 1), ("11,60,1.0", 2)])
def test_refresh_searches_once_when_few_affected_users_have_most_ratings(
    spark, tmp_path, monkeypatch, line, searches
):
    def spy_pair_up(*args):
        calls.append(args)
        return original_pair_up(*args)

    heavy_user_rows = [
        (user, movie, 4.0) for user in (1, 2, 3) for movie in range(30)
    ] + [(2, 31, 5.0)]
    light_user_rows = [(user, 50, 3.0) for user in range(10, 18)] + [(10, 60, 1.0)]
    dirty_rows = [
        (None, 1, 3.0),
        (1, None, 3.0),
        (3, 31, None),
        (3, 31, 9.0),
        *heavy_user_rows[:2],
    ]
    lines = ["userId,movieId,rating", line, line, "", ",31,5.0", "3,31,oops"]
    data = write_inputs(
        tmp_path,
        ratings=heavy_user_rows + light_user_rows + dirty_rows,
        movies=[(31, "One"), (60, None)],
        csv_lines=[("ratings_1.csv", n, text) for n, text in enumerate(lines, 1)],
    )
    original_pair_up, calls = similarity._pair_up, []
    monkeypatch.setattr(similarity, "_pair_up", spy_pair_up)

    _, expected = run_sql(data, get_job_sql("refresh_recommendations"))
    assert expected
    assert_same_rows(refresh_recommendations(spark, data), expected)
    # Exclude the first search, which builds the baseline lists.
    assert len(calls[1:]) == searches
