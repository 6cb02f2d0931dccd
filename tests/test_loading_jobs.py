"""Tests for file ingestion and downstream tables. The malformed lines are synthetic."""

import pytest

from tastekin.plans import recommendations, variants
from tests.support import assert_same_rows, run_sql, get_job_sql, stored, write_inputs

RATING_FILE = """userId,movieId,rating,timestamp
1,1,2.0,100
1,2,2.0,99
 1 ,"3",4.5,,"app, v2"

x,1,3
1,9223372036854775808,3
1,1,"3,5",7
1,4,5,yesterday
"""
MOVIE_FILE = '''movie_id,title,genres
1,First try,Saga
1,"Dots, ""Dashes""",
3, Spaced \\ ,Mime
4,Too,many,fields
m5,Bad id,Saga
'''


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("files")
    (csv_dir / "ratings_1.csv").write_text(RATING_FILE)
    (csv_dir / "movies_1.csv").write_text(MOVIE_FILE)
    tables_dir = write_inputs(
        tmp_path_factory.mktemp("tables"),
        ratings=[(1, 1, 5.0, 100), (1, 2, 1.0, 100), (1, 2, 3.0, 100), (1, 3, 1.0, 5)],
        movies=[(1, "Old", "Fable"), (2, "Kept", None)],
    )
    return {"csv_lines": str(csv_dir)} | {
        t: f"{tables_dir}/{t}.parquet" for t in ("ratings", "movies")
    }


def test_refresh_recommendations_stores_lists_and_is_idempotent(spark, tiny_data, out):
    changes = recommendations.refresh_recommendations(spark, tiny_data, out).collect()
    baseline_sql = "SELECT user_id, list(movie_id ORDER BY rank) FROM ({}) GROUP BY ALL"
    movies_by_user = dict(
        run_sql(tiny_data, baseline_sql.format(get_job_sql("recommend_user_cosine")))[1]
    )
    movies_by_user |= {change.user_id: change.new_list for change in changes}

    assert changes
    assert recommendations.refresh_recommendations(spark, tiny_data, out).isEmpty()
    expected = [(user, movies) for user, movies in movies_by_user.items() if movies]
    assert_same_rows(stored(spark, out, "current_lists").read(), expected)


def test_recommends_for_single_user_and_registers_intermediate_views(spark, tiny_data):
    _, reference_rows = run_sql(tiny_data, get_job_sql("recommend_requested_users"))
    user = reference_rows[0][0]
    result_df = recommendations.recommend_requested_users(spark, tiny_data, users=user)

    assert_same_rows(result_df, [row for row in reference_rows if row[0] == user])
    neighbour_stats = spark.sql(
        """SELECT min(sim), count(DISTINCT user_id)
           FROM requested_similarities JOIN requested_neighbours USING (user_id, other_id)"""
    ).first()
    assert neighbour_stats[0] >= 0.6 and neighbour_stats[1] == 1


def test_stored_correlations_are_reused_until_refreshed(spark, tiny_data, out):
    first_run = variants.recommend_pearson(spark, tiny_data, out).collect()

    assert_same_rows(variants.recommend_pearson(spark, {}, out), first_run)
    with pytest.raises(ValueError, match="needs the input table 'ratings'"):
        variants.recommend_pearson(spark, {}, out, refresh=True)
