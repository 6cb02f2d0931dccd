"""End-to-end job tests on small synthetic inputs, checked against hand-computed results."""

import json
from math import sqrt

import pytest

from tastekin.jobs import JOBS
from tastekin.plans.common import HOLDOUT_CUTOFF
from tests.film_site import BASE_URL, film_page, film_url, list_page, listing
from tests.support import assert_same_rows, run_sql, get_job_sql, write_inputs

# Users 1, 2 and 3 have norms 5, 6 and 5, and pairwise cosine similarities 14/15, 16/25 and 11/15.
RATINGS_BY_USER = {
    1: {1: 3.0, 2: 4.0},
    2: {1: 4.0, 2: 4.0, 3: 2.0},
    3: {2: 4.0, 3: 3.0},
    4: {4: 5.0},
}
RATINGS = [
    (user_id, *entry)
    for user_id, user_ratings in RATINGS_BY_USER.items()
    for entry in user_ratings.items()
]
HOLDOUT_RATINGS = [(1, 3, 4.0, HOLDOUT_CUTOFF), (4, 1, 5.0, HOLDOUT_CUTOFF)]
MOVIE_COSINES = {12: 28 / 5 / sqrt(48), 13: 8 / 5 / sqrt(13), 23: 20 / sqrt(48 * 13)}


def user(doc_no, user_id, *scores, **fields):
    watched = [{"id": movie_id, "score": score} for movie_id, score in scores]
    return {"doc_no": doc_no, "id": user_id, "collect_movie": watched, **fields}


INPUT_TABLES = {
    "movies": [(1, "One", None), (3, "Three", None)],
    "action_log": [
        ("d1", "a", "apply", 20230101),
        ("d2", "a", "like", 20230101),
        *[("d2", "b", action, 20230101) for action in ("click", "click", "dis_like")],
        ("d2", "c", "click", 20230101),
        ("d1", "b", "download", 20230401),
    ],
    "matrix_rows": [
        (1, 0, [5.0, 3.0, 0.0], [1.0, 0.2, 0.6]),
        (1, 1, [4.0, 0.0, 0.0], [0.2, 1.0, 0.0]),
        (1, 2, [1.0, 1.0, 5.0], None),
    ],
    "movie_docs": [
        {"doc_no": 1, "id": "y", "year": "2020", "tags": ["old"]},
        {
            "doc_no": 2,
            "id": "x",
            "year": " 2012 ",
            "rate": "7.5",
            "casts": ["Al", "Al", "Bo", ""],
        },
        {
            "doc_no": 3,
            "id": "y",
            "year": "soon",
            "casts": ["Al", None],
            "directors": ["Bo"],
        },
        {"doc_no": 4, "id": "z", "year": "2011", "tags": ["old"]},
    ],
    "user_docs": [
        user(1, "bo", name="First Bo"),
        user(
            2,
            "al",
            ("x", 1),
            ("y", 5),
            ("x", 4),
            ("y", 0),
            ("q", 2),
            wish_movie=["z", "q"],
        ),
        user(3, "bo", ("x", 3), ("y", 5), ("z", 1), do_movie=["q", "q"]),
        user(4, "hundred", *[(None, 1)] * 100),
        user(5, "one more", *[(None, 1)] * 101),
    ],
    "api_requests": [
        *[
            (n, None, "user_info", doc_id)
            for n, doc_id in enumerate(["al", "bo", "AL", ""])
        ],
        *[(n, None, "movie_id_list") for n in (4, 4, 5)],
        *[
            (n, None, "recommend", None, user_id)
            for n, user_id in enumerate([3, 3, 99, None], 6)
        ],
    ],
    "listing_pages": [listing(1, "x", "fetched", "wanted"), listing(2, start=40)],
    "movie_pages": [film_page(1, "fetched", 2020)],
    "user_pages": [list_page(1, "al", "wish", 0, {}, total=2)],
}
INPUT_TABLES["listing_pages"].append(
    (3, f"{BASE_URL}/search?tags=t&start=20", None, "{}")
)

PENDING_REQUESTS = [
    ("listing", f"{BASE_URL}/search?tags=t&start=20"),
    ("film", film_url("wanted")),
]
ERROR = 4 - (14 / 15 * 2 + 16 / 25 * 3) / (14 / 15 + 16 / 25)


def build_rating_contributions(user_id, movie_id, *neighbour_ratings):
    total_weight = sum(weight for _, weight, _ in neighbour_ratings)
    return [
        (user_id, movie_id, other_id, w, rating, w * rating, w / total_weight)
        for other_id, w, rating in neighbour_ratings
    ]


def compute_propagated_scores(a, b, c):
    """Propagate the scores of users 1, 2 and 3 for three rounds (cosines 70/75, 48/75, 55/75)."""
    x, y, z = a, b, c
    for _ in range(3):
        neighbour_means = (
            (70 * y + 48 * z) / 118,
            (70 * x + 55 * z) / 125,
            (48 * x + 55 * y) / 103,
        )
        x, y, z = (
            (initial + mean) / 2 for initial, mean in zip((a, b, c), neighbour_means)
        )
    return x, y, z


TARGET_USER_JOBS = {
    "recommend_pearson": ("pearson", "rank, movie_id, score"),
    "recommend_nearest_neighbours": ("nearest", "rank, movie_id, rating"),
    "neighbour_favourites": ("favourites", "rank, movie_id, rating"),
    "score_weighted_sum": (
        "weighted_sum",
        "rank() OVER (PARTITION BY user_id ORDER BY -round(score, 9), movie_id), movie_id, score",
    ),
}


@pytest.mark.parametrize("name", [*TARGET_USER_JOBS, "recommend_chosen_users"])
def test_target_user_results_match_filtered_full_run(
    spark, small_data, concurrently, name
):
    def run(name):
        target_users = spark.read.parquet(f"{small_data}/ratings.parquet").filter(
            "user_id % 7 = 0"
        )
        return JOBS[name](spark, small_data, users=target_users).collect()

    all_methods_sql = " UNION ALL ".join(
        f"SELECT user_id, '{method}', {columns} FROM ({get_job_sql(job)})"
        for job, (method, columns) in TARGET_USER_JOBS.items()
    )
    _, expected = run_sql(
        small_data,
        f"FROM ({get_job_sql(name) or all_methods_sql}) WHERE user_id % 7 = 0",
    )
    assert expected
    assert_same_rows(concurrently(run), expected)


def test_norms_and_dot_products_are_exposed_as_sql_views(spark, tmp_path):
    data_dir = write_inputs(tmp_path, ratings=RATINGS)
    JOBS["recommend_chosen_users"](spark, data_dir, users=1, methods=["favourites"])
    actual = spark.sql("""SELECT other_id, dot, norm, sim
           FROM chosen_dot_products JOIN chosen_similarities USING (user_id, other_id)
           JOIN chosen_norms USING (user_id)""")
    assert_same_rows(actual, [(2, 28.0, 5.0, 14 / 15), (3, 16.0, 5.0, 16 / 25)])
