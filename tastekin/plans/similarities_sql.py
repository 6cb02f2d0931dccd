"""DuckDB queries for the similarity tables."""

from tastekin.plans.common_sql import RATED_CTE, nearest, pairs

USER_COSINE_SIMILARITY = f"""WITH {RATED_CTE}, {pairs("user")}
SELECT id AS user_id, other_id, shared, sum_xy AS dot, norm, other_norm, cosine AS sim
FROM pairs WHERE id < other_id"""

MOVIE_COSINE_SIMILARITY = f"""WITH {RATED_CTE}, {pairs("item")}
SELECT id AS movie_id, other_id, shared, cosine AS sim FROM pairs WHERE id < other_id"""

USER_PEARSON_SIMILARITY = f"""WITH {RATED_CTE}, {pairs("user")}
SELECT id AS user_id, other_id, shared, sum_x, sum_y, sum_xy, sum_xx, sum_yy,
    round(pearson, 9) AS sim
FROM pairs WHERE id < other_id AND pearson IS NOT NULL"""

MOVIE_PEARSON_SIMILARITY = f"""WITH {RATED_CTE}, {pairs("item")}
SELECT id AS movie_id, other_id, shared, round(pearson, 9) AS sim
FROM pairs WHERE id < other_id AND pearson IS NOT NULL"""


def _ranked(axis: str, k: int, similarity_expr: str) -> str:
    return f"""WITH {RATED_CTE}, {pairs(axis)}, {nearest(k, similarity_expr)}
    SELECT id AS {"user_id" if axis == "user" else "movie_id"}, other_id, rank, shared, sim
    FROM near"""


REGULARIZED_PEARSON_NEIGHBOURS = _ranked(
    "user", 10, "round(pearson * shared / (shared + 10), 9)"
)

JACCARD_NEIGHBOURS = _ranked("user", 10, "shared / (size + other_size - shared)")

COOCCURRING_MOVIES = _ranked("item", 50, "shared / sqrt(size * other_size)")

IMPROVED_COSINE_MOVIES = _ranked(
    "item", 50, "cosine * shared / (size * log10(10 + other_size))"
)
