"""DuckDB reference queries for the final results of the rating and request streams."""

from tastekin.plans.common_sql import (
    RATED_CTE,
    VALID_RATING_FILTER,
    round_half_up,
    nearest,
    pairs,
)

STREAM_MOVIE_RATING_STATS = f"""
SELECT movie_id, count(*) AS raters, avg(rating) AS mean_rating,
    sqrt(sum(rating * rating)) AS norm, count(*) > 10 AS popular
FROM (FROM ratings WHERE {VALID_RATING_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY timestamp DESC NULLS LAST, rating DESC) = 1)
GROUP BY movie_id"""

_NEIGHBOUR_CTES = f"{RATED_CTE}, {pairs('user')}, {nearest(10, at_least=0.6)}"

STREAM_USER_NEIGHBOURS = (
    f"WITH {_NEIGHBOUR_CTES} SELECT id AS user_id, other_id, rank, sim FROM near"
)

STREAM_RATING_PREDICTIONS = f"""WITH {_NEIGHBOUR_CTES},
weights AS (SELECT id, other_id, {round_half_up("sim", 4)} AS weight FROM near),
predictions AS (
    SELECT id AS user_id, item_id AS movie_id, count(*) AS support,
        sum(weight * rating) / sum(weight) AS predicted
    FROM weights JOIN rated ON rated.user_id = other_id GROUP BY 1, 2)
SELECT request_id, user_id, movie_id, coalesce(support, 0) AS support, predicted
FROM (SELECT DISTINCT request_id, user_id, movie_id FROM api_requests WHERE route = 'predict')
    LEFT JOIN predictions USING (user_id, movie_id)"""
