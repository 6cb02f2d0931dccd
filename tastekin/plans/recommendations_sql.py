"""DuckDB queries for the main recommender and the jobs built on its recommendations."""

from tastekin.plans.common_sql import (
    RATED_CTE,
    RATER_COUNTS_CTE,
    VALID_RATING_FILTER,
    best,
    round_half_up,
    nearest,
    offers,
    pairs,
)
from tastekin.plans.loading_sql import RATING_LINES_CTES


def _recommendation_ctes(ratings: str = "rated", name: str = "main") -> str:
    return f"""{pairs("user", ratings, f"{name}_pairs")},
    {nearest(10, at_least=0.6, source=f"{name}_pairs", name=f"{name}_near")},
    {offers(f"{name}_near", ratings, f"{name}_offers")},
    {name}_votes AS (SELECT *, {round_half_up("sim", 4)} AS weight FROM {name}_offers),
    {name}_scores AS (
        SELECT user_id, item_id, sum(weight * rating) / sum(weight) AS mean, count(*) AS support
        FROM {name}_votes GROUP BY ALL HAVING count(*) >= 2),
    {best(10, "mean", f"{name}_scores", f"{name}_best")},
    {name} AS (
        SELECT user_id, movie_id, rank, {round_half_up("mean", 2)} AS score, support, title
        FROM {name}_best JOIN movies ON movie_id = item_id)"""


RECOMMEND_USER_COSINE = f"WITH {RATED_CTE}, {_recommendation_ctes()} FROM main"

RECOMMEND_REQUESTED_USERS = f"""WITH {RATED_CTE}, {pairs("user")},
strong AS (
    FROM pairs WHERE round(cosine, 9) >= 0.6
        AND id IN (SELECT user_id FROM api_requests WHERE route = 'recommend')),
{nearest(10, round_half_up("cosine", 2), source="strong")}, {offers()},
scores AS (
    SELECT user_id, item_id, {round_half_up("sum(sim * rating) / sum(sim)", 2)} AS score
    FROM offers GROUP BY ALL HAVING count(*) >= 2),
{best(10)}
SELECT user_id, movie_id, rank, score, title FROM best JOIN movies ON movie_id = item_id"""

EXPLAIN_RECOMMENDATIONS = f"""WITH {RATED_CTE}, {_recommendation_ctes()}
SELECT m.user_id, movie_id, neighbour_id, weight, rating, weight * rating AS contribution,
    weight / sum(weight) OVER (PARTITION BY m.user_id, movie_id) AS share
FROM main m JOIN main_votes v ON v.user_id = m.user_id AND v.item_id = m.movie_id"""

_POPULAR_UNSEEN_CTE = """unseen AS (
    SELECT user_id, item_id, raters
    FROM (FROM (SELECT DISTINCT user_id FROM rated), rater_counts WHERE raters > 10)
        ANTI JOIN rated USING (user_id, item_id))"""

POPULAR_UNSEEN_MOVIES = f"""
WITH {RATED_CTE}, {RATER_COUNTS_CTE}, {_POPULAR_UNSEEN_CTE}, {best(10, "raters", "unseen")}
SELECT user_id, item_id AS movie_id, rank, raters FROM best"""

RECOMMEND_WITH_FALLBACK = f"""WITH {RATED_CTE}, {RATER_COUNTS_CTE}, {_recommendation_ctes()}, {_POPULAR_UNSEEN_CTE},
offered AS (
    SELECT user_id, movie_id, 'neighbours' AS source, score, rank AS place FROM main
    UNION ALL
    SELECT user_id, movie_id, 'popular', NULL, -raters
    FROM (FROM unseen JOIN movies ON movie_id = item_id) ANTI JOIN main USING (user_id, movie_id))
SELECT user_id, movie_id,
    row_number() OVER (PARTITION BY user_id ORDER BY source, place, movie_id)::INT AS rank,
    source, score
FROM offered QUALIFY rank <= 10"""

REFRESH_RECOMMENDATIONS = f"""WITH {RATED_CTE}, {RATING_LINES_CTES},
all_rated AS (
    SELECT user_id, movie_id AS item_id, avg(rating) AS rating
    FROM (SELECT user_id, movie_id, rating FROM ratings WHERE {VALID_RATING_FILTER}
        UNION ALL SELECT user_id, movie_id, rating FROM rating_lines WHERE status = 'ok')
    GROUP BY ALL),
{_recommendation_ctes("rated", "earlier")}, {_recommendation_ctes("all_rated", "later")},
old_lists AS (SELECT user_id, list(movie_id ORDER BY rank) AS ids FROM earlier GROUP BY ALL),
new_lists AS (SELECT user_id, list(movie_id ORDER BY rank) AS ids FROM later GROUP BY ALL)
SELECT user_id,
    CASE WHEN o.ids IS NULL THEN 'added' WHEN n.ids IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    coalesce(o.ids, []) AS old_list, coalesce(n.ids, []) AS new_list
FROM old_lists o FULL JOIN new_lists n USING (user_id) WHERE o.ids IS DISTINCT FROM n.ids"""
